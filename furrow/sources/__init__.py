"""Readers for the tables the analyses use, under declared schemas."""

from furrow.sources.tables import (
    CATALOGUE_LINE_SCHEMA,
    COURSE_LISTING_SCHEMA,
    CROP_RECORD_SCHEMA,
    LISTING_SNAPSHOT_SCHEMA,
    STOP_WORD_SCHEMA,
    read_table,
    table_path,
)
from furrow.sources.files import preview, read_csv, read_word_list, register_views

__all__ = [
    "CATALOGUE_LINE_SCHEMA",
    "COURSE_LISTING_SCHEMA",
    "CROP_RECORD_SCHEMA",
    "LISTING_SNAPSHOT_SCHEMA",
    "STOP_WORD_SCHEMA",
    "preview",
    "read_csv",
    "read_table",
    "read_word_list",
    "register_views",
    "table_path",
]
