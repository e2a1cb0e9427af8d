"""Course listings from published files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.plans.courses import clean_courses
from furrow.sources.files import read_csv
from furrow.sources.sinks import written
from furrow.sources.tables import COURSE_LISTING_SCHEMA


def courses_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw listings from comma-separated files, each with a header line; every course analysis takes them once cleaned.

    Columns bind by position.  An empty field and a value that does not convert
    are NULL.  Quoted text may hold line breaks, so each file is read by one task.
    """
    rows = read_csv(spark, path, COURSE_LISTING_SCHEMA, escape='"', multiLine=True)
    return rows.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if f.dataType == T.StringType() else f.name for f in COURSE_LISTING_SCHEMA])


def load_course_files(spark: SparkSession, path: str) -> DataFrame:
    """Store the cleaned listings of the files at ``path`` as a typed table and return it."""
    return written(spark, clean_courses(courses_from_csv(spark, path)), "course_csv_load")
