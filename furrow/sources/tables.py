"""Declared schemas of the input tables and a reader that enforces them.

Tables are stored as Parquet, one dataset per table, under a root folder:
``<root>/<name>.parquet``.  Reading with the declared schema (instead of the
footer's) pins column types, so a writer that widened a column cannot silently
change results, and lets Spark prune every column a query does not name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions.time import wall_clock_utc

# One row per listing in a catalogue scrape, raw and untrimmed.
COURSE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("course_title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("is_paid", T.BooleanType()),
        T.StructField("price", T.FloatType()),
        T.StructField("num_subscribers", T.IntegerType()),
        T.StructField("num_reviews", T.IntegerType()),
        T.StructField("num_lectures", T.IntegerType()),
        T.StructField("level", T.StringType()),
        T.StructField("content_duration", T.FloatType()),
        T.StructField("published_timestamp", T.StringType()),
        T.StructField("subject", T.StringType()),
    ]
)

# Production of one crop in one district, year and season, raw and untrimmed.
CROP_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("state_name", T.StringType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("crop_year", T.IntegerType()),
        T.StructField("season", T.StringType()),
        T.StructField("crop", T.StringType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("production", T.DoubleType()),
    ]
)

# Raw text lines of catalogue export files (CSV with a header line per file).
CATALOGUE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Periodic re-scrapes of listing figures; stored times carry no zone and are read as UTC.
LISTING_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("num_subscribers", T.IntegerType()),
        T.StructField("num_reviews", T.IntegerType()),
        T.StructField("price", T.FloatType()),
        T.StructField("is_paid", T.BooleanType()),
        T.StructField("status", T.StringType()),
    ]
)

# One entry of a header-less word list.
STOP_WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "course_listings": COURSE_LISTING_SCHEMA,
    "crop_records": CROP_RECORD_SCHEMA,
    "catalogue_lines": CATALOGUE_LINE_SCHEMA,
    "listing_snapshots": LISTING_SNAPSHOT_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def as_instants(df: DataFrame) -> DataFrame:
    """Zone-less times become UTC instants (TIMESTAMP); other columns pass unchanged."""
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(
        *[
            wall_clock_utc(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` under its declared schema.

    Stored times carry no zone and mean UTC; they are returned as instants.
    Tables without a declared schema are read with the schema in their files.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return as_instants(reader.parquet(table_path(root, name)))
