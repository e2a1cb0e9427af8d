"""File readers and small session helpers: typed CSV, word lists, views, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options: object) -> DataFrame:
    """Read CSV files with a header line under a declared schema.

    Fields are bound to the schema by position and the header is skipped.
    Spark's permissive defaults apply: a field that does not convert becomes
    NULL, a short record is padded with NULLs and extra fields are dropped.
    Pass ``multiLine=True`` for quoted line breaks (this stops Spark from
    splitting a file across tasks) and any other reader option as a keyword.
    """
    reader = spark.read.schema(schema).option("header", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_word_list(spark: SparkSession, path: str, column: str = "stopword") -> DataFrame:
    """Read a header-less one-column CSV word list as distinct lower-case words.

    The first line is a word, not a header.  Entries differing only in case,
    and repeated entries, give one row.
    """
    raw = spark.read.schema("_c0 string").option("header", False).csv(path)
    return raw.select(F.lower("_c0").alias(column)).where(F.col(column).isNotNull()).distinct()


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Name DataFrames as session views so SQL can query them.

    A view is a named plan, not stored data: each query against it rescans.
    View names, like column names, are case-insensitive in Spark SQL.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, by ``order_by`` when given.

    Rows tied on ``order_by`` are ordered by the remaining columns, ascending
    with NULLs first, so the same rows come back under any partitioning.
    """
    if not order_by:
        return df.limit(n)
    named = {c for c in order_by if isinstance(c, str)}
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in named]
    return df.orderBy(*order_by, *rest).limit(n)
