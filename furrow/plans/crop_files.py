"""Crop records from published files, and analysts' SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.crops import CROPS_CLEANED_SQL, clean_crops, cleaned_crops
from furrow.sources.files import read_csv, register_views
from furrow.sources.sinks import written
from furrow.sources.tables import CROP_RECORD_SCHEMA


def raw_crops_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw records from comma-separated files, each with a header line.

    Columns bind by position, an empty or unreadable number is NULL, and quotes
    inside a quoted name are doubled.
    """
    return read_csv(spark, path, CROP_RECORD_SCHEMA, escape='"')


def crops_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The same records cleaned, as every crop analysis takes them."""
    return clean_crops(raw_crops_from_csv(spark, path))


def load_crop_files(spark: SparkSession, path: str) -> DataFrame:
    """Store the cleaned records of the files at ``path`` as a typed table and return it."""
    return written(spark, crops_from_csv(spark, path), "crop_csv_load")


# Totals at every level of state, crop and year.  The finest level is summed first, so
# the eight levels are built from its few rows and not from all records.
TOTALS_QUESTION = """
WITH finest AS (
  SELECT State_Name, Crop, Crop_Year, count(*) AS n_rows, count(Production) AS n_known, sum(Production) AS total
  FROM Crop_Production GROUP BY State_Name, Crop, Crop_Year
)
SELECT state_name, crop, crop_year, sum(n_rows) AS n_rows, sum(n_known) AS n_known, sum(total) AS total
FROM finest GROUP BY CUBE (state_name, crop, crop_year)
"""


def ask_crops(spark: SparkSession, crops: DataFrame, question: str, name: str = "crop_production") -> DataFrame:
    """The answer to an SQL ``question`` over ``crops``, which it calls ``name`` in any letter case."""
    register_views(spark, **{name: crops})
    return spark.sql(question)


CROP_TOTALS_SQL_VIEW_SQL = f"""
SELECT state_name, crop, crop_year, count(*) AS n_rows, count(production) AS n_known, sum(production) AS total
FROM ({CROPS_CLEANED_SQL}) GROUP BY CUBE (state_name, crop, crop_year)
"""


def crop_totals_sql_view_job(spark: SparkSession, root: str) -> DataFrame:
    return ask_crops(spark, cleaned_crops(spark, root), TOTALS_QUESTION)
