"""Districts compared by what they grow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.nearest import nearest_items, unit_vectors
from furrow.plans.crops import cleaned_crops

DISTRICT = ["state_name", "district_name"]


def nearest_mixes(spark: SparkSession, crops: DataFrame, k: int = 5) -> DataFrame:
    """For each district with sown area, the ``k`` others whose crops take the most similar shares of their area.

    Shares are over all years and seasons; districts without a crop in common are never listed.
    """
    areas = crops.where(F.col("area") > 0).groupBy(*DISTRICT, "crop").agg(F.sum("area").alias("area"))
    found = nearest_items(spark, unit_vectors(areas, DISTRICT, "crop", "area"), DISTRICT, k)
    return found.select(
        "item.*", "rank", F.col("near.state_name").alias("near_state"), F.col("near.district_name").alias("near_district"), "similarity"
    )


def district_nearest_mixes_job(spark: SparkSession, root: str) -> DataFrame:
    """List for each district the five others with the most similar crop mix, to compare yields among like districts."""
    return nearest_mixes(spark, cleaned_crops(spark, root))
