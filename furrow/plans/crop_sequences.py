"""Which crops lead a district one after another over the years."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.plans.crops import FIRST_YEAR, LAST_YEAR, cleaned_crops
from furrow.sources.sinks import written

SEQUENCE_PERCENT = 10


def leading_crops(crops: DataFrame) -> DataFrame:
    """Each district's leading crops in order of years: an array of one-crop arrays.

    A year's leading crop has the largest sown area, the first name among
    equals.  Further years under the same leading crop add nothing, so a crop that occurs
    again has come back after another one.  Years without sown area are passed over.
    """
    place = ["state_name", "district_name"]
    areas = crops.where(F.col("area") > 0).groupBy(*place, "crop_year", "crop").agg(F.sum("area").alias("area"))
    leader = F.min(F.struct((-F.col("area")).alias("rank"), "crop"))["crop"].alias("crop")
    years = areas.groupBy(*place, "crop_year").agg(leader)
    # One value a year, so an array stays short.
    in_order = F.array_sort(F.collect_list(F.struct("crop_year", "crop")))["crop"]
    series = years.groupBy(*place).agg(in_order.alias("all"))
    changed = F.filter("all", lambda crop, i: (i == 0) | (crop != F.get("all", i - 1)))
    return series.select(*place, F.transform(changed, lambda crop: F.array(crop)).alias("sequence"))


def crop_sequences(spark: SparkSession, crops: DataFrame, percent: int = SEQUENCE_PERCENT) -> DataFrame:
    """Sequences of two or more leading crops that at least ``percent`` of the districts went through.

    Other crops may have led in between.  ``continued`` is the share of the
    districts with all but the last crop of a sequence that went on to that
    crop; ``lift`` compares it with the share of all districts that the last crop ever led.
    """
    series = written(spark, leading_crops(crops).select("sequence"), "leading_crops")
    total = series.count()
    # a little below the limit, which is then applied in whole numbers
    search = PrefixSpan(minSupport=max(0.0, percent / 100 - 1e-9), maxPatternLength=LAST_YEAR - FIRST_YEAR + 1)
    found = search.findFrequentSequentialPatterns(series).where(F.col("freq") * 100 >= F.lit(percent * total))
    found = written(spark, found.select(F.flatten("sequence").alias("crops"), "freq"), "crop_sequences")
    # Whatever a frequent sequence begins or ends with is frequent too, so both joins find their row.
    begun = found.select(F.col("crops").alias("begin"), F.col("freq").alias("n_begin"))
    single = found.where(F.size("crops") == 1).select(F.col("crops")[0].alias("last"), F.col("freq").alias("n_last"))
    longer = found.where(F.size("crops") > 1).select(
        "*", F.expr("slice(crops, 1, size(crops) - 1)").alias("begin"), F.element_at("crops", -1).alias("last")
    )
    continued = F.col("freq") / F.col("n_begin")
    return longer.join(begun, "begin").join(single, "last").select(
        F.array_join("crops", " > ").alias("crops"),
        F.size("crops").alias("n_crops"),
        F.col("freq").alias("n_districts"),
        (F.col("freq") / F.lit(total)).alias("support"),
        continued.alias("continued"),
        (continued * F.lit(total) / F.col("n_last")).alias("lift"),
    )


def crop_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    return crop_sequences(spark, cleaned_crops(spark, root))
