"""How complete and consistent the crop records are, and what can be done about it.

Coverage per crop and year, likely misspellings of names, missing production
figures estimated from nearby yields, and crops that are commonly grown
together.  All of them work on cleaned records (see ``crops.clean_crops``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.operators.itemsets import frequent_itemsets
from furrow.plans.crops import CLEAN_COLUMNS, CROPS_CLEANED_SQL, cleaned_crops
from furrow.sources.sinks import written

# --------------------------------------------------------------------------- coverage


def district_coverage(crops: DataFrame) -> DataFrame:
    """Per crop and year, the districts with a record and those with a production figure.

    Records first become one row per district, so a repeated record or a
    crop with most of the rows costs one row per task.
    """
    districts = crops.groupBy("crop", "crop_year", "state_name", "district_name").agg(
        F.max(F.col("production").isNotNull()).alias("_known")
    )
    return districts.groupBy("crop", "crop_year").agg(
        F.count(F.lit(1)).alias("n_districts"), F.count_if("_known").alias("n_known")
    )


CROP_DISTRICT_COVERAGE_SQL = f"""
WITH crops AS ({CROPS_CLEANED_SQL}), districts AS (
  SELECT crop, crop_year, state_name, district_name, bool_or(production IS NOT NULL) AS known FROM crops GROUP BY ALL
)
SELECT crop, crop_year, count(*) AS n_districts, count(*) FILTER (WHERE known) AS n_known FROM districts GROUP BY ALL
"""


def crop_district_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return district_coverage(cleaned_crops(spark, root))


# --------------------------------------------------------------------------- misspellings


def _one_less(text: Column) -> Column:
    """``text`` itself and every text that leaves out one of its characters."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.array_distinct(F.concat(F.array(text), shorter))


def name_variants(crops: DataFrame) -> DataFrame:
    """Pairs of crop names, and of district names within a state, one character apart in lower case.

    Two such names have a text in common among themselves and their versions
    with one character left out.  Joining on that text finds them without
    comparing every two names; the edit distance then confirms each pair.
    """
    kinds = F.array(
        F.struct(F.lit("crop").alias("kind"), F.lit(None).cast("string").alias("state_name"), F.col("crop").alias("name")),
        F.struct(F.lit("district").alias("kind"), F.col("state_name"), F.col("district_name").alias("name")),
    )
    records = crops.groupBy("state_name", "district_name", "crop").agg(F.count(F.lit(1)).alias("n"))
    names = records.select("n", F.inline(kinds)).where(F.col("name").isNotNull())
    names = names.groupBy("kind", "state_name", "name").agg(F.sum("n").alias("n_rows"))
    keyed = names.withColumn("_key", F.explode(_one_less(F.lower("name"))))
    # the state is part of the key, so the NULL state of crops joins with itself
    keyed = keyed.withColumn("_key", F.struct("kind", F.coalesce("state_name", F.lit("")).alias("state"), "_key"))
    other = keyed.select("_key", F.col("name").alias("variant"), F.col("n_rows").alias("n_variant"))
    more_common = (F.col("n_rows") > F.col("n_variant")) | (
        (F.col("n_rows") == F.col("n_variant")) & (F.col("name") < F.col("variant"))
    )
    pairs = keyed.join(other, "_key").where((F.col("name") != F.col("variant")) & more_common)
    near = F.levenshtein(F.lower("name"), F.lower("variant")) <= 1
    return pairs.where(near).select("kind", "state_name", "name", "variant", "n_rows", "n_variant").distinct()


CROP_NAME_VARIANTS_SQL = f"""
WITH crops AS ({CROPS_CLEANED_SQL}), names AS (
  SELECT 'crop' AS kind, NULL AS state_name, crop AS name, count(*) AS n FROM crops GROUP BY crop
  UNION ALL
  SELECT 'district', state_name, district_name, count(*) FROM crops GROUP BY state_name, district_name
)
SELECT a.kind, a.state_name, a.name, b.name AS variant, a.n AS n_rows, b.n AS n_variant
FROM names a JOIN names b ON a.kind = b.kind AND a.state_name IS NOT DISTINCT FROM b.state_name AND a.name <> b.name
WHERE levenshtein(lower(a.name), lower(b.name)) <= 1 AND (a.n > b.n OR (a.n = b.n AND a.name < b.name))
"""


def crop_name_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return name_variants(cleaned_crops(spark, root))


# --------------------------------------------------------------------------- missing figures


def nearest_yields(crops: DataFrame) -> DataFrame:
    """For every (state, district, crop) the yield to estimate with, and the ``source`` it comes from.

    A yield is total production over total area of the records that have both;
    it comes from the district, else the state, else from all records of the
    crop.  Only the per-district totals are looked at again for the wider ones.
    """
    both = F.col("production").isNotNull() & (F.col("area") > 0)
    totals = crops.groupBy("state_name", "district_name", "crop").agg(
        F.sum(F.when(both, F.col("production"))).alias("_production"), F.sum(F.when(both, F.col("area"))).alias("_area")
    )

    def rate(*keys: str) -> Column:
        group = Window.partitionBy(*keys)
        return F.sum("_production").over(group) / F.sum("_area").over(group)

    rated = totals.withColumns(
        {"_district": F.col("_production") / F.col("_area"), "_state": rate("state_name", "crop"), "_crop": rate("crop")}
    )
    source = F.when(F.col("_district").isNotNull(), "district").when(F.col("_state").isNotNull(), "state")
    return rated.select(
        "state_name",
        "district_name",
        "crop",
        F.coalesce("_district", "_state", "_crop").alias("_yield"),
        source.when(F.col("_crop").isNotNull(), "crop").alias("_source"),
    )


def fill_production(spark: SparkSession, crops: DataFrame) -> DataFrame:
    """Every record with ``production_filled`` and its ``source``.

    Reported figures pass through without a shuffle; only records that lack
    one are joined with the yields.  The yields are stored first, so that Spark
    can split a district and crop with many such records.  Records without a
    positive area, or of a crop without any yield, stay NULL with source ``none``.
    """
    reported = crops.where(F.col("production").isNotNull()).select(
        *CLEAN_COLUMNS, F.col("production").alias("production_filled"), F.lit("reported").alias("source")
    )
    yields = written(spark, nearest_yields(crops), "crop_yields")
    missing = crops.where(F.col("production").isNull()).join(yields, ["state_name", "district_name", "crop"], "left")
    usable = (F.col("area") > 0) & F.col("_yield").isNotNull()
    estimated = missing.select(
        *CLEAN_COLUMNS,
        F.when(usable, F.col("area") * F.col("_yield")).alias("production_filled"),
        F.when(usable, F.col("_source")).otherwise("none").alias("source"),
    )
    return reported.unionByName(estimated)


CROP_PRODUCTION_FILL_SQL = f"""
WITH crops AS ({CROPS_CLEANED_SQL}), known AS (SELECT * FROM crops WHERE production IS NOT NULL AND area > 0),
d AS (SELECT state_name, district_name, crop, sum(production) / sum(area) AS y FROM known GROUP BY ALL),
s AS (SELECT state_name, crop, sum(production) / sum(area) AS y FROM known GROUP BY ALL),
c AS (SELECT crop, sum(production) / sum(area) AS y FROM known GROUP BY ALL)
SELECT r.*,
       CASE WHEN production IS NOT NULL THEN production WHEN area > 0 THEN area * coalesce(d.y, s.y, c.y) END AS production_filled,
       CASE WHEN production IS NOT NULL THEN 'reported' WHEN area IS NULL OR NOT area > 0 THEN 'none'
            WHEN d.y IS NOT NULL THEN 'district' WHEN s.y IS NOT NULL THEN 'state'
            WHEN c.y IS NOT NULL THEN 'crop' ELSE 'none' END AS source
FROM crops r LEFT JOIN d USING (state_name, district_name, crop) LEFT JOIN s USING (state_name, crop) LEFT JOIN c USING (crop)
"""


def crop_production_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the completed records as a table and return it."""
    return written(spark, fill_production(spark, cleaned_crops(spark, root)), "crop_production_fill")


# --------------------------------------------------------------------------- crops grown together

COMBINATION_PERCENT = 5


def crop_combinations(spark: SparkSession, crops: DataFrame, percent: int = COMBINATION_PERCENT) -> DataFrame:
    """Sets of two or more crops that at least ``percent`` of the district years grow together.

    A district year counts with the crops it produced anything of.  ``lift``
    compares a set's share with what its crops' own shares would give by chance.
    """
    grown = crops.where(F.col("production") > 0)
    baskets = grown.groupBy("state_name", "district_name", "crop_year").agg(F.collect_set("crop").alias("items"))
    baskets = written(spark, baskets.select("items"), "crop_baskets")
    total = baskets.count()
    sets = frequent_itemsets(spark, baskets, math.ceil(percent * total / 100))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("crop"), (F.col("freq") / total).alias("_share"))
    several = sets.where(F.size("items") > 1).withColumn("crop", F.explode("items")).join(single, "crop")
    support = F.col("freq") / F.lit(total)
    return several.groupBy("items", "freq").agg(F.product("_share").alias("_chance")).select(
        F.array_join("items", " | ").alias("crops"),
        F.size("items").alias("n_crops"),
        F.col("freq").alias("n_baskets"),
        support.alias("support"),
        (support / F.col("_chance")).alias("lift"),
    )


def crop_combinations_job(spark: SparkSession, root: str) -> DataFrame:
    return crop_combinations(spark, cleaned_crops(spark, root))
