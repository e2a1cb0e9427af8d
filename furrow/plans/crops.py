"""Regional crop-production analyses.

``clean_crops`` trims the state, district, season and crop names of raw
records (seasons arrive padded to a fixed width; some names carry a stray
space) and keeps every row and figure as it is.  Each analysis is a lazy
function of the cleaned records; ``*_job`` functions read the whole table from
a folder and run it.  "Known" analyses use only rows with a production figure.
A DuckDB statement over the raw table (``*_SQL``) states each exact result.

Grouping keys here are low-cardinality dimensions, and one state may hold a
tenth of all rows: every total is a single aggregate that Spark combines
inside each task before the shuffle, so a hot state costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.numeric import round_half_up
from furrow.functions.text import trim_spaces
from furrow.operators import ranking, sketches, summaries
from furrow.operators.order_stats import exact_median, exact_quantiles
from furrow.operators.profiling import profile, profile_sql
from furrow.operators.quality import quarantine
from furrow.sources.sinks import new_run_folder, write_table, written
from furrow.sources.tables import read_table

CLEAN_COLUMNS = ["state_name", "district_name", "crop_year", "season", "crop", "area", "production"]

# Crops, seasons and years the crop exploration asks about.
STAPLE_CROPS = ("Wheat", "Rice")
TREND_CROPS = ("Wheat", "Rice", "Groundnut")
STATE_TOTAL_CROPS = ("Wheat", "Rice", "Sugarcane")
RANKED_SEASONS = ("Whole Year", "Winter", "Kharif", "Summer")
PEAK_YEAR = 2010
DRILL_DOWN_YEAR = 2015
DRILL_DOWN_CROP = "Groundnut"
YIELD_CROP = "Coconut"
FIRST_YEAR, LAST_YEAR = 1997, 2015


def clean_crops(raw: DataFrame) -> DataFrame:
    """Cleaned records: names trimmed of U+0020 spaces, one row per raw row."""
    return raw.select(
        trim_spaces("state_name").alias("state_name"),
        trim_spaces("district_name").alias("district_name"),
        "crop_year",
        trim_spaces("season").alias("season"),
        trim_spaces("crop").alias("crop"),
        "area",
        "production",
    )


def raw_crops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crop_records")


def cleaned_crops(spark: SparkSession, root: str) -> DataFrame:
    return clean_crops(raw_crops(spark, root))


def known(crops: DataFrame) -> DataFrame:
    """Rows with a production figure."""
    return crops.where(F.col("production").isNotNull())


CROPS_CLEANED_SQL = """
SELECT trim(state_name, ' ') AS state_name, trim(district_name, ' ') AS district_name, crop_year,
       trim(season, ' ') AS season, trim(crop, ' ') AS crop, area, production
FROM crop_records
"""


def _with_crops(body: str) -> str:
    return f"WITH crops AS ({CROPS_CLEANED_SQL}),\nknown AS (SELECT * FROM crops WHERE production IS NOT NULL)\n{body}"


CROP_RECORDS_CLEAN_SQL = _with_crops("SELECT * FROM crops")


def crop_records_clean_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw records and store them as a table partitioned by year.

    Returns the stored table.  Year filters on it (a drill-down, the peaks of
    one year) read only that year's folder.  Rows are first gathered by year, so
    that a year goes to few files; Spark splits a year that is too large for one task.
    """
    by_year = cleaned_crops(spark, root).hint("rebalance", "crop_year")
    return written(spark, by_year, "crop_records_clean", partition_by=["crop_year"])


# --------------------------------------------------------------------------- lists, counts, quality


def seasons(crops: DataFrame) -> DataFrame:
    """Distinct trimmed seasons."""
    return summaries.distinct_values(crops, "season")


CROP_SEASONS_SQL = _with_crops("SELECT DISTINCT season FROM crops")


def crop_seasons_job(spark: SparkSession, root: str) -> DataFrame:
    return seasons(cleaned_crops(spark, root))


def crop_names(crops: DataFrame) -> DataFrame:
    """Distinct trimmed crop names."""
    return summaries.distinct_values(crops, "crop")


CROP_NAMES_SQL = _with_crops("SELECT DISTINCT crop FROM crops")


def crop_names_job(spark: SparkSession, root: str) -> DataFrame:
    return crop_names(cleaned_crops(spark, root))


def crop_profile(crops: DataFrame) -> DataFrame:
    """Profile of the 7 cleaned columns."""
    return profile(crops)


CROP_PROFILE_SQL = f"WITH crops AS ({CROPS_CLEANED_SQL}) " + profile_sql(
    "crops",
    [
        ("state_name", "string"),
        ("district_name", "string"),
        ("crop_year", "int"),
        ("season", "string"),
        ("crop", "string"),
        ("area", "double"),
        ("production", "double"),
    ],
)


def crop_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return crop_profile(cleaned_crops(spark, root))


def missing_combinations(crops: DataFrame) -> DataFrame:
    """Distinct (year, crop, state) with at least one record lacking production."""
    return crops.where(F.col("production").isNull()).select("crop_year", "crop", "state_name").distinct()


CROP_MISSING_COMBINATIONS_SQL = _with_crops(
    "SELECT DISTINCT crop_year, crop, state_name FROM crops WHERE production IS NULL"
)


def crop_missing_combinations_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_combinations(cleaned_crops(spark, root))


def missing_by_state_year(crops: DataFrame) -> DataFrame:
    """Rows, rows lacking production and their share per state and year."""
    counted = crops.groupBy("state_name", "crop_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("production").isNull(), 1)).alias("n_missing"),
    )
    return counted.withColumn("missing_share", F.col("n_missing") / F.col("n_rows"))


CROP_MISSING_BY_STATE_YEAR_SQL = _with_crops(
    "SELECT state_name, crop_year, count(*) AS n_rows, count(*) FILTER (WHERE production IS NULL) AS n_missing, "
    "(count(*) FILTER (WHERE production IS NULL)) / count(*) AS missing_share FROM crops GROUP BY ALL"
)


def crop_missing_by_state_year_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_by_state_year(cleaned_crops(spark, root))


def districts_per_state(crops: DataFrame) -> DataFrame:
    """Distinct districts and rows per state."""
    return crops.groupBy("state_name").agg(
        F.count_distinct("district_name").alias("n_districts"), F.count(F.lit(1)).alias("n_rows")
    )


CROP_DISTRICTS_PER_STATE_SQL = _with_crops(
    "SELECT state_name, count(DISTINCT district_name) AS n_districts, count(*) AS n_rows FROM crops GROUP BY ALL"
)


def crop_districts_per_state_job(spark: SparkSession, root: str) -> DataFrame:
    return districts_per_state(cleaned_crops(spark, root))


def approx_districts_per_state(crops: DataFrame) -> DataFrame:
    """Estimated distinct districts per state (HyperLogLog++, about 1% error)."""
    return sketches.approx_distinct(crops, "district_name", ["state_name"], "n_districts")


def crop_approx_distinct_districts_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_districts_per_state(cleaned_crops(spark, root))


def rows_per_year(crops: DataFrame) -> DataFrame:
    """Coverage per year: rows, reporting (state, district) pairs, rows with production."""
    return crops.groupBy("crop_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("state_name", "district_name").alias("n_districts"),
        F.count("production").alias("n_known"),
    )


CROP_ROWS_PER_YEAR_SQL = _with_crops(
    "SELECT crop_year, count(*) AS n_rows, count(DISTINCT (state_name, district_name)) AS n_districts, "
    "count(production) AS n_known FROM crops GROUP BY crop_year"
)


def crop_rows_per_year_job(spark: SparkSession, root: str) -> DataFrame:
    return rows_per_year(cleaned_crops(spark, root))


def exact_duplicates(raw: DataFrame) -> DataFrame:
    """Raw records occurring more than once over all 7 columns, with ``n_copies``."""
    return summaries.exact_duplicates(raw, "n_copies")


CROP_EXACT_DUPLICATES_SQL = "SELECT *, count(*) AS n_copies FROM crop_records GROUP BY ALL HAVING count(*) > 1"


def crop_exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return exact_duplicates(raw_crops(spark, root))


RECORD_KEY = ["state_name", "district_name", "crop_year", "season", "crop"]


def conflicting_records(crops: DataFrame) -> DataFrame:
    """Record keys carried by two or more distinct (area, production) pairs."""
    return summaries.key_conflicts(crops, RECORD_KEY, ["area", "production"])


CROP_CONFLICTING_RECORDS_SQL = _with_crops(
    "SELECT state_name, district_name, crop_year, season, crop, sum(n) AS n_rows, count(*) AS n_versions "
    "FROM (SELECT *, count(*) AS n FROM crops GROUP BY ALL) "
    "GROUP BY state_name, district_name, crop_year, season, crop HAVING count(*) > 1"
)


def crop_conflicting_records_job(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_records(cleaned_crops(spark, root))


def validation_rules() -> list[tuple[str, Column]]:
    """Range rules for crop records, in the order they are checked."""
    return [
        ("year_out_of_range", (F.col("crop_year") < FIRST_YEAR) | (F.col("crop_year") > LAST_YEAR)),
        ("negative_area", F.col("area") < 0),
        ("negative_production", F.col("production") < 0),
        ("output_without_area", (F.col("production") > 0) & (F.col("area") == 0)),
    ]


def validate(crops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)`` records; quarantined rows carry the first broken rule."""
    return quarantine(crops, validation_rules())


CROP_RECORDS_VALIDATE_SQL = _with_crops(
    "SELECT * FROM (SELECT *, CASE "
    "WHEN crop_year < 1997 OR crop_year > 2015 THEN 'year_out_of_range' "
    "WHEN area < 0 THEN 'negative_area' "
    "WHEN production < 0 THEN 'negative_production' "
    "WHEN production > 0 AND area = 0 THEN 'output_without_area' END AS reason FROM crops) "
    "WHERE reason IS NOT NULL"
)


def crop_records_validate_job(spark: SparkSession, root: str) -> DataFrame:
    """Write valid records and quarantined ones as two tables; returns the quarantine."""
    valid, rejected = validate(cleaned_crops(spark, root))
    folder = new_run_folder(spark, "crop_records_validate")
    write_table(valid, f"{folder}/valid")
    write_table(rejected, f"{folder}/quarantine")
    return spark.read.schema(rejected.schema).parquet(f"{folder}/quarantine")


# --------------------------------------------------------------------------- totals and rankings


def top_crops(crops: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` crops with the largest total; all-NULL totals stay and rank last."""
    return ranking.top_groups(crops, ["crop"], "production", "total", k)


CROP_TOP_CROPS_SQL = _with_crops(
    "SELECT crop, sum(production) AS total FROM crops GROUP BY crop "
    "ORDER BY total DESC NULLS LAST, crop ASC LIMIT 5"
)


def crop_top_crops_job(spark: SparkSession, root: str) -> DataFrame:
    return top_crops(cleaned_crops(spark, root))


def top_state_crop_years(crops: DataFrame, k: int = 7) -> DataFrame:
    """Known; the ``k`` (state, crop, year) groups with the largest total rounded to 2 places."""
    keys = ["state_name", "crop", "crop_year"]
    totals = known(crops).groupBy(*keys).agg(round_half_up(F.sum("production"), 2).alias("total"))
    return totals.orderBy(F.col("total").desc(), *keys).limit(k)


CROP_TOP_STATE_CROP_YEARS_SQL = _with_crops(
    "SELECT state_name, crop, crop_year, "
    "CAST(round(CAST(CAST(sum(production) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS total "
    "FROM known GROUP BY ALL ORDER BY total DESC, state_name, crop, crop_year LIMIT 7"
)


def crop_top_state_crop_years_job(spark: SparkSession, root: str) -> DataFrame:
    return top_state_crop_years(cleaned_crops(spark, root))


def top_district_crops(crops: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (district, crop) groups with the largest total; same-named districts merge."""
    return ranking.top_groups(crops, ["district_name", "crop"], "production", "total", k)


CROP_TOP_DISTRICT_CROPS_SQL = _with_crops(
    "SELECT district_name, crop, sum(production) AS total FROM crops GROUP BY ALL "
    "ORDER BY total DESC NULLS LAST, district_name, crop LIMIT 5"
)


def crop_top_district_crops_job(spark: SparkSession, root: str) -> DataFrame:
    return top_district_crops(cleaned_crops(spark, root))


def staple_districts(crops: DataFrame, chosen: Sequence[str] = STAPLE_CROPS) -> DataFrame:
    """Known; total per state, district and crop for ``chosen`` crops, largest first."""
    rows = known(crops).where(F.col("crop").isin(list(chosen)))
    totals = summaries.sum_by(rows, ["state_name", "district_name", "crop"], "production", "total")
    return totals.orderBy(F.col("total").desc())


CROP_STAPLE_DISTRICTS_SQL = _with_crops(
    "SELECT state_name, district_name, crop, sum(production) AS total FROM known "
    "WHERE crop IN ('Wheat', 'Rice') GROUP BY ALL ORDER BY total DESC"
)


def crop_staple_districts_job(spark: SparkSession, root: str) -> DataFrame:
    return staple_districts(cleaned_crops(spark, root))


def top_crops_per_season(crops: DataFrame, chosen: Sequence[str] = RANKED_SEASONS, k: int = 3) -> DataFrame:
    """Known; in each chosen season the ``k`` crops with the largest rounded total.

    One scan, one aggregate and one ranking window over the (season, crop)
    totals, rather than a separately scanned branch per season.
    """
    rows = known(crops).where(F.col("season").isin(list(chosen)))
    totals = rows.groupBy("season", "crop").agg(round_half_up(F.sum("production"), 2).alias("total"))
    ranked = ranking.top_k_per_group(totals, ["season"], [F.col("total").desc(), F.col("crop").asc()], k, "_rank")
    return ranked.drop("_rank").orderBy(F.col("season").asc(), F.col("total").desc(), F.col("crop").asc())


CROP_TOP_CROPS_PER_SEASON_SQL = _with_crops(
    """, totals AS (
  SELECT season, crop, CAST(round(CAST(CAST(sum(production) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS total
  FROM known GROUP BY season, crop
)
SELECT season, crop, total FROM (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY total DESC, crop) AS place FROM totals
) WHERE place <= 3 AND season IN ('Whole Year', 'Winter', 'Kharif', 'Summer')
ORDER BY season ASC, total DESC, crop ASC"""
)


def crop_top_crops_per_season_job(spark: SparkSession, root: str) -> DataFrame:
    return top_crops_per_season(cleaned_crops(spark, root))


def state_peaks_in_year(crops: DataFrame, year: int = PEAK_YEAR) -> DataFrame:
    """Known; largest single record per crop and state in ``year``; crop up, peak down."""
    rows = known(crops).where(F.col("crop_year") == year)
    peaks = summaries.max_by_group(rows, ["crop", "state_name"], "production", "peak")
    return peaks.orderBy(F.col("crop").asc(), F.col("peak").desc())


CROP_STATE_PEAKS_IN_YEAR_SQL = _with_crops(
    "SELECT crop, state_name, max(production) AS peak FROM known WHERE crop_year = 2010 GROUP BY ALL "
    "ORDER BY crop ASC, peak DESC"
)


def crop_state_peaks_in_year_job(spark: SparkSession, root: str) -> DataFrame:
    return state_peaks_in_year(cleaned_crops(spark, root))


def state_peaks(crops: DataFrame) -> DataFrame:
    """Known; largest single record per crop and state over all years; crop down, peak down."""
    peaks = summaries.max_by_group(known(crops), ["crop", "state_name"], "production", "peak")
    return peaks.orderBy(F.col("crop").desc(), F.col("peak").desc())


CROP_STATE_PEAKS_SQL = _with_crops(
    "SELECT crop, state_name, max(production) AS peak FROM known GROUP BY ALL ORDER BY crop DESC, peak DESC"
)


def crop_state_peaks_job(spark: SparkSession, root: str) -> DataFrame:
    return state_peaks(cleaned_crops(spark, root))


def yearly_trend(crops: DataFrame, chosen: Sequence[str] = TREND_CROPS) -> DataFrame:
    """Total per year and crop for ``chosen`` crops; absent years stay absent."""
    rows = crops.where(F.col("crop").isin(list(chosen)))
    return summaries.sum_by(rows, ["crop_year", "crop"], "production", "total")


CROP_YEARLY_TREND_SQL = _with_crops(
    "SELECT crop_year, crop, sum(production) AS total FROM crops "
    "WHERE crop IN ('Wheat', 'Rice', 'Groundnut') GROUP BY ALL"
)


def crop_yearly_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_trend(cleaned_crops(spark, root))


def drill_down(crops: DataFrame, year: int = DRILL_DOWN_YEAR, crop: str = DRILL_DOWN_CROP) -> DataFrame:
    """The records behind one trend point: one crop in one year."""
    return crops.where((F.col("crop_year") == year) & (F.col("crop") == crop))


CROP_DRILL_DOWN_SQL = _with_crops("SELECT * FROM crops WHERE crop_year = 2015 AND crop = 'Groundnut'")


def crop_drill_down_job(spark: SparkSession, root: str) -> DataFrame:
    return drill_down(cleaned_crops(spark, root))


def state_totals(crops: DataFrame, chosen: Sequence[str] = STATE_TOTAL_CROPS) -> DataFrame:
    """Total per state and crop for ``chosen`` crops, largest first, NULL totals last."""
    rows = crops.where(F.col("crop").isin(list(chosen)))
    totals = summaries.sum_by(rows, ["state_name", "crop"], "production", "total")
    return totals.orderBy(F.col("total").desc_nulls_last())


CROP_STATE_TOTALS_SQL = _with_crops(
    "SELECT state_name, crop, sum(production) AS total FROM crops "
    "WHERE crop IN ('Wheat', 'Rice', 'Sugarcane') GROUP BY ALL ORDER BY total DESC NULLS LAST"
)


def crop_state_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return state_totals(cleaned_crops(spark, root))


def _sown(crops: DataFrame) -> DataFrame:
    return known(crops).where(F.col("area") > 0)


def top_yield(crops: DataFrame, crop: str = YIELD_CROP, k: int = 10) -> DataFrame:
    """The ``k`` districts with the highest production per hectare for ``crop``."""
    rows = _sown(crops).where(F.col("crop") == crop)
    keys = ["state_name", "district_name"]
    ratio = rows.groupBy(*keys).agg((F.sum("production") / F.sum("area")).alias("yield_per_area"))
    return ratio.orderBy(F.col("yield_per_area").desc(), *keys).limit(k)


CROP_TOP_YIELD_SQL = _with_crops(
    "SELECT state_name, district_name, sum(production) / sum(area) AS yield_per_area FROM known "
    "WHERE crop = 'Coconut' AND area > 0 GROUP BY ALL ORDER BY yield_per_area DESC, state_name, district_name "
    "LIMIT 10"
)


def crop_top_yield_job(spark: SparkSession, root: str) -> DataFrame:
    return top_yield(cleaned_crops(spark, root))


def yield_by_state_crop_year(crops: DataFrame) -> DataFrame:
    """Production, area and production per hectare per state, crop and year (sown rows)."""
    totals = _sown(crops).groupBy("state_name", "crop", "crop_year").agg(
        F.sum("production").alias("production"), F.sum("area").alias("area")
    )
    return totals.withColumn("yield_per_area", F.col("production") / F.col("area"))


CROP_YIELD_BY_STATE_CROP_YEAR_SQL = _with_crops(
    "SELECT state_name, crop, crop_year, sum(production) AS production, sum(area) AS area, "
    "sum(production) / sum(area) AS yield_per_area FROM known WHERE area > 0 GROUP BY ALL"
)


def crop_yield_by_state_crop_year_job(spark: SparkSession, root: str) -> DataFrame:
    return yield_by_state_crop_year(cleaned_crops(spark, root))


def leading_state(crops: DataFrame, year: int | None = None) -> DataFrame:
    """Known; for each crop the state with the largest total (in ``year`` if given);
    ties to the smallest state name."""
    rows = known(crops)
    if year is not None:
        rows = rows.where(F.col("crop_year") == year)
    totals = summaries.sum_by(rows, ["crop", "state_name"], "production", "total")
    return ranking.leader_per_group(totals, ["crop"], "state_name", "total")


_LEADER_SQL = (
    "SELECT crop, state_name, total FROM (SELECT crop, state_name, sum(production) AS total, "
    "row_number() OVER (PARTITION BY crop ORDER BY sum(production) DESC, state_name ASC) AS r "
    "FROM known {where} GROUP BY crop, state_name) WHERE r = 1"
)
CROP_LEADING_STATE_SQL = _with_crops(_LEADER_SQL.format(where=""))
CROP_LEADING_STATE_IN_YEAR_SQL = _with_crops(_LEADER_SQL.format(where="WHERE crop_year = 2010"))


def crop_leading_state_job(spark: SparkSession, root: str) -> DataFrame:
    return leading_state(cleaned_crops(spark, root))


def crop_leading_state_in_year_job(spark: SparkSession, root: str) -> DataFrame:
    return leading_state(cleaned_crops(spark, root), PEAK_YEAR)


def year_over_year(crops: DataFrame) -> DataFrame:
    """Known; total per state, crop and year, the previous calendar year's total and the change.

    The previous total comes from a range frame of exactly one year back, so a
    gap year gives NULL rather than an older year's total.  The window runs
    over the yearly totals, at most one row per year and (state, crop).
    """
    totals = summaries.sum_by(known(crops), ["state_name", "crop", "crop_year"], "production", "total")
    back_one = Window.partitionBy("state_name", "crop").orderBy("crop_year").rangeBetween(-1, -1)
    with_prev = totals.withColumn("prev_total", F.sum("total").over(back_one))
    return with_prev.withColumn("change", F.col("total") - F.col("prev_total"))


CROP_YEAR_OVER_YEAR_SQL = _with_crops(
    """, totals AS (SELECT state_name, crop, crop_year, sum(production) AS total FROM known GROUP BY ALL)
SELECT t.state_name, t.crop, t.crop_year, t.total, p.total AS prev_total, t.total - p.total AS change
FROM totals t LEFT JOIN totals p
  ON p.state_name = t.state_name AND p.crop = t.crop AND p.crop_year = t.crop_year - 1"""
)


def crop_year_over_year_job(spark: SparkSession, root: str) -> DataFrame:
    return year_over_year(cleaned_crops(spark, root))


def share_of_state(crops: DataFrame) -> DataFrame:
    """Known; each crop's total and its share of its state's total over all years."""
    totals = summaries.sum_by(known(crops), ["state_name", "crop"], "production", "total")
    state_sum = F.sum("total").over(Window.partitionBy("state_name"))
    with_sum = totals.withColumn("_state", state_sum)
    share = F.when(F.col("_state") != 0, F.col("total") / F.col("_state"))
    return with_sum.withColumn("share", share).drop("_state")


CROP_SHARE_OF_STATE_SQL = _with_crops(
    """, totals AS (SELECT state_name, crop, sum(production) AS total FROM known GROUP BY ALL)
SELECT state_name, crop, total,
       CASE WHEN sum(total) OVER (PARTITION BY state_name) <> 0
            THEN total / sum(total) OVER (PARTITION BY state_name) END AS share
FROM totals"""
)


def crop_share_of_state_job(spark: SparkSession, root: str) -> DataFrame:
    return share_of_state(cleaned_crops(spark, root))


def top_districts_per_state(crops: DataFrame, k: int = 3) -> DataFrame:
    """Known; the ``k`` districts with the largest total of each crop in each state."""
    totals = summaries.sum_by(known(crops), ["state_name", "crop", "district_name"], "production", "total")
    ranked = ranking.top_k_per_group(
        totals, ["state_name", "crop"], [F.col("total").desc(), F.col("district_name").asc()], k
    )
    return ranked.select("state_name", "crop", F.col("rank").cast("int").alias("rank"), "district_name", "total")


CROP_TOP_DISTRICTS_PER_STATE_SQL = _with_crops(
    "SELECT state_name, crop, CAST(rank AS INTEGER) AS rank, district_name, total FROM ("
    "SELECT state_name, crop, district_name, sum(production) AS total, row_number() OVER "
    "(PARTITION BY state_name, crop ORDER BY sum(production) DESC, district_name ASC) AS rank "
    "FROM known GROUP BY state_name, crop, district_name) WHERE rank <= 3"
)


def crop_top_districts_per_state_job(spark: SparkSession, root: str) -> DataFrame:
    return top_districts_per_state(cleaned_crops(spark, root))


# --------------------------------------------------------------------------- distributions


def production_quantiles(crops: DataFrame) -> DataFrame:
    """Quartiles of record production per crop: data values at the ranks nearest
    to ``p * n``, found exactly from a fixed-size sketch bracket."""
    return exact_quantiles(crops, ["crop"], "production", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


CROP_PRODUCTION_QUANTILES_SQL = _with_crops(
    """, ranked AS (
  SELECT crop, production AS v, row_number() OVER (PARTITION BY crop ORDER BY production) AS r,
         count(*) OVER (PARTITION BY crop) AS n
  FROM known
)
SELECT crop,
       max(v) FILTER (WHERE r = least(n, greatest(1, floor(n * 0.25 + 0.5)))) AS p25,
       max(v) FILTER (WHERE r = least(n, greatest(1, floor(n * 0.5 + 0.5)))) AS p50,
       max(v) FILTER (WHERE r = least(n, greatest(1, floor(n * 0.75 + 0.5)))) AS p75
FROM ranked GROUP BY crop"""
)


def crop_production_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return production_quantiles(cleaned_crops(spark, root))


def yield_outliers(crops: DataFrame, spread: float = 5.0) -> DataFrame:
    """Sown records whose production per hectare lies more than ``spread`` median
    absolute deviations from their crop's median (any deviation when that is 0).

    Both medians are exact and computed without gathering a crop in one task
    (see :func:`furrow.operators.order_stats.exact_median`).
    """
    rows = _sown(crops).withColumn("yield_per_area", F.col("production") / F.col("area"))
    medians = exact_median(rows, ["crop"], "yield_per_area", "crop_median")
    with_median = rows.join(medians, "crop")
    deviation = F.abs(F.col("yield_per_area") - F.col("crop_median"))
    mads = exact_median(with_median.withColumn("_dev", deviation), ["crop"], "_dev", "crop_mad")
    scored = with_median.join(mads, "crop")
    far = F.when(F.col("crop_mad") == 0, deviation > 0).otherwise(deviation > spread * F.col("crop_mad"))
    return scored.where(far).select(*CLEAN_COLUMNS, "yield_per_area", "crop_median", "crop_mad")


CROP_YIELD_OUTLIERS_SQL = _with_crops(
    """, used AS (SELECT *, production / area AS yield_per_area FROM known WHERE area > 0),
med AS (SELECT crop, median(yield_per_area) AS crop_median FROM used GROUP BY crop),
mad AS (SELECT u.crop, median(abs(u.yield_per_area - m.crop_median)) AS crop_mad
        FROM used u JOIN med m USING (crop) GROUP BY u.crop)
SELECT u.state_name, u.district_name, u.crop_year, u.season, u.crop, u.area, u.production,
       u.yield_per_area, m.crop_median, d.crop_mad
FROM used u JOIN med m USING (crop) JOIN mad d USING (crop)
WHERE CASE WHEN d.crop_mad = 0 THEN u.yield_per_area <> m.crop_median
           ELSE abs(u.yield_per_area - m.crop_median) > 5 * d.crop_mad END"""
)


def crop_yield_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return yield_outliers(cleaned_crops(spark, root))


def area_trend(crops: DataFrame) -> DataFrame:
    """Sown area per crop and year, with the records that report an area."""
    return crops.groupBy("crop_year", "crop").agg(F.sum("area").alias("area"), F.count("area").alias("n_rows"))


CROP_AREA_TREND_SQL = _with_crops(
    "SELECT crop_year, crop, sum(area) AS area, count(area) AS n_rows FROM crops GROUP BY crop_year, crop"
)


def crop_area_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return area_trend(cleaned_crops(spark, root))


def season_mix(crops: DataFrame) -> DataFrame:
    """Known; each season's total and share of a crop's production in a state.

    The shares come from a window over the (state, crop) seasons - at most six
    rows each - after the totals are aggregated.
    """
    totals = summaries.sum_by(known(crops), ["state_name", "crop", "season"], "production", "total")
    crop_sum = F.sum("total").over(Window.partitionBy("state_name", "crop"))
    with_sum = totals.withColumn("_crop", crop_sum)
    return with_sum.withColumn("share", F.when(F.col("_crop") != 0, F.col("total") / F.col("_crop"))).drop("_crop")


CROP_SEASON_MIX_SQL = _with_crops(
    """, totals AS (SELECT state_name, crop, season, sum(production) AS total FROM known GROUP BY ALL)
SELECT state_name, crop, season, total,
       CASE WHEN sum(total) OVER (PARTITION BY state_name, crop) <> 0
            THEN total / sum(total) OVER (PARTITION BY state_name, crop) END AS share
FROM totals"""
)


def crop_season_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return season_mix(cleaned_crops(spark, root))
