"""How crops develop over the years: growth rates, lasting changes of level, and forecasts of production and area."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.balancing import balanced
from furrow.plans.crops import CROPS_CLEANED_SQL, cleaned_crops, known
from furrow.sources.sinks import written

LAST_FULL_YEAR = 2014  # later records are incomplete
LEAST_LEVEL = 3  # years


def yearly_yields(crops: DataFrame, *place: str) -> DataFrame:
    """Production, area and yield per ``place``, crop and year; years that produced nothing are left out."""
    sown = known(crops).where(F.col("area") > 0).groupBy(*place, "crop", "crop_year")
    totals = sown.agg(F.sum("production").alias("production"), F.sum("area").alias("area")).where(F.col("production") > 0)
    return totals.withColumn("yield", F.col("production") / F.col("area"))


def growth_rates(crops: DataFrame, last_year: int = LAST_FULL_YEAR) -> DataFrame:
    """Yearly growth factors of production, area and yield of each crop in each state, from lines through their logarithms.

    ``instability`` is how far, as a factor, production usually strays from its line.
    """
    years = yearly_yields(crops.where(F.col("crop_year") <= last_year), "state_name")
    year = F.col("crop_year").cast("double")
    slope = lambda figure: F.regr_slope(F.log(figure), year)
    production = F.log("production")
    residual = F.regr_syy(production, year) - F.pow(F.regr_sxy(production, year), F.lit(2)) / F.regr_sxx(production, year)
    fitted = years.groupBy("state_name", "crop").agg(
        F.count("*").cast("int").alias("n_years"),
        F.exp(slope("production")).alias("production_growth"),
        F.exp(slope("area")).alias("area_growth"),
        F.exp(slope("yield")).alias("yield_growth"),
        residual.alias("residual"),
    )
    spread = F.sqrt(F.greatest("residual", F.lit(0.0)) / (F.col("n_years") - 2))
    return fitted.where("n_years >= 3").withColumn("instability", F.exp(spread)).drop("residual")


CROP_GROWTH_RATES_SQL = f"""
WITH years AS (
  SELECT state_name, crop, crop_year, ln(sum(production)) AS p, ln(sum(area)) AS a
  FROM ({CROPS_CLEANED_SQL}) WHERE production IS NOT NULL AND area > 0 AND crop_year <= 2014
  GROUP BY ALL HAVING sum(production) > 0
), lines AS (
  SELECT *, regr_slope(p, crop_year) OVER w AS b, regr_intercept(p, crop_year) OVER w AS c
  FROM years WINDOW w AS (PARTITION BY state_name, crop)
)
SELECT state_name, crop, CAST(count(*) AS INTEGER) AS n_years, exp(regr_slope(p, crop_year)) AS production_growth,
       exp(regr_slope(a, crop_year)) AS area_growth, exp(regr_slope(p - a, crop_year)) AS yield_growth,
       exp(sqrt(sum((p - b * crop_year - c) ** 2) / (count(*) - 2))) AS instability
FROM lines GROUP BY state_name, crop HAVING count(*) >= 3
"""


def crop_growth_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return growth_rates(cleaned_crops(spark, root))


def level_starts(x: list[float], least: int = LEAST_LEVEL) -> list[int]:
    """Where new levels begin in a series, so that squared distances from levels plus a price per level are smallest.

    A new level costs ln(n) / (n - 1) times the squared steps of the series.
    Of equally good cuts the fewest count, then the earliest.  Works from the
    end: the best cuts of each rest of the series are known when it is needed.
    """
    n = len(x)
    if n < 2 * least:
        return []
    centre = sum(x) / n
    x = [value - centre for value in x]
    sums, squares = list(accumulate(x, initial=0.0)), list(accumulate((v * v for v in x), initial=0.0))
    price = log(n) / (n - 1) * sum((b - a) ** 2 for a, b in zip(x, x[1:]))
    close = 1e-12 * (squares[-1] + price)  # costs so near each other are equal but for rounding
    best: dict[int, tuple[float, list[int]]] = {}
    for i in range(n - least, -1, -1):
        distance = lambda j: squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)
        cost, cuts = distance(n), []
        for j in range(i + least, n - least + 1):
            total, more = distance(j) + price + best[j][0], [j, *best[j][1]]
            if total < cost - close or (total <= cost + close and (len(more), more) < (len(cuts), cuts)):
                cost, cuts = total, more
        best[i] = cost, cuts
    return best[0][1]


def level_shifts(crops: DataFrame) -> DataFrame:
    """Years in which a crop's yield in a district moved to a new level, with the usual yield before and after.

    A series has one value for each year, so it is short enough for one call.
    """

    @F.arrow_udf("array<struct<crop_year:int,yield_before:double,yield_after:double>>")
    def shifts(series: pa.Array) -> pa.Array:
        out = []
        for points in series.to_pylist():
            x = [point["x"] for point in points]
            edges = [0, *level_starts(x), len(x)]
            levels = [exp(sum(x[a:b]) / (b - a)) for a, b in zip(edges, edges[1:])]
            out.append([{"crop_year": points[at]["crop_year"], "yield_before": a, "yield_after": b} for at, a, b in zip(edges[1:], levels, levels[1:])])
        return pa.array(out, pa.list_(pa.struct([("crop_year", pa.int32()), ("yield_before", pa.float64()), ("yield_after", pa.float64())])))

    place = ["state_name", "district_name", "crop"]
    years = yearly_yields(crops, "state_name", "district_name").select(*place, F.struct("crop_year", F.log("yield").alias("x")).alias("point"))
    series = years.groupBy(*place).agg(F.array_sort(F.collect_list("point")).alias("points")).where(F.size("points") >= 2 * LEAST_LEVEL)
    return series.select(*place, F.inline(shifts("points")))


def crop_level_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    return level_shifts(cleaned_crops(spark, root))


FORECAST_YEARS = (2014, 2015)
FADING = 0.9  # weight of each year against the next


def production_forecast(crops: DataFrame, years: Sequence[int] = FORECAST_YEARS) -> DataFrame:
    """Each state's forecast production of each crop for ``years``, beside the ``total`` reported so far.

    The forecast is a fading mean of the logarithms of all earlier years'
    totals.  Single years stray far from it both ways, so it beats the last
    year's total as a forecast.
    """
    totals = known(crops).groupBy("state_name", "crop", "crop_year").agg(F.sum("production").alias("total"))
    ahead = totals.withColumnRenamed("crop_year", "year").select("*", F.explode(F.array(*map(F.lit, years))).alias("crop_year"))
    age = F.col("crop_year") - F.col("year")
    weight = F.when(age > 0, F.pow(F.lit(FADING), age))
    found = ahead.where(age >= 0).groupBy("state_name", "crop", "crop_year").agg(
        F.max(F.when(age == 0, F.col("total"))).alias("total"),
        F.expm1(F.sum(weight * F.log1p("total")) / F.sum(weight)).alias("predicted_total"),
    )
    return found.where("predicted_total IS NOT NULL")


CROP_PRODUCTION_FORECAST_SQL = f"""
WITH totals AS (
  SELECT state_name, crop, crop_year, sum(production) AS total
  FROM ({CROPS_CLEANED_SQL}) WHERE production IS NOT NULL GROUP BY ALL
), means AS (
  SELECT state_name, crop, y.crop_year,
         sum(0.9 ** (y.crop_year - t.crop_year) * ln(1 + total)) / sum(0.9 ** (y.crop_year - t.crop_year)) AS mean
  FROM totals t JOIN (SELECT unnest([2014, 2015]) AS crop_year) y ON t.crop_year < y.crop_year
  GROUP BY ALL
)
SELECT state_name, crop, crop_year, total, exp(mean) - 1 AS predicted_total
FROM means LEFT JOIN totals USING (state_name, crop, crop_year)
"""


def crop_production_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return production_forecast(cleaned_crops(spark, root))


COMING_YEAR = 2015


def usual_area(crops: DataFrame, year: int, *keys: str) -> DataFrame:
    """The sown area to expect in ``year`` for each value of ``keys``: a fading mean over the logarithms of earlier years."""
    earlier = crops.where((F.col("area") > 0) & (F.col("crop_year") < year))
    sown = earlier.groupBy(*keys, "crop_year").agg(F.log(F.sum("area")).alias("x"))
    weight = F.pow(F.lit(FADING), year - F.col("crop_year"))
    return sown.groupBy(*keys).agg(F.exp(F.sum(weight * F.col("x")) / F.sum(weight)).alias("total"))


def balanced_areas(spark: SparkSession, crops: DataFrame, year: int = COMING_YEAR) -> DataFrame:
    """Each state's expected area of each crop in ``year``, alone and in balance with whole states and whole crops.

    A state's single crops vary so much from year to year that their forecasts add up
    to too little, while forecasts for a whole state or a whole crop are steadier.  ``balanced_area``
    adds up to those, which in turn add up to the forecast for all land: use it for totals.
    For one crop in one state, ``expected_area``, its own forecast, is slightly closer.
    """
    cells = usual_area(crops, year, "state_name", "crop").withColumnRenamed("total", "expected_area")
    land = usual_area(crops, year).first()

    def shared_out(key: str) -> DataFrame:
        totals = written(spark, usual_area(crops, year, key), "usual_areas")
        whole = totals.agg(F.sum("total")).first()[0]
        return totals.withColumn("total", F.col("total") * ((land.total / whole) if whole else 1.0))

    found = balanced(spark, cells, "expected_area", shared_out("state_name"), shared_out("crop"))
    return found.select("state_name", "crop", F.lit(year).alias("crop_year"), "expected_area", F.col("balanced").alias("balanced_area"))


def crop_balanced_areas_job(spark: SparkSession, root: str) -> DataFrame:
    return balanced_areas(spark, cleaned_crops(spark, root))
