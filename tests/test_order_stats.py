"""Exact medians and quantiles equal brute force, on both the small-group and the bracket path."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from furrow.operators.order_stats import exact_median, exact_quantiles
from furrow.plans.crops import cleaned_crops
from tests.conftest import data_root


def groups(df, key, col):
    out = {}
    for r in df.where(F.col(col).isNotNull()).select(key, col).collect():
        out.setdefault(r[0], []).append(float(r[1]))
    return {k: sorted(v) for k, v in out.items()}


def nearest(vals, p):
    n = len(vals)
    return vals[min(n, max(1, math.floor(n * p + 0.5))) - 1]


@pytest.fixture(scope="module")
def skewed(spark):
    # made-up values: one key holds a third of the rows and many ties
    hot = [("hot", float(i % 7)) for i in range(3000)]
    rest = [(f"k{i % 40}", float((i * 7919) % 1000) / 8) for i in range(6000)]
    nulls = [(None, 1.0), (None, 3.0), ("k1", None)]
    return spark.createDataFrame(hot + rest + nulls, "k string, v double")


@pytest.mark.parametrize("accuracy,small", [(10_000, 100_000), (20, 0)], ids=["small-groups", "bracket"])
def test_median_and_quantiles_on_skewed_keys(spark, skewed, accuracy, small):
    want = groups(skewed, "k", "v")
    med = {r.k: r.median for r in exact_median(skewed, ["k"], "v", accuracy=accuracy, small_group_rows=small).collect()}
    assert med == {k: statistics.median(v) for k, v in want.items()}
    probs = {"p10": 0.1, "p50": 0.5, "p99": 0.99}
    got = {r.k: r for r in exact_quantiles(skewed, ["k"], "v", probs, accuracy, small).collect()}
    assert got.keys() == want.keys()
    for k, vals in want.items():
        for name, p in probs.items():
            assert got[k][name] == nearest(vals, p)


def test_bracket_path_on_crop_yields(spark):
    records = cleaned_crops(spark, f"{data_root()}/sf0.01").where((F.col("area") > 0) & F.col("production").isNotNull())
    ys = records.withColumn("y", F.col("production") / F.col("area"))
    want = {k: v for k, v in groups(ys, "crop", "y").items() if len(v) >= 10}
    got = {r.crop: r.median for r in exact_median(ys, ["crop"], "y", accuracy=20, small_group_rows=0).collect()}
    for crop, vals in want.items():
        assert got[crop] == statistics.median(vals)
