"""Frequent sets of items against a plain search and MLlib's FPGrowth."""

from __future__ import annotations

import random

from pyspark.ml.fpm import FPGrowth

from furrow.operators import itemsets


def test_sets_equal_those_of_fpgrowth(spark, monkeypatch):
    """Made-up baskets, nearly all different, some empty, in several blocks and counted a few sets at a time."""
    monkeypatch.setattr(itemsets, "COUNTING_BYTES", 1_000)
    draw = random.Random(5)
    names = [f"crop {i}" for i in range(14)]
    rows = [([name for i, name in enumerate(names) if draw.random() < 0.9 - i / 16],) for _ in range(1_003)] + [([],)] * 5
    baskets = spark.createDataFrame(rows, "items array<string>").repartition(5)
    found = itemsets.frequent_itemsets(spark, baskets, 101).collect()
    expected = FPGrowth(itemsCol="items", minSupport=100.5 / len(rows)).fit(baskets).freqItemsets.collect()
    assert sorted((sorted(r["items"]), r.freq) for r in found) == sorted((sorted(r["items"]), r.freq) for r in expected)
    assert max(len(r["items"]) for r in found) > 4


def test_nothing_frequent(spark):
    baskets = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "items array<string>")
    assert itemsets.frequent_itemsets(spark, baskets, 2).collect() == []
    assert len(itemsets.frequent_itemsets(spark, baskets, 0).collect()) == 3
