"""Generic operators on small tables built here, against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from furrow.operators import latest, quality, sketches, summaries


def test_distinct_tuples_keep_null_members(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "y int, c string")
    got = {tuple(r.t) for r in summaries.distinct_tuples(df, ["y", "c"], "t").collect()}
    assert got == {(1, "a"), (None, "a"), (None, None)}


def test_union_distinct_removes_overlap_and_repeats(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(2,), (3,), (None,)], "x int")
    assert sorted((r.x is None, r.x) for r in summaries.union_distinct(a, b).collect()) == [
        (False, 1), (False, 2), (False, 3), (True, None)
    ]


def test_sketch_quantiles_meet_their_rank_error(spark):
    rng = random.Random(3)
    values = [("k", float(rng.randint(0, 1_000_000))) for _ in range(20_000)]
    df = spark.createDataFrame(values, "k string, v double")
    row = sketches.approx_quantiles(df, "v", ["k"], {"p50": 0.5, "p90": 0.9}, accuracy=1000).first()
    ordered = sorted(v for _, v in values)
    for name, p in (("p50", 0.5), ("p90", 0.9)):
        rank = ordered.index(row[name]) + 1
        assert abs(rank - p * len(ordered)) <= len(ordered) / 1000 + 1


def test_first_broken_rule_wins_and_nulls_break_nothing(spark):
    df = spark.createDataFrame([(1, -1), (-5, -1), (None, None), (3, 2)], "a int, b int")
    rules = [("neg_a", F.col("a") < 0), ("neg_b", F.col("b") < 0)]
    valid, rejected = quality.quarantine(df, rules)
    assert sorted((r.a, r.reason) for r in rejected.collect()) == [(-5, "neg_a"), (1, "neg_b")]
    assert sorted((r.a is None, r.a) for r in valid.collect()) == [(False, 3), (True, None)]


def test_latest_per_key_ignores_arrival_order(spark):
    rows = [(1, 10, 1, "x"), (1, 10, 2, "y"), (1, 9, 5, "z"), (2, 1, 1, "w"), (1, 10, 2, "y")]
    want = {1: (10, 2, "y"), 2: (1, 1, "w")}
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "k int, t int, r int, v string").repartition(3)
        got = {row.k: (row.t, row.r, row.v) for row in latest.latest_per_key(df, ["k"], ["t", "r"]).collect()}
        assert got == want


def test_previous_in_series_equals_plain_lag(spark):
    rng = random.Random(11)
    rows, seen = [], set()
    while len(rows) < 600:
        k, t = rng.randint(0, 5), rng.randint(0, 400)
        if (k, t) not in seen:
            seen.add((k, t))
            rows.append((k, t, rng.choice([None, rng.randint(0, 99)])))
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = latest.previous_in_series(df, ["k"], "t", "v", (F.col("t") / 37).cast("int"), "prev")
    prev = {}
    for k in {r[0] for r in rows}:
        series = sorted((t, v) for kk, t, v in rows if kk == k)
        for (t0, v0), (t1, _) in zip(series, series[1:]):
            prev[(k, t1)] = v0
    for r in got.collect():
        assert r.prev == prev.get((r.k, r.t))


def test_key_conflicts_count_rows_and_versions(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, None), (3, None)], "k int, v string")
    got = {r.k: (r.n_rows, r.n_versions) for r in summaries.key_conflicts(df, ["k"]).collect()}
    assert got == {1: (3, 2)}
