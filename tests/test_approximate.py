"""Approximate queries meet their error bounds against exact answers."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from furrow.plans import courses, crops
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


def root(scale):
    return f"{data_root()}/{scale}"


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_titles_within_five_percent(spark, scale):
    est = courses.course_approx_distinct_titles_job(spark, root(scale)).first().n_titles
    exact = courses.course_distinct_titles_job(spark, root(scale)).first().n_titles
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_districts_per_state_within_five_percent(spark, scale):
    est = {r.state_name: r.n_districts for r in crops.crop_approx_distinct_districts_job(spark, root(scale)).collect()}
    exact = {r.state_name: r.n_districts for r in crops.crop_districts_per_state_job(spark, root(scale)).collect()}
    assert est.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(est[state] - n) <= 0.05 * n


def rank_ok(sorted_vals, value, q):
    """Some 1-based rank holding ``value`` lies within 0.01 n of q n, or, where no
    integer rank lies that close, is a rank nearest to q n."""
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    if lo > hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= max(0.01 * n, abs(target - round(target + 1e-9)), 0.5 if target % 1 == 0.5 else 0)


def check_quantiles(df, key, col, result, probs):
    values = {}
    for r in df.where(F.col(col).isNotNull()).select(key, col).collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r[0]: r for r in result.collect()}
    assert got.keys() == values.keys()
    for k, vals in values.items():
        vals.sort()
        row = got[k]
        picked = [row[name] for name in probs]
        assert picked == sorted(picked)
        for name, q in probs.items():
            assert rank_ok(vals, row[name], q), (k, name, row[name])


@pytest.mark.parametrize("scale", SCALES)
def test_subscriber_percentiles(spark, scale):
    cleaned = courses.cleaned_courses(spark, root(scale))
    check_quantiles(
        cleaned, "subject", "num_subscribers", courses.subscriber_percentiles(cleaned),
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


@pytest.mark.parametrize("scale", SCALES)
def test_production_quantiles(spark, scale):
    cleaned = crops.cleaned_crops(spark, root(scale))
    check_quantiles(
        cleaned, "crop", "production", crops.production_quantiles(cleaned), {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_bounds(spark, scale):
    exact = {r.word: r.n for r in courses.course_title_keywords_job(spark, root(scale)).collect()}
    total = sum(exact.values())
    got = {r.word: r.n for r in courses.course_title_heavy_hitters_job(spark, root(scale)).collect()}
    assert got
    for word, n in exact.items():
        if n >= 0.005 * total:
            assert word in got
        if n < 0.004 * total:
            assert word not in got
    for word, n in got.items():
        assert abs(n - exact[word]) <= 0.001 * total


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "job,sql",
    [
        (courses.course_subscriber_percentiles_job, courses.COURSE_SUBSCRIBER_PERCENTILES_SQL),
        (crops.crop_production_quantiles_job, crops.CROP_PRODUCTION_QUANTILES_SQL),
        (courses.course_title_heavy_hitters_job, courses.COURSE_TITLE_HEAVY_HITTERS_SQL),
    ],
    ids=["percentiles", "quantiles", "heavy_hitters"],
)
def test_exact_forms_match_sql(spark, scale, job, sql):
    from tests.compare import assert_same

    assert_same(job(spark, root(scale)), root(scale), sql)
