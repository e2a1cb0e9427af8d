"""Growth, level shifts and forecasts of crops."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from furrow.plans import crop_trends, crops
from furrow.sources.tables import CROP_RECORD_SCHEMA
from tests.compare import assert_same


def test_growth_and_forecast_match_their_sql(spark, sf01):
    assert_same(crop_trends.crop_growth_rates_job(spark, sf01), sf01, crop_trends.CROP_GROWTH_RATES_SQL)
    assert_same(crop_trends.crop_production_forecast_job(spark, sf01), sf01, crop_trends.CROP_PRODUCTION_FORECAST_SQL)


def test_forecast_beats_the_last_year(spark, sf01):
    records = crops.cleaned_crops(spark, sf01)
    last = {(r.state_name, r.crop): r.total for r in crop_trends.production_forecast(records, [2013]).collect() if r.total is not None}
    rows = [r for r in crop_trends.production_forecast(records, [2014]).collect() if r.total is not None and (r.state_name, r.crop) in last]
    error = lambda guess: np.mean([abs(math.log1p(guess(r)) - math.log1p(r.total)) for r in rows])
    assert error(lambda r: r.predicted_total) <= 0.9 * error(lambda r: last[r.state_name, r.crop])


def every_split(x: list[float]) -> list[int]:
    n = len(x)
    price = math.log(n) / (n - 1) * sum((b - a) ** 2 for a, b in zip(x, x[1:]))
    best = None
    for k in range(n // 3):
        for cuts in combinations(range(3, n - 2), k):
            edges = [0, *cuts, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                cost = k * price + sum(np.var(x[a:b]) * (b - a) for a, b in zip(edges, edges[1:]))
                if best is None or cost < best[0] - 1e-9:
                    best = cost, list(cuts)
    return best[1]


def test_levels_equal_trying_every_split():
    rng = np.random.default_rng(0)
    for _ in range(60):
        n = int(rng.integers(6, 15))
        x = (np.repeat(rng.normal(0, 3, 5), 3)[:n] + rng.normal(0, rng.choice([0.0, 0.5, 2.0]), n)).tolist()
        assert crop_trends.level_starts(x) == every_split(x)
    assert crop_trends.level_starts([2.0] * 12) == crop_trends.level_starts([1.0, 5.0]) == []


def test_level_shift_rows(spark):
    """A made-up district whose yield doubles in 2004; repeated rows, gaps and unusable rows change nothing."""
    rows = [("S", "D", year, "Kharif", "Rice", 10.0, 20.0 if year < 2004 else 40.0) for year in range(1998, 2012) if year != 2000]
    rows += [("S", "D", 2001, "Kharif", "Rice", 10.0, 20.0), ("S", "D", 2002, "Rabi", "Rice", 0.0, 99.0), ("S", "D", 2012, "Rabi", "Rice", 5.0, None)]
    found = crop_trends.level_shifts(spark.createDataFrame(rows, CROP_RECORD_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("S", "D", "Rice", 2004, pytest.approx(2.0), pytest.approx(4.0))]
