"""Balanced tables add up, and equal the same fitting done on a matrix."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from furrow.operators.balancing import balanced
from furrow.plans import crop_trends, crops
from furrow.sources.tables import CROP_RECORD_SCHEMA


def tables(spark, values, rows, columns):
    cells = [(i, j, float(v)) for i, line in enumerate(values) for j, v in enumerate(line)]
    return (
        spark.createDataFrame(cells, "i int, j int, v double"),
        spark.createDataFrame(list(enumerate(map(float, rows))), "i int, total double"),
        spark.createDataFrame(list(enumerate(map(float, columns))), "j int, total double"),
    )


def test_balanced_equals_fitting_a_matrix(spark):
    rng = np.random.default_rng(1)
    values = rng.uniform(1, 9, (5, 4)) * (rng.random((5, 4)) > 0.2)
    goal = values * rng.uniform(0.5, 2, (5, 1)) * rng.uniform(0.5, 2, (1, 4))  # so that the totals can be met
    cells, rows, columns = tables(spark, values, goal.sum(1), goal.sum(0))
    found = np.zeros_like(values)
    for r in balanced(spark, cells, "v", rows, columns, close=1e-7).collect():
        found[r.i, r.j] = r.balanced
    assert found == pytest.approx(goal, rel=1e-5)


def test_totals_that_cannot_be_met(spark):
    """The only cell of row 0 lies in column 0, whose total is smaller."""
    cells, rows, columns = tables(spark, [[1, 0], [1, 1]], [5, 1], [2, 4])
    with pytest.raises(ValueError, match="after 4 passes"):
        balanced(spark, cells, "v", rows, columns, most_passes=4)


def test_areas_add_up_to_states_and_crops(spark, sf01):
    records = crops.cleaned_crops(spark, sf01)
    year = crop_trends.COMING_YEAR
    found = crop_trends.balanced_areas(spark, records).collect()
    land = crop_trends.usual_area(records, year).first().total
    for key in ("state_name", "crop"):
        want = {r[0]: r.total for r in crop_trends.usual_area(records, year, key).collect()}
        scale = land / sum(want.values())
        sums = defaultdict(float)
        for r in found:
            sums[r[key]] += r.balanced_area
        assert sums == {k: pytest.approx(v * scale, rel=2e-4) for k, v in want.items()}


def test_areas_without_records(spark):
    assert crop_trends.balanced_areas(spark, spark.createDataFrame([], CROP_RECORD_SCHEMA)).collect() == []
