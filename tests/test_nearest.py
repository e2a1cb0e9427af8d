"""Nearest items and district mixes against comparing every pair."""

from __future__ import annotations

from collections import defaultdict
from math import hypot

import pytest

from furrow.operators.nearest import nearest_items, unit_vectors
from furrow.plans.crop_mixes import nearest_mixes
from furrow.plans.crops import cleaned_crops


def cosines(mixes: dict, item) -> dict:
    """Similarity of ``item`` to every other item it shares a name with."""
    length = {i: hypot(*mix.values()) for i, mix in mixes.items()}
    mine = mixes[item]
    return {
        other: sum(w * mix[n] for n, w in mine.items() if n in mix) / length[item] / length[other]
        for other, mix in mixes.items()
        if other != item and mine.keys() & mix.keys()
    }


def share_found(mixes: dict, found: dict, k: int) -> float:
    """Share of the rows due that are at least as similar as the last one due; checks every row found."""
    due = good = 0
    for item in mixes:
        true = cosines(mixes, item)
        best = sorted(true.values(), reverse=True)[:k]
        rows = sorted(found.get(item, []))
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) and len({r[1] for r in rows}) == len(rows) <= k
        assert [r[2] for r in rows] == pytest.approx([true[r[1]] for r in rows])
        assert [r[2] for r in rows] == sorted((r[2] for r in rows), reverse=True)
        due += len(best)
        good += sum(r[2] >= best[-1] - 1e-9 for r in rows)
    return good / due


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_district_mixes(spark, request, table):
    crops = cleaned_crops(spark, request.getfixturevalue(table))
    mixes, found = defaultdict(lambda: defaultdict(float)), defaultdict(list)
    for r in crops.where("area > 0").collect():
        mixes[r.state_name, r.district_name][r.crop] += r.area
    for r in nearest_mixes(spark, crops).collect():
        found[r.state_name, r.district_name].append((r.rank, (r.near_state, r.near_district), r.similarity))
    assert share_found(mixes, found, 5) >= 0.95


def test_small_groups_crowds_and_loners(spark):
    """Made-up items: a crowd of equals, a loner, and a spread that takes several levels of groups."""
    mixes = {f"same{i}": {"a": 2.0} for i in range(60)} | {"loner": {"z": 1.0}}
    mixes |= {f"i{i}": {"a": 1.0, "b": i % 13 + 1.0, "c": i * 7 % 31 + 1.0} for i in range(300)}
    rows = spark.createDataFrame([(i, n, w) for i, mix in mixes.items() for n, w in mix.items()], "who string, name string, weight double")
    found = defaultdict(list)
    for r in nearest_items(spark, unit_vectors(rows, ["who"], "name", "weight"), ["who"], k=4, group_size=32).collect():
        found[r.item.who].append((r.rank, r.near.who, r.similarity))
    assert share_found(mixes, found, 4) >= 0.9 and "loner" not in found
    assert all(len(found[f"same{i}"]) == 4 and found[f"same{i}"][3][2] == 1.0 for i in range(60))
    assert nearest_items(spark, unit_vectors(rows.limit(0), ["who"], "name", "weight"), ["who"]).count() == 0
