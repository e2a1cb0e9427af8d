"""Sequences of leading crops equal counting every sequence."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from furrow.plans import crop_sequences, crops
from furrow.sources.tables import CROP_RECORD_SCHEMA


def counted(records, percent):
    """Every sequence of at least ``percent`` of the districts, by listing all of each district's sequences."""
    areas = defaultdict(float)
    for r in records:
        if r.area is not None and r.area > 0:
            areas[r.state_name, r.district_name, r.crop_year, r.crop] += r.area
    years = defaultdict(list)
    for (state, district, year, crop), area in areas.items():
        years[state, district, year].append((-area, crop))
    leaders = defaultdict(list)
    for state, district, year in sorted(years):
        crop = min(years[state, district, year])[1]
        series = leaders[state, district]
        if not series or series[-1] != crop:
            series.append(crop)
    n = Counter()
    for series in leaders.values():
        n.update({picked for k in range(1, len(series) + 1) for picked in combinations(series, k)})
    total = len(leaders)
    return {
        " > ".join(s): (len(s), c, c / total, c / n[s[:-1]], c / n[s[:-1]] * total / n[s[-1:]])
        for s, c in n.items()
        if len(s) > 1 and c * 100 >= percent * total
    }


def check(spark, records, percent):
    found = crop_sequences.crop_sequences(spark, records, percent).collect()
    want = counted(records.collect(), percent)
    assert {r.crops: tuple(r)[1:] for r in found} == {k: pytest.approx(v) for k, v in want.items()}
    assert len(found) == len(want)
    return want


def test_sequences_of_made_up_districts(spark):
    """Ties, a crop that comes back, repeated rows, years without area and a district with one crop."""
    led = {"A": "RRWRM", "B": "RWWM", "C": "WRM", "D": "R", "E": "MMRW"}
    rows = [("S", d, 2000 + i, "Kharif", crop, 5.0, None) for d, series in led.items() for i, crop in enumerate(series)]
    rows += rows[:3]
    rows += [("S", "B", 2000, "Rabi", "Z", 5.0, 1.0), ("S", "C", 2009, "Rabi", "Z", 0.0, 1.0), ("S", "F", 2001, "Rabi", "Z", None, 1.0)]
    want = check(spark, spark.createDataFrame(rows, CROP_RECORD_SCHEMA), 40)
    assert want["R > W > M"][:2] == (3, 2) and want["R > M"][1] == 3


def test_sequences_of_the_records(spark, sf001):
    records = crops.cleaned_crops(spark, sf001)
    assert check(spark, records, 20)


def test_no_records(spark):
    assert crop_sequences.crop_sequences(spark, spark.createDataFrame([], CROP_RECORD_SCHEMA)).collect() == []
