"""Matching rows without shared ids, on made-up tables with known matches."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from furrow.operators.linkage import OUTCOMES, learned_weights
from furrow.plans.course_matches import COMPARED, course_matches

COLUMNS = "course_title string, num_subscribers int, num_reviews int, num_lectures int, price float, content_duration float, level string, subject string, published_timestamp timestamp_ntz"


def made_up_courses(n: int) -> list[tuple]:
    pick = random.Random(5)
    words = ["guitar", "excel", "python", "design", "piano", "trading", "basics", "master", "complete", "course"]
    start = dt.datetime(2015, 1, 1)
    return [
        (" ".join(pick.sample(words, 4)).title(), pick.randrange(5000), pick.randrange(300), pick.randrange(5, 90), float(pick.randrange(0, 200, 5)),
         pick.randrange(1, 40) / 2, pick.choice(["All", "Expert"]), pick.choice("ABCD"), start + dt.timedelta(minutes=pick.randrange(10**6)))
        for _ in range(n)
    ]


def test_changed_copies_are_found_and_others_left(spark):
    """Made-up courses: half are exported with changed figures, a missing value and a shorter title; the rest of the export is new."""
    rows = made_up_courses(900)
    listed, fresh = rows[:600], rows[600:]
    records = []
    for i, row in enumerate(listed[:300]):
        values = [row[0].lower().rsplit(" ", 1)[0], row[1] + row[1] // 10, *row[2:]]
        values[(3, 4, 8)[i % 3]] = None
        records.append((i + 5000, *values))
    records += [(i + 9000, *row) for i, row in enumerate(fresh)]
    # Odd rows: nothing known, and two exact copies on both sides.
    copy = made_up_courses(901)[-1]
    records += [(1, *[None] * 9), (2, *copy), (3, *copy)]
    courses = [(i, *row) for i, row in enumerate(listed)] + [(7001, *[None] * 9), (7002, *copy), (7003, *copy)]
    found = course_matches(spark, spark.createDataFrame(records, "record_id long, " + COLUMNS), spark.createDataFrame(courses, "course_id long, " + COLUMNS))
    got = {r.record_id: r.course_id for r in found.collect()}
    assert len(set(got.values())) == len(got) == found.count()
    assert (got.pop(2), got.pop(3)) == (7002, 7003)
    right = sum(record - 5000 == course for record, course in got.items())
    assert right >= 0.97 * 300 and right >= 0.98 * len(got)
    assert all(0.5 < r.match_probability <= 1 for r in found.collect())


def test_empty_tables(spark):
    records, courses = spark.createDataFrame([], "record_id long, " + COLUMNS), spark.createDataFrame([], "course_id long, " + COLUMNS)
    some = spark.createDataFrame([(1, *made_up_courses(1)[0])], "course_id long, " + COLUMNS)
    assert course_matches(spark, records, courses).count() == 0 and course_matches(spark, records, some).count() == 0
    assert set(COMPARED) < set(courses.columns)


def test_weights_tell_matches_from_chance():
    """Made-up outcomes: two columns that agree in matches; by chance the first agrees in 1 of 2 pairs and the second hardly ever."""
    chance = np.array([[0.5, 0.499, 0.001], [0.99998, 1e-5, 1e-5]])
    weights, prior = learned_weights(np.array([[1, 1], [1, 0], [0, 0], [-1, 1]]), np.array([90.0, 500.0, 500.0, 5.0]), chance, 1e5, 50.0)
    assert weights.shape == (2, OUTCOMES) and weights[1, 1] > weights[0, 1] > 0 > weights[1, 0]
    assert 1e5 / (1 + np.exp(-prior)) == pytest.approx(95, rel=0.2)
