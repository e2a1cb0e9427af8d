"""Listing re-scrape analyses equal their DuckDB statements."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from furrow.plans import listings as s
from tests.compare import assert_same
from tests.conftest import data_root

CASES = [
    (s.listing_snapshot_upsert_job, s.LISTING_SNAPSHOT_UPSERT_SQL),
    (s.listing_snapshot_validate_job, s.LISTING_SNAPSHOT_VALIDATE_SQL),
    (s.listing_subscriber_deltas_job, s.LISTING_SUBSCRIBER_DELTAS_SQL),
    (s.listing_daily_scrapes_job, s.LISTING_DAILY_SCRAPES_SQL),
    (s.listing_status_changes_job, s.LISTING_STATUS_CHANGES_SQL),
    (s.listing_subject_growth_job, s.LISTING_SUBJECT_GROWTH_SQL),
    (s.listing_price_changes_job, s.LISTING_PRICE_CHANGES_SQL),
    (s.listing_revenue_by_month_job, s.LISTING_REVENUE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, job, sql):
    root = f"{data_root()}/{scale}"
    assert_same(job(spark, root), root, sql)


def test_batches_merge_in_any_order(spark):
    """Rows are dealt to batches at random, so that corrections and their originals are apart."""
    root = f"{data_root()}/odd"
    snaps, ids = s.snapshots(spark, root), s.listed_ids(spark, root)
    part = F.pmod(F.xxhash64("received_at", "course_id"), F.lit(3))
    batches = [snaps.where(part == i) for i in range(3)]

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    whole = rows(s.current_versions(snaps, ids))
    for order in ((0, 1, 2), (2, 0, 1, 0)):
        table = None
        for i in order:
            table = s.upsert_figures(spark, batches[i], ids, table)
        assert rows(table) == whole


def test_a_correction_wins_whichever_comes_first(spark):
    """A made-up scrape, corrected from 100 to 90 subscribers a day later."""
    schema = s.snapshots(spark, f"{data_root()}/odd").schema
    day = lambda n: datetime(2017, 5, n)
    rows = [(1, day(1), day(n), subscribers, 5, 9.5, True, "live") for n, subscribers in ((2, 100), (3, 90))]
    ids = spark.createDataFrame([(1,)], "course_id long")
    for order in (rows, rows[::-1]):
        table = None
        for row in order:
            table = s.upsert_figures(spark, spark.createDataFrame([row], schema), ids, table)
        assert [r.num_subscribers for r in table.collect()] == [90]
