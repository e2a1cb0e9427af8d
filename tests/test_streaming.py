"""Streaming jobs equal their batch counterparts, also after a stop and restart."""

from __future__ import annotations

import tempfile
import time
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from furrow.plans import crops, listings
from furrow.sources.catalogue import parse_lines
from furrow.sources.tables import read_table
from furrow.streaming import catalogue as cat_stream
from furrow.streaming import common
from furrow.streaming import crops as crop_stream
from furrow.streaming import listings as listing_stream
from tests.compare import normalise
from tests.conftest import data_root

ROOT = f"{data_root()}/odd"


def rows(df):
    return sorted(normalise([tuple(r) for r in df.collect()]))


def land(df, n_files: int, order: str | None = None) -> str:
    """Lay a table out as ``n_files`` Parquet files, written one after another."""
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    if order:
        ranked = df.withColumn("_piece", F.ntile(n_files).over(Window.orderBy(order)))
    else:
        ranked = df.withColumn("_piece", (F.abs(F.hash(*df.columns)) % n_files).cast("int"))
    for piece in range(1, n_files + 1) if order else range(n_files):
        ranked.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.mode("append").parquet(folder)
    return folder


def work():
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    return f"{base}/out", f"{base}/checkpoint"


def stop_after_first_batch(query):
    deadline = time.time() + 120
    while time.time() < deadline and not any(p["numInputRows"] > 0 for p in query.recentProgress):
        time.sleep(0.5)
    query.stop()


def test_catalogue_stream_equals_batch_after_restart(spark):
    lines = read_table(spark, ROOT, "catalogue_lines")
    landing = land(lines, 4)
    out, ckpt = work()
    stop_after_first_batch(cat_stream.start_catalogue_ingest(spark, landing, out, ckpt, 1, trigger_once=False))
    got = cat_stream.catalogue_ingest(spark, landing, out, ckpt)
    want, want_rej = parse_lines(lines)
    assert rows(got) == rows(want)
    assert rows(cat_stream.catalogue_outcomes(spark, out)[1]) == rows(want_rej)
    cat_stream.add_lines(out)(lines, 99)  # the same lines delivered again
    assert [t.count() for t in cat_stream.catalogue_outcomes(spark, out)] == [want.count(), want_rej.count()]


def test_crop_stream_totals_equal_batch_after_restart(spark):
    records = read_table(spark, ROOT, "crop_records")
    landing = land(records, 4)
    out, ckpt = work()
    stop_after_first_batch(crop_stream.start_crop_totals(spark, landing, out, ckpt, 1, trigger_once=False))
    got = crop_stream.crop_totals(spark, landing, out, ckpt)
    want = crop_stream.running_totals(records)
    assert rows(got) == rows(want)
    assert got.count() == crops.clean_crops(records).select("state_name", "crop").distinct().count()


def test_latest_figures_stream_equals_upsert(spark):
    snaps = read_table(spark, ROOT, "listing_snapshots")
    ids = listings.listed_ids(spark, ROOT)
    landing = land(snaps, 5, order="received_at")
    out, ckpt = work()
    stop_after_first_batch(listing_stream.start_latest_figures(spark, landing, ids, out, ckpt, 1, trigger_once=False))
    got = listing_stream.latest_figures_job(spark, landing, ids, out, ckpt)
    assert rows(got) == rows(listings.current_figures(snaps, ids))


def test_a_replaced_table_keeps_its_last_versions(spark):
    """A repeated batch and a version that was never finished change nothing; another run's versions stay."""
    out, _ = work()
    replace = common.replace_table(out)
    for batch in (0, 1, 2, 2, 3):
        replace(spark.range(batch + 1), batch)
    assert len(common.stored_versions(spark, out)) == 2
    Path(f"{out}/version-{9:012d}-unfinished").mkdir()
    assert common.current_table(spark, out).count() == 4
    common.replace_table(out)(spark.range(7), 4)
    assert len(common.stored_versions(spark, out)) == 3 and common.current_table(spark, out).count() == 7


def test_daily_scrapes_stream_equals_batch(spark):
    snaps = read_table(spark, ROOT, "listing_snapshots")
    landing = land(snaps, 5, order="received_at")
    out, ckpt = work()
    stop_after_first_batch(listing_stream.start_daily_scrapes(spark, landing, out, ckpt, 1, trigger_once=False))
    got = listing_stream.daily_scrapes_job(spark, landing, out, ckpt)
    assert rows(got) == rows(listings.daily_scrapes(snaps))


def test_daily_scrapes_stream_ignores_arrival_order(spark):
    """Twenty files in an order unrelated to arrival times, with a restart and a file delivered twice."""
    snaps = read_table(spark, ROOT, "listing_snapshots")
    landing = land(snaps, 20)
    snaps.limit(50).write.mode("append").parquet(landing)
    out, ckpt = work()
    stop_after_first_batch(listing_stream.start_daily_scrapes(spark, landing, out, ckpt, 1, trigger_once=False))
    got = listing_stream.daily_scrapes_job(spark, landing, out, ckpt, 3)
    assert rows(got) == rows(listings.daily_scrapes(snaps))


def test_scrapes_an_hour_apart_stay_apart_when_clocks_change(spark):
    """Stored times are instants in any session zone: made-up scrapes around the end of summer time."""
    folder = tempfile.mkdtemp(prefix="zones-", dir="/tmp")
    times = "TIMESTAMP_NTZ '2017-11-05 05:30:00'", "TIMESTAMP_NTZ '2017-11-05 06:30:00'"
    union = " UNION ALL ".join(f"SELECT 1L AS course_id, {t} AS scraped_at, {t} AS received_at" for t in times)
    spark.sql(union).write.parquet(f"{folder}/listing_snapshots.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found = read_table(spark, folder, "listing_snapshots").select(F.unix_seconds("scraped_at")).collect()
            assert sorted(r[0] for r in found) == [1509859800, 1509863400]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
