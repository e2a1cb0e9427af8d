"""Listing re-scrapes: current figures, quality rules and subscriber changes.

Snapshots arrive by ``received_at``, some days late, some twice, some as
corrections (same ``course_id`` and ``scraped_at``, later ``received_at``).
Every result here depends only on the set of rows, never on arrival order:
winners are chosen by (``scraped_at``, ``received_at``), and identical copies
collapse in aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.text import trim_spaces
from furrow.functions.time import utc_date, utc_wall_clock
from furrow.operators.latest import latest_per_key, previous_in_series
from furrow.operators.quality import quarantine
from furrow.sources.sinks import new_run_folder, write_table, written
from furrow.sources.tables import read_table

FIGURES = ["num_subscribers", "num_reviews", "price", "is_paid", "status"]
CURRENT_COLUMNS = ["course_id", *FIGURES, "as_of"]


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_snapshots")


def listed_ids(spark: SparkSession, root: str) -> DataFrame:
    """The ids of all listings, stored so that Spark can split a listing with many snapshots in joins with them."""
    return written(spark, read_table(spark, root, "course_listings").select("course_id").distinct(), "listed_ids")


def current_versions(snaps: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per listed course: figures of its latest scrape (then latest arrival), and when they arrived.

    The latest row is found first, so a listing with many snapshots costs one
    row per task and no more in the join with the listed ids.
    """
    rows = snaps.where(F.col("scraped_at").isNotNull()).select("course_id", "scraped_at", "received_at", *FIGURES)
    latest = latest_per_key(rows, ["course_id"], ["scraped_at", "received_at"]).join(ids, "course_id", "left_semi")
    return latest.select("course_id", *FIGURES, F.col("scraped_at").alias("as_of"), "received_at")


def current_figures(snaps: DataFrame, ids: DataFrame) -> DataFrame:
    """``current_versions`` without the time of arrival."""
    return current_versions(snaps, ids).select(*CURRENT_COLUMNS)


def merge_current(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current`` by ``course_id``; both are ``current_versions``.

    The newer scrape wins, and of one scrape the later arrival, so a correction
    replaces its original whichever is merged first.  Merging the same rows
    again changes nothing.
    """
    return latest_per_key(current.unionByName(updates), ["course_id"], ["as_of", "received_at"]).select(*current.columns)


def upsert_figures(spark: SparkSession, snaps: DataFrame, ids: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge a batch of snapshots into the ``current`` table and store the result as its next version.

    Readers of the old version are not disturbed.  Without ``current`` the
    batch makes the first version.
    """
    updates = current_versions(snaps, ids)
    return written(spark, updates if current is None else merge_current(current, updates), "listing_current_figures")


LISTING_SNAPSHOT_UPSERT_SQL = """
SELECT course_id, num_subscribers, num_reviews, price, is_paid, status, scraped_at AS as_of
FROM (
  SELECT s.*, row_number() OVER (PARTITION BY course_id ORDER BY scraped_at DESC, received_at DESC,
         num_subscribers DESC NULLS LAST, num_reviews DESC NULLS LAST, price DESC NULLS LAST,
         is_paid DESC NULLS LAST, status DESC NULLS LAST) AS r
  FROM listing_snapshots s
  WHERE scraped_at IS NOT NULL AND course_id IN (SELECT course_id FROM course_listings)
) WHERE r = 1
"""


def listing_snapshot_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the current-figures table from all snapshots and store it."""
    return upsert_figures(spark, snapshots(spark, root), listed_ids(spark, root)).select(*CURRENT_COLUMNS)


def validation_rules(known_flag: str = "_listed") -> list[tuple[str, Column]]:
    """Rules for snapshots, in the order they are checked."""
    return [
        ("no_scrape_time", F.col("scraped_at").isNull()),
        ("unknown_course", F.col(known_flag).isNull()),
        ("negative_count", (F.col("num_subscribers") < 0) | (F.col("num_reviews") < 0)),
        ("received_before_scrape", F.col("received_at") < F.col("scraped_at")),
    ]


def validate(snaps: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)`` snapshots; repeated rows stay repeated."""
    flagged = snaps.join(ids.withColumn("_listed", F.lit(True)), "course_id", "left")
    valid, rejected = quarantine(flagged, validation_rules())
    cols = ["course_id", "scraped_at", "received_at", "num_subscribers", "num_reviews"]
    return valid.drop("_listed"), rejected.select(*cols, "reason")


LISTING_SNAPSHOT_VALIDATE_SQL = """
SELECT * FROM (
  SELECT course_id, scraped_at, received_at, num_subscribers, num_reviews,
         CASE WHEN scraped_at IS NULL THEN 'no_scrape_time'
              WHEN course_id NOT IN (SELECT course_id FROM course_listings) THEN 'unknown_course'
              WHEN num_subscribers < 0 OR num_reviews < 0 THEN 'negative_count'
              WHEN received_at < scraped_at THEN 'received_before_scrape' END AS reason
  FROM listing_snapshots
) WHERE reason IS NOT NULL
"""


def listing_snapshot_validate_job(spark: SparkSession, root: str) -> DataFrame:
    """Write valid snapshots and the quarantine as two tables; returns the quarantine."""
    valid, rejected = validate(snapshots(spark, root), listed_ids(spark, root))
    folder = new_run_folder(spark, "listing_snapshot_validate")
    write_table(valid, f"{folder}/valid")
    write_table(rejected, f"{folder}/quarantine")
    return spark.read.schema(rejected.schema).parquet(f"{folder}/quarantine")


def subscriber_deltas(snaps: DataFrame) -> DataFrame:
    """Per course and scrape time (latest arrival wins): subscribers, the previous
    scrape's subscribers and the change."""
    rows = snaps.where(F.col("scraped_at").isNotNull()).select(
        "course_id", "scraped_at", "received_at", "num_subscribers"
    )
    kept = latest_per_key(rows, ["course_id", "scraped_at"], ["received_at"]).drop("received_at")
    with_prev = previous_in_series(
        kept, ["course_id"], "scraped_at", "num_subscribers", utc_date("scraped_at"), "prev_subscribers"
    )
    delta = F.col("num_subscribers").cast("bigint") - F.col("prev_subscribers").cast("bigint")
    return with_prev.select("course_id", "scraped_at", "num_subscribers", "prev_subscribers", delta.alias("delta"))


LISTING_SUBSCRIBER_DELTAS_SQL = """
WITH kept AS (
  SELECT course_id, scraped_at, num_subscribers FROM (
    SELECT *, row_number() OVER (PARTITION BY course_id, scraped_at
                                 ORDER BY received_at DESC, num_subscribers DESC NULLS LAST) AS r
    FROM listing_snapshots WHERE scraped_at IS NOT NULL
  ) WHERE r = 1
)
SELECT course_id, scraped_at, num_subscribers,
       lag(num_subscribers) OVER (PARTITION BY course_id ORDER BY scraped_at) AS prev_subscribers,
       CAST(num_subscribers AS BIGINT)
         - CAST(lag(num_subscribers) OVER (PARTITION BY course_id ORDER BY scraped_at) AS BIGINT) AS delta
FROM kept
"""


def listing_subscriber_deltas_job(spark: SparkSession, root: str) -> DataFrame:
    return subscriber_deltas(snapshots(spark, root))


LATE_AFTER_SECONDS = 2 * 24 * 3600


def daily_scrapes(snaps: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of scrape: on-time snapshots, their distinct courses, and late rows.

    Identical re-deliveries count once.  A row is late when it arrives more
    than ``late_after_seconds`` after its scrape.
    """
    rows = snaps.where(F.col("scraped_at").isNotNull()).distinct()
    late = F.unix_micros("received_at") - F.unix_micros("scraped_at") > late_after_seconds * 1_000_000
    tagged = rows.select(utc_date("scraped_at").alias("day"), "course_id", late.alias("_late"))
    return tagged.groupBy("day").agg(
        F.count(F.when(~F.col("_late"), 1)).alias("n_snapshots"),
        F.count_distinct(F.when(~F.col("_late"), F.col("course_id"))).alias("n_courses"),
        F.count(F.when(F.col("_late"), 1)).alias("n_late"),
    )


LISTING_DAILY_SCRAPES_SQL = """
WITH rows AS (SELECT DISTINCT * FROM listing_snapshots WHERE scraped_at IS NOT NULL),
tagged AS (SELECT CAST(scraped_at AS DATE) AS day, course_id,
                  received_at > scraped_at + INTERVAL 172800 SECOND AS late FROM rows)
SELECT day, count(*) FILTER (WHERE NOT late) AS n_snapshots,
       count(DISTINCT course_id) FILTER (WHERE NOT late) AS n_courses,
       count(*) FILTER (WHERE late) AS n_late
FROM tagged GROUP BY day
"""


def listing_daily_scrapes_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_scrapes(snapshots(spark, root))


def status_changes(snaps: DataFrame) -> DataFrame:
    """Scrapes where a listing's status differs from its previous scrape's (NULL counts as a status).

    Per (course, scrape time) the latest arrival wins, as for subscriber changes.
    """
    rows = snaps.where(F.col("scraped_at").isNotNull()).select("course_id", "scraped_at", "received_at", "status")
    kept = latest_per_key(rows, ["course_id", "scraped_at"], ["received_at"]).drop("received_at")
    kept = kept.withColumn("_seen", F.struct(F.lit(True).alias("present"), F.col("status").alias("status")))
    with_prev = previous_in_series(kept, ["course_id"], "scraped_at", "_seen", utc_date("scraped_at"), "_prev")
    changed = F.col("_prev").isNotNull() & ~F.col("_prev.status").eqNullSafe(F.col("status"))
    return with_prev.where(changed).select(
        "course_id", "scraped_at", F.col("_prev.status").alias("prev_status"), "status"
    )


LISTING_STATUS_CHANGES_SQL = """
WITH kept AS (
  SELECT course_id, scraped_at, status FROM (
    SELECT *, row_number() OVER (PARTITION BY course_id, scraped_at
                                 ORDER BY received_at DESC, status DESC NULLS LAST) AS r
    FROM listing_snapshots WHERE scraped_at IS NOT NULL
  ) WHERE r = 1
), seq AS (
  SELECT *, lag(status) OVER (PARTITION BY course_id ORDER BY scraped_at) AS prev_status,
         row_number() OVER (PARTITION BY course_id ORDER BY scraped_at) AS k
  FROM kept
)
SELECT course_id, scraped_at, prev_status, status FROM seq
WHERE k > 1 AND prev_status IS DISTINCT FROM status
"""


def listing_status_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return status_changes(snapshots(spark, root))


def course_subjects(listing_rows: DataFrame) -> DataFrame:
    """One subject per listed course id: the smallest non-NULL trimmed subject of its rows."""
    return listing_rows.groupBy("course_id").agg(F.min(trim_spaces("subject")).alias("subject"))


def subject_growth(snaps: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Per UTC month of scrape and subject: listings scraped that month and the sum of
    each one's last scraped subscriber figure in the month.

    The last scrape per (course, month) is a struct-max aggregate; the subject
    comes from a per-course aggregate of the listings, joined by course id.
    """
    rows = snaps.where(F.col("scraped_at").isNotNull()).select(
        "course_id",
        F.trunc(utc_date("scraped_at"), "month").alias("_month"),
        "scraped_at",
        "received_at",
        "num_subscribers",
    )
    last = latest_per_key(rows, ["course_id", "_month"], ["scraped_at", "received_at"])
    with_subject = last.join(course_subjects(listing_rows), "course_id")
    return with_subject.groupBy(F.col("_month").alias("month"), "subject").agg(
        F.count(F.lit(1)).alias("n_courses"), F.sum("num_subscribers").alias("subscribers")
    )


LISTING_SUBJECT_GROWTH_SQL = """
WITH last AS (
  SELECT course_id, month, num_subscribers FROM (
    SELECT course_id, CAST(date_trunc('month', scraped_at) AS DATE) AS month, num_subscribers,
           row_number() OVER (PARTITION BY course_id, date_trunc('month', scraped_at)
                              ORDER BY scraped_at DESC, received_at DESC, num_subscribers DESC NULLS LAST) AS r
    FROM listing_snapshots WHERE scraped_at IS NOT NULL
  ) WHERE r = 1
), subjects AS (
  SELECT course_id, min(trim(subject, ' ')) AS subject FROM course_listings GROUP BY course_id
)
SELECT l.month, s.subject, count(*) AS n_courses, CAST(sum(l.num_subscribers) AS BIGINT) AS subscribers
FROM last l JOIN subjects s USING (course_id)
GROUP BY l.month, s.subject
"""


def listing_subject_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return subject_growth(snapshots(spark, root), read_table(spark, root, "course_listings"))


def price_changes(snaps: DataFrame) -> DataFrame:
    """Scrapes where a listing's price or paid flag differs from its previous scrape's
    (NULLs count as values); the latest arrival per (course, scrape time) wins."""
    rows = snaps.where(F.col("scraped_at").isNotNull()).select(
        "course_id", "scraped_at", "received_at", "price", "is_paid"
    )
    kept = latest_per_key(rows, ["course_id", "scraped_at"], ["received_at"]).drop("received_at")
    kept = kept.withColumn("_seen", F.struct(F.col("price").alias("price"), F.col("is_paid").alias("is_paid")))
    with_prev = previous_in_series(kept, ["course_id"], "scraped_at", "_seen", utc_date("scraped_at"), "_prev")
    changed = F.col("_prev").isNotNull() & ~(
        F.col("_prev.price").eqNullSafe(F.col("price")) & F.col("_prev.is_paid").eqNullSafe(F.col("is_paid"))
    )
    return with_prev.where(changed).select(
        "course_id",
        "scraped_at",
        F.col("_prev.price").alias("prev_price"),
        "price",
        F.col("_prev.is_paid").alias("prev_is_paid"),
        "is_paid",
    )


LISTING_PRICE_CHANGES_SQL = """
WITH kept AS (
  SELECT course_id, scraped_at, price, is_paid FROM (
    SELECT *, row_number() OVER (PARTITION BY course_id, scraped_at
                                 ORDER BY received_at DESC, price DESC NULLS LAST, is_paid DESC NULLS LAST) AS r
    FROM listing_snapshots WHERE scraped_at IS NOT NULL
  ) WHERE r = 1
), seq AS (
  SELECT *, lag(price) OVER w AS prev_price, lag(is_paid) OVER w AS prev_is_paid, row_number() OVER w AS k
  FROM kept WINDOW w AS (PARTITION BY course_id ORDER BY scraped_at)
)
SELECT course_id, scraped_at, prev_price, price, prev_is_paid, is_paid FROM seq
WHERE k > 1 AND (prev_price IS DISTINCT FROM price OR prev_is_paid IS DISTINCT FROM is_paid)
"""


def listing_price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return price_changes(snapshots(spark, root))


# Snapshots that one task sorts at a time while listings are followed over time.
HISTORY_ROWS_PER_TASK = 300_000


def dealt_by_day(rows: DataFrame, day: Column, n_rows: int | None) -> DataFrame:
    """``rows`` with their ``_day``, dealt out by listing and day before they are sorted.

    ``n_rows``, about how many there are, sets the number of tasks, so that a
    task's memory does not grow with the table.
    """
    n_tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil((n_rows or 0) / HISTORY_ROWS_PER_TASK))
    return rows.withColumn("_day", day).repartition(n_tasks, "course_id", "_day")


def revenue_by_month(valid: DataFrame, listing_rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """New subscribers and what they paid, per UTC month of scrape and subject.

    ``valid`` snapshots break no rule.  A scrape's gain is its subscribers less
    those of the listing's previous scrape with a figure; only gains count, at
    the price of that scrape.  NULL prices add nothing.  ``n_rows`` is about the
    number of snapshots (see ``dealt_by_day``).
    """
    rows = valid.where(F.col("num_subscribers").isNotNull()).select(
        "course_id", "scraped_at", "received_at", "num_subscribers", "price"
    )
    dealt = dealt_by_day(rows, utc_date("scraped_at"), n_rows)
    kept = latest_per_key(dealt, ["course_id", "_day", "scraped_at"], ["received_at"]).drop("received_at")
    with_prev = previous_in_series(kept, ["course_id"], "scraped_at", "num_subscribers", F.col("_day"), "_prev")
    gain = F.col("num_subscribers").cast("bigint") - F.col("_prev").cast("bigint")
    gains = with_prev.select(
        "course_id", F.trunc(utc_date("scraped_at"), "month").alias("month"), "price", gain.alias("_gain")
    ).where(F.col("_gain") > 0)
    # one row per listing and month before the join, so a listing scraped often is no hot key
    monthly = gains.groupBy("course_id", "month").agg(
        F.sum("_gain").alias("_gain"), F.sum(F.col("_gain") * F.col("price").cast("double")).alias("_revenue")
    )
    return monthly.join(course_subjects(listing_rows), "course_id", "left").groupBy("month", "subject").agg(
        F.sum("_gain").alias("new_subscribers"), F.sum("_revenue").alias("revenue")
    )


LISTING_REVENUE_BY_MONTH_SQL = """
WITH kept AS (
  SELECT course_id, scraped_at, num_subscribers, price FROM (
    SELECT *, row_number() OVER (PARTITION BY course_id, scraped_at ORDER BY received_at DESC,
                                 num_subscribers DESC, price DESC NULLS LAST) AS r
    FROM listing_snapshots
    WHERE scraped_at IS NOT NULL AND num_subscribers >= 0 AND coalesce(num_reviews, 0) >= 0
      AND coalesce(received_at >= scraped_at, true) AND course_id IN (SELECT course_id FROM course_listings)
  ) WHERE r = 1
), gains AS (
  SELECT *, num_subscribers - lag(num_subscribers) OVER (PARTITION BY course_id ORDER BY scraped_at) AS gain FROM kept
), subjects AS (
  SELECT course_id, min(trim(subject, ' ')) AS subject FROM course_listings GROUP BY course_id
)
SELECT CAST(date_trunc('month', scraped_at) AS DATE) AS month, subject,
       CAST(sum(gain) AS BIGINT) AS new_subscribers, sum(gain * CAST(price AS DOUBLE)) AS revenue
FROM gains LEFT JOIN subjects USING (course_id) WHERE gain > 0 GROUP BY ALL
"""


def listing_revenue_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    snaps = snapshots(spark, root)
    valid, _ = validate(snaps, listed_ids(spark, root))
    return revenue_by_month(valid, read_table(spark, root, "course_listings"), snaps.count())


# The figures as they stood when each month of 2017 ended.
MONTH_ENDS = [*(f"2017-{month:02}-01" for month in range(2, 13)), "2018-01-01"]


def figure_history(valid: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Every state of each listing's figures, with the time from ``scraped_at`` up to ``valid_to`` for which it holds.

    ``valid`` snapshots break no rule.  Of one scrape the latest arrival
    counts.  The last state has no end.  Arrival order and repeated rows change nothing.
    ``n_rows`` is about the number of snapshots (see ``dealt_by_day``).
    """
    rows = valid.select("course_id", "scraped_at", "received_at", *FIGURES)
    dealt = dealt_by_day(rows, -F.unix_date(utc_date("scraped_at")), n_rows)
    kept = latest_per_key(dealt, ["course_id", "_day", "scraped_at"], ["received_at"])
    # The next scrape is the previous one in reversed time.
    backward = kept.withColumn("_back", -F.unix_micros("scraped_at"))
    history = previous_in_series(backward, ["course_id"], "_back", "scraped_at", F.col("_day"), "valid_to")
    return history.select("course_id", "scraped_at", "valid_to", *FIGURES)


def figures_as_of(history: DataFrame, dates: Sequence[str]) -> DataFrame:
    """The figures of every listing as they stood just before each of ``dates`` began, in UTC.

    One pass over the history: each state is handed to the dates that it holds for.
    """
    start, end = utc_wall_clock("scraped_at"), utc_wall_clock("valid_to")
    held = F.filter(
        F.array(*[F.lit(d).cast("date") for d in dates]),
        lambda d: (start < d.cast("timestamp_ntz")) & (end.isNull() | (end >= d.cast("timestamp_ntz"))),
    )
    return history.select(F.explode(held).alias("as_of_date"), "course_id", "scraped_at", *FIGURES)


LISTING_FIGURES_AS_OF_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY course_id, scraped_at ORDER BY received_at DESC,
             num_subscribers DESC NULLS LAST, num_reviews DESC NULLS LAST, price DESC NULLS LAST,
             is_paid DESC NULLS LAST, status DESC NULLS LAST) AS r
    FROM listing_snapshots
    WHERE scraped_at IS NOT NULL AND coalesce(num_subscribers, 0) >= 0 AND coalesce(num_reviews, 0) >= 0
      AND received_at >= scraped_at AND course_id IN (SELECT course_id FROM course_listings)
  ) WHERE r = 1
), dates AS (
  SELECT CAST(unnest(generate_series(DATE '2017-02-01', DATE '2018-01-01', INTERVAL 1 MONTH)) AS DATE) AS as_of_date
)
SELECT as_of_date, course_id, scraped_at, num_subscribers, num_reviews, price, is_paid, status
FROM (
  SELECT dates.as_of_date, kept.* EXCLUDE (r),
         row_number() OVER (PARTITION BY as_of_date, course_id ORDER BY scraped_at DESC) AS latest
  FROM dates JOIN kept ON scraped_at < as_of_date
) WHERE latest = 1
"""


def listing_figures_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the history of all listings' figures, and read from it how they stood at each month's end."""
    snaps = snapshots(spark, root)
    valid, _ = validate(snaps, listed_ids(spark, root))
    return figures_as_of(written(spark, figure_history(valid, snaps.count()), "listing_figure_history"), MONTH_ENDS)
