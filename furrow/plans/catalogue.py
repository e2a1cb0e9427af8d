"""Ingest of catalogue export lines, and the current catalogue built from all sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.latest import latest_per_key
from furrow.operators.ranking import top_k_per_group
from furrow.plans import listings
from furrow.plans.courses import CLEAN_COLUMNS, clean_courses
from furrow.sources.catalogue import LISTING_FIELDS, parse_lines
from furrow.sources.sinks import new_run_folder, write_table, written
from furrow.sources.tables import read_table


# The same parse in DuckDB, whose regular expressions have no lookahead: split at every
# comma, then join pieces back while the running count of quotes is odd.
COURSE_CSV_INGEST_SQL = r"""
WITH lines AS (
  SELECT DISTINCT file_name, line_no, line FROM catalogue_lines WHERE line_no <> 1 AND line <> ''
), pieces AS (
  SELECT file_name, line_no, line, p.piece, p.i
  FROM lines, LATERAL (SELECT unnest(string_split(line, ',')) AS piece,
                              generate_subscripts(string_split(line, ','), 1) AS i) p
), marked AS (
  SELECT *, sum(length(piece) - length(replace(piece, '"', ''))) OVER w AS quotes_upto
  FROM pieces WINDOW w AS (PARTITION BY file_name, line_no ORDER BY i)
), fielded AS (
  SELECT *, coalesce(sum(CASE WHEN quotes_upto % 2 = 0 THEN 1 ELSE 0 END) OVER
           (PARTITION BY file_name, line_no ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS f
  FROM marked
), fields AS (
  SELECT file_name, line_no, f, string_agg(piece, ',' ORDER BY i) AS raw
  FROM fielded GROUP BY file_name, line_no, f
), per_line AS (
  SELECT l.file_name, l.line_no,
         (length(l.line) - length(replace(l.line, '"', ''))) % 2 = 1 AS unclosed,
         list(CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
                   THEN replace(raw[2:length(raw) - 1], '""', '"') ELSE raw END ORDER BY f) AS vals
  FROM lines l JOIN fields USING (file_name, line_no)
  GROUP BY l.file_name, l.line_no, l.line
), accepted AS (
  SELECT file_name, line_no, list_transform(vals, lambda v: nullif(v, '')) AS v
  FROM per_line WHERE NOT unclosed AND len(vals) = 12
)
SELECT file_name, line_no,
       TRY_CAST(v[1] AS BIGINT) AS course_id, v[2] AS course_title, v[3] AS url,
       CASE lower(v[4]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_paid,
       TRY_CAST(v[5] AS FLOAT) AS price, TRY_CAST(v[6] AS INTEGER) AS num_subscribers,
       TRY_CAST(v[7] AS INTEGER) AS num_reviews, TRY_CAST(v[8] AS INTEGER) AS num_lectures,
       v[9] AS level, TRY_CAST(v[10] AS FLOAT) AS content_duration, v[11] AS published_timestamp,
       v[12] AS subject
FROM accepted
"""


def course_csv_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse every export line; write typed listings and the quarantine as tables.

    Returns the stored typed listings.
    """
    listings, rejects = parse_lines(read_table(spark, root, "catalogue_lines"))
    folder = new_run_folder(spark, "course_csv_ingest")
    write_table(listings, f"{folder}/listings")
    write_table(rejects, f"{folder}/quarantine")
    return spark.read.schema(listings.schema).parquet(f"{folder}/listings")


REFRESHED = ["num_subscribers", "num_reviews", "price", "is_paid"]


def best_listings(raw: DataFrame) -> DataFrame:
    """One cleaned listing per course: the one with the most subscribers, then the first by the other columns."""
    others = [F.col(c).asc_nulls_first() for c in CLEAN_COLUMNS if c not in ("course_id", "num_subscribers")]
    order = [F.col("num_subscribers").desc_nulls_last(), *others]
    return top_k_per_group(clean_courses(raw), ["course_id"], order, 1, "_rank").drop("_rank")


def refreshed(courses: DataFrame, valid_snapshots: DataFrame) -> DataFrame:
    """``courses`` with the figures of each one's latest valid re-scrape where they are known."""
    seen = latest_per_key(
        valid_snapshots.select("course_id", "scraped_at", "received_at", *listings.FIGURES),
        ["course_id"],
        ["scraped_at", "received_at"],
    )
    seen = seen.select("course_id", F.struct("scraped_at", *listings.FIGURES).alias("_seen"))
    columns = [F.coalesce(f"_seen.{c}", c).alias(c) if c in REFRESHED else F.col(c) for c in CLEAN_COLUMNS]
    return courses.join(seen, "course_id", "left").select(
        *columns, F.col("_seen.status").alias("status"), F.col("_seen.scraped_at").alias("as_of")
    )


def current_catalogue(raw: DataFrame, valid_snapshots: DataFrame) -> DataFrame:
    """One row per course: its best-known listing with the figures of its latest valid re-scrape.

    Both choices depend on the rows alone, so repeated, late or reordered
    input gives the same catalogue.
    """
    return refreshed(best_listings(raw), valid_snapshots)


def course_catalogue_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the current catalogue from listings, export files and re-scrapes.

    Rejected export lines and invalid re-scrapes are stored beside it, with reasons.
    """
    exported, rejected_lines = parse_lines(read_table(spark, root, "catalogue_lines"))
    valid, rejected_snapshots = listings.validate(listings.snapshots(spark, root), listings.listed_ids(spark, root))
    exported = exported.where(F.col("course_id").isNotNull()).select(*LISTING_FIELDS)
    table = current_catalogue(read_table(spark, root, "course_listings").unionByName(exported), valid)
    folder = new_run_folder(spark, "course_catalogue_build")
    write_table(rejected_lines, f"{folder}/rejected_lines")
    write_table(rejected_snapshots, f"{folder}/rejected_snapshots")
    write_table(table, f"{folder}/catalogue")
    return spark.read.schema(table.schema).parquet(f"{folder}/catalogue")


UNLISTED = ("retired", "draft")  # states in which a course is not on offer
MID_YEAR = "2017-07-01T00:00:00Z"


def version_changes(old: DataFrame, new: DataFrame, ignored: Sequence[str] = ("as_of",)) -> DataFrame:
    """``course_id, change, changed_columns`` for each course on offer that differs between two catalogue versions.

    ``change`` is ``added``, ``removed`` or ``changed``; the last names the
    columns that differ, apart from ``ignored`` ones.  NULLs are equal to each other.
    """
    compared = [c for c in new.columns if c not in ("course_id", *ignored)]

    def offered(version: DataFrame, name: str) -> DataFrame:
        shown = version.where(F.col("status").isNull() | ~F.col("status").isin(*UNLISTED))
        return shown.select("course_id", F.struct(*compared).alias(name))

    both = offered(old, "old").join(offered(new, "new"), "course_id", "full")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared]), lambda c: c.isNotNull()
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    found = both.select("course_id", change.alias("change"), F.when(change == "changed", F.array_join(differing, ",")).alias("changed_columns"))
    return found.where("change IS NOT NULL")


def catalogue_version_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the catalogue as known at mid-year and as known now, and compare the stored versions."""
    exported, _ = parse_lines(read_table(spark, root, "catalogue_lines"))
    exported = exported.where(F.col("course_id").isNotNull()).select(*LISTING_FIELDS)
    courses = written(spark, best_listings(read_table(spark, root, "course_listings").unionByName(exported)), "best_listings")
    valid = written(spark, listings.validate(listings.snapshots(spark, root), listings.listed_ids(spark, root))[0], "valid_snapshots")
    before = F.col("received_at") < F.lit(MID_YEAR).cast("timestamp")
    old = written(spark, refreshed(courses, valid.where(before)), "catalogue_mid_year")
    new = written(spark, refreshed(courses, valid), "catalogue_now")
    return version_changes(old, new)
