"""Streaming jobs over listing re-scrapes.

* current figures: a streaming aggregation keeps, per listed course, the
  greatest (scraped_at, received_at, figures) seen so far - a late row with an
  older scrape never replaces newer figures, and re-delivered rows change
  nothing.  Each micro-batch stores the next version of the table of current
  figures, which has one row per course and so grows with the catalogue, not
  with the stream.
* daily scrapes: each micro-batch appends its distinct snapshots to their days'
  folders, and the read counts each day's distinct snapshots.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.functions.time import utc_date
from furrow.plans.listings import FIGURES, daily_scrapes
from furrow.sources.tables import LISTING_SNAPSHOT_SCHEMA
from furrow.streaming.common import current_table, read_stream, replace_table, start


def start_latest_figures(
    spark: SparkSession,
    landing: str,
    listed_ids: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Keep each listed course's latest scraped figures as snapshots arrive.

    ``listed_ids`` (one ``course_id`` column) is a fixed table joined to the
    stream.
    """
    snaps = read_stream(spark, landing, LISTING_SNAPSHOT_SCHEMA, max_files_per_trigger)
    usable = snaps.where(F.col("scraped_at").isNotNull()).join(listed_ids, "course_id", "left_semi")
    best = F.max(F.struct("scraped_at", "received_at", *FIGURES)).alias("best")
    figures = [F.col(f"best.{c}").alias(c) for c in FIGURES]
    current = usable.groupBy("course_id").agg(best).select("course_id", *figures, F.col("best.scraped_at").alias("as_of"))
    writer = current.writeStream.outputMode("complete").foreachBatch(replace_table(output))
    return start(writer, checkpoint, trigger_once, "listing_latest_figures")


def latest_figures_job(
    spark: SparkSession, landing: str, listed_ids: DataFrame, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    start_latest_figures(spark, landing, listed_ids, output, checkpoint, max_files_per_trigger).awaitTermination()
    return current_table(spark, output)


def start_daily_scrapes(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Keep the distinct snapshots of each micro-batch, in one folder per UTC day of scrape.

    Nothing is dropped for its arrival time, and no state is held: repeats
    across batches are told apart when the days are counted.
    """
    snaps = read_stream(spark, landing, LISTING_SNAPSHOT_SCHEMA, max_files_per_trigger)
    usable = snaps.where(F.col("scraped_at").isNotNull()).withColumn("day", utc_date("scraped_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(output)

    return start(usable.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger_once, "listing_daily")


def daily_counts(spark: SparkSession, output: str, first_day: date | None = None) -> DataFrame:
    """Per day: on-time snapshots, their distinct courses and late rows, so far.

    Identical rows count once, whichever batches brought them, so neither the
    order of arrival nor a replayed batch changes the counts.  With
    ``first_day`` only the folders from that day on are read.
    """
    stored = spark.read.parquet(output)
    if first_day is not None:
        stored = stored.where(F.col("day") >= F.lit(first_day))
    return daily_scrapes(stored.drop("day"))


def daily_scrapes_job(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    start_daily_scrapes(spark, landing, output, checkpoint, max_files_per_trigger).awaitTermination()
    return daily_counts(spark, output)
