"""Running production totals per state and crop while records stream in.

A streaming aggregation keeps one running (total, rows) per key in the state
store, checkpointed with the query's progress.  Each micro-batch replaces the
stored totals, one row per state and crop, by their next version.  A repeated
batch stores the same totals again, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.plans.crops import clean_crops
from furrow.sources.tables import CROP_RECORD_SCHEMA
from furrow.streaming.common import current_table, read_stream, replace_table, start


def running_totals(records: DataFrame) -> DataFrame:
    """Total non-NULL production and rows per state and crop (batch or stream)."""
    return clean_crops(records).groupBy("state_name", "crop").agg(
        F.sum("production").alias("total"), F.count(F.lit(1)).alias("n_rows")
    )


def start_crop_totals(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> StreamingQuery:
    records = read_stream(spark, landing, CROP_RECORD_SCHEMA, max_files_per_trigger)
    writer = running_totals(records).writeStream.outputMode("complete").foreachBatch(replace_table(output))
    return start(writer, checkpoint, trigger_once, "crop_records_totals")


def crop_totals(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    start_crop_totals(spark, landing, output, checkpoint, max_files_per_trigger).awaitTermination()
    return current_table(spark, output)
