"""Streaming ingest of catalogue export files into two tables, each line once.

Accepted lines become typed rows of the table ``listings``; the others go to
``quarantine`` with their reasons.  The file source's log makes each input file
be processed once across restarts.  A micro-batch adds only lines that neither
table has, so a line delivered again, or a batch repeated after a failure, adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from furrow.sources.catalogue import parse_records, split_outcomes
from furrow.sources.tables import CATALOGUE_LINE_SCHEMA
from furrow.streaming.common import read_stream, start

KEY = ["file_name", "line_no"]


def catalogue_outcomes(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """The tables ``(listings, quarantine)`` as stored so far, one row per file name and line number."""
    empty = split_outcomes(parse_records(spark.createDataFrame([], CATALOGUE_LINE_SCHEMA)))
    tables = []
    for name, like in zip(("listings", "quarantine"), empty):
        path = f"{output}/{name}"
        like.write.mode("ignore").parquet(path)  # the first run finds empty tables
        tables.append(spark.read.schema(like.schema).parquet(path))
    return tables[0], tables[1]


def add_lines(output: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds the lines of a batch which are not stored yet."""

    def write(batch: DataFrame, _: int) -> None:
        listings, quarantine = catalogue_outcomes(batch.sparkSession, output)
        stored = listings.select(*KEY).union(quarantine.select(*KEY))
        new = parse_records(batch.dropDuplicates(KEY).join(stored, KEY, "left_anti")).persist()
        # Rejects first: if the second write fails, the repeated batch still finds what is missing.
        accepted, rejected = split_outcomes(new)
        rejected.write.mode("append").parquet(f"{output}/quarantine")
        accepted.write.mode("append").parquet(f"{output}/listings")
        new.unpersist()

    return write


def start_catalogue_ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Start parsing export-line files arriving in ``landing`` into the tables under ``output``."""
    lines = read_stream(spark, landing, CATALOGUE_LINE_SCHEMA, max_files_per_trigger)
    return start(lines.writeStream.foreachBatch(add_lines(output)), checkpoint, trigger_once, "catalogue_lines_ingest")


def catalogue_ingest(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every file now in ``landing`` and return the typed listings."""
    start_catalogue_ingest(spark, landing, output, checkpoint, max_files_per_trigger).awaitTermination()
    return catalogue_outcomes(spark, output)[0]
