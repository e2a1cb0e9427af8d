"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from furrow.sources.tables import as_instants


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return as_instants(reader.parquet(folder))


def start(writer: DataStreamWriter, checkpoint: str, trigger_once: bool, name: str) -> StreamingQuery:
    """Start with progress kept in ``checkpoint``.

    ``trigger_once`` processes everything available now (in as many
    micro-batches as the file limit asks for) and then stops; otherwise the
    query keeps polling for new files.
    """
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 second")
    return writer.start()


def stored_versions(spark: SparkSession, path: str) -> list[str]:
    """The completely written versions of the table at ``path``, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def replace_table(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for complete output: each micro-batch stores the table's next version.

    A batch repeated after a failure stores the same rows again under the same
    number, so either copy is right.  Of the versions that this run wrote, the
    last two stay: the current one, and the one that a reader may have open.
    """
    made: list[str] = []

    def write(table: DataFrame, batch_id: int) -> None:
        made.append(f"{path}/version-{batch_id:012d}-{uuid.uuid4().hex[:12]}")
        table.write.parquet(made[-1])
        if len(made) > 2:
            spark = table.sparkSession
            old = spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    return write


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of a table kept by :func:`replace_table`."""
    return spark.read.parquet(stored_versions(spark, path)[-1])
