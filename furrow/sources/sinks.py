"""Writing results as tables in the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (``spark.checkpoint.dir``).

    Results, quarantines and streaming checkpoints go under it, because every
    executor can reach it and it outlives any one executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared root, unique to this run."""
    return f"{shared_root(spark)}/furrow/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table at ``path`` and return the path.

    The default mode refuses to overwrite, so a job never replaces data it did
    not make in this run.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def written(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new run folder and return the stored table, columns in their order.

    Reading back the stored table cuts the lineage: later steps start from the
    written files, so losing an executor never recomputes the inputs.  With
    ``partition_by``, filters on those columns skip whole folders when read.
    """
    path = write_table(df, new_run_folder(spark, name), partition_by=partition_by)
    return read_stored(spark, path, df)


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A stored table read under the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
