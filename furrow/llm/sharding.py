"""Dealing records to weighted shards by rendezvous hashing of their keys.

Every shard draws a number for every key, and the key goes to the shard with
the best draw.  A draw depends only on the key and the shard, so adding a
shard moves just the records that it wins, and taking one away moves just the
records that it held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.sources.sinks import new_run_folder
from furrow.sources.tables import read_table

SHARDS = 24
# Parts of a shard that are numbered separately; a shard of 10^9 rows has parts of about a million.
PARTS = 1024


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins ``key``.

    A shard's share of the keys is its share of the weights.  NULL is a key
    like any other, so all rows without a key go to one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.log(uniform) / F.lit(float(weight))  # the largest of these is won in proportion to the weights

    draws = F.array(*[draw(shard, weight) for shard, weight in enumerate(weights)])
    return (F.array_position(draws, F.array_max(draws)) - 1).cast("int")


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", weights: Sequence[float] = (1.0,) * SHARDS) -> None:
    """Write ``docs`` to ``path`` with columns ``shard`` and ``slot``, one folder per shard.

    Slots count a shard's records from 0 without gaps, in an order that is
    fixed by the keys and unrelated to the input's order.  Each shard is
    numbered in ``PARTS`` parts, whose starts come from one count per part, so
    no task sees a whole shard.  Records with equal keys stay together and are
    numbered in any order.  Columns of ``docs`` named ``shard`` or ``slot`` are
    replaced.
    """
    part = F.pmod(F.xxhash64(F.lit("part"), F.col(key)), F.lit(PARTS)).cast("int")
    counts = docs.groupBy(rendezvous(F.col(key), weights).alias("shard"), part.alias("__part")).count()
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    dealt = docs.withColumns({"shard": rendezvous(F.col(key), weights), "__part": part})
    within = Window.partitionBy("shard", "__part").orderBy(F.xxhash64(key), key)
    (
        dealt.repartitionByRange("shard", "__part")  # a task writes to one or two shards, not to all
        .withColumn("slot", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["shard", "__part"])  # at most PARTS rows per shard
        .withColumn("slot", F.col("slot") + F.col("__start"))
        .drop("__part", "__start")
        .write.partitionBy("shard")
        .parquet(path)
    )


def document_shards(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Write all documents to equal shards, and describe each record as read back from its shard.

    ``size`` is the text's UTF-8 length plus 8 bytes for the id.
    ``grown_shard`` is where the record would be with one shard more.
    """
    path = new_run_folder(spark, "document_shards")
    write_shards(read_table(spark, root, "documents").select("doc_id", "text"), path, weights=(1.0,) * shards)
    stored = spark.read.schema("doc_id long, text string, slot long, shard int").parquet(path)
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous(F.col("doc_id"), (1.0,) * (shards + 1)).alias("grown_shard"),
    )
