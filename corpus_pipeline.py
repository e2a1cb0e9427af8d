"""Cleaning a text corpus: each stage takes documents and hands on what it keeps.

The stages drop documents that fail the quality rules, drop toxic ones, keep
one of each group of near duplicates, cut benchmark passages out of the texts,
and encode what is left.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import byte_pairs, decontamination, near_duplicates, quality, toxicity
from furrow.sources.sinks import written
from furrow.sources.tables import read_table

SHINGLE_WORDS = 5  # texts count as near duplicates by the five-word shingles they share


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the current quality policy."""
    ledgers = quality.ledger(docs, into="__ledger")
    return ledgers.where(quality.accepted(F.col("__ledger.failures"))).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not likely to be labelled toxic; each row goes by its own text, whatever its id."""
    scored = toxicity.toxicity(spark, docs, read_table(spark, sf_dir, "labels"), carry=docs.columns)
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("carried.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, or any if none has an id."""
    # Ids can repeat or be NULL, so rows get numbers; stored, because Spark may number them otherwise the next time.
    rows = written(spark, docs.withColumn("__row", F.monotonically_increasing_id()), "numbered_documents")
    ids = rows.select("__row", "doc_id")
    groups = near_duplicates.near_duplicates(spark, rows, key="__row", words=SHINGLE_WORDS).join(ids, "__row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.__row")
    copies = written(spark, ids.select("__row").join(kept, "__row", "left_anti"), "copies")
    return rows.join(copies, "__row", "left_anti").select(*docs.columns)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the passages they share with benchmark items; those with no words left go."""
    found = decontamination.with_hits(docs, read_table(spark, sf_dir, "benchmark"), into="__hits", left="__left")
    hits = F.col("__hits")
    kept = found.where(decontamination.n_hit(hits["spans"]) < F.greatest(hits["n_words"], F.lit(1))).withColumn("text", F.col("__left"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    ids = docs.select("doc_id", byte_pairs.encode(F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_texts),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmarks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``; each stage's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
