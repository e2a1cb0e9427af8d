"""How many tokens a corpus has under every context limit, from one exact histogram of lengths.

Documents are counted per encoded length.  With running totals over the
lengths, each row answers for its length as the limit: what fits whole, and
how much is left when longer documents are cut.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.words import library_encoder
from furrow.sources.sinks import written
from furrow.sources.tables import read_table

# Lengths are summed up in ranges of this many, so that no task sorts them all.
RANGE = 1024


def token_count(text: Column, tokenizer_json: str) -> Column:
    """The number of ids of each text; a NULL text has none."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = library_encoder(tokenizer_json)
        for texts in batches:
            yield pa.array([len(encoder.ids(t.as_py() or "")) // 4 for t in texts], pa.int64())

    return count.asNondeterministic()(text)


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per distinct length: ``n_tokens, n_docs`` and, with that length as the context limit,

    * ``docs_within``, ``tokens_within``: documents that fit whole, and their tokens;
    * ``docs_cut``, ``tokens_kept``: documents that are longer, and the tokens left of the corpus when they are cut;
    * ``quantile``: the share of documents that fit.

    For a limit between two lengths, ``tokens_kept`` is that of the shorter
    plus ``docs_cut`` for each token more.  Rows with a NULL length are left out.
    """
    counts = lengths.where(F.col(length).isNotNull()).groupBy(F.col(length).cast("long").alias("n_tokens")).agg(
        F.count("*").alias("n_docs")
    )
    counts = counts.withColumns(
        {"tokens": F.col("n_tokens") * F.col("n_docs"), "range": F.floor(F.col("n_tokens") / RANGE)}
    )
    # Stored, because both the ranges and the lengths read it, and counting tokens is dear.
    counts = written(lengths.sparkSession, counts, "length_counts")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = counts.groupBy("range").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens"))
    ranges = ranges.select(
        "range",
        F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("docs").over(whole).alias("all_docs"),
    )
    upto = Window.partitionBy("range").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    totals = counts.join(ranges, "range").select(
        "n_tokens",
        "n_docs",
        "all_docs",
        (F.col("docs_before") + F.sum("n_docs").over(upto)).alias("docs_within"),
        (F.col("tokens_before") + F.sum("tokens").over(upto)).alias("tokens_within"),
    )
    cut = F.col("all_docs") - F.col("docs_within")
    return totals.select(
        "n_tokens",
        "n_docs",
        "docs_within",
        "tokens_within",
        cut.alias("docs_cut"),
        (F.col("tokens_within") + cut * F.col("n_tokens")).alias("tokens_kept"),
        (F.col("docs_within") / F.col("all_docs")).alias("quantile"),
    )


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The length histogram of all documents."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    docs = read_table(spark, root, "documents")
    return length_histogram(docs.select(token_count(F.col("text"), tokenizer_json).alias("n_tokens")))
