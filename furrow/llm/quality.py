"""Quality rules kept as a ledger: one pass measures each text and sets one bit per failed rule.

A policy is a named set of rules.  Because the ledger stores every rule's
outcome, applying another policy, or asking what one rule costs, is bit
arithmetic over the ledger and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.sources.tables import read_table

WHITE_SPACE = b" \t\n\r\x0b\x0c"
UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
UPPER_CASE = bytes(range(65, 91))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")

# Rule name -> whether a text with the measures ``m`` fails; a rule's place is its bit in the ledger, so
# new rules go at the end and none is ever taken out.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: (m["n_dup_lines"] >= 3) & (10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    "shouting": lambda m: 2 * m["n_upper"] > m["word_chars"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
}
# Policy version -> the rules that reject a text under it.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def measure_text(text: bytes) -> tuple[int, ...]:
    """``MEASURES`` of one UTF-8 text.

    Words are runs without ASCII white space.  ``n_repeat_words`` counts the
    words inside three-word windows that occur at least twice in the text;
    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    words = text.split()
    n = len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if n >= 4:
        h = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        step = np.uint64(0x9E3779B97F4A7C15)
        windows = (h[:-2] * step + h[1:-1]) * step + h[2:]
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        if same.any():
            again = np.zeros(n, bool)
            hit = np.concatenate((order[1:][same], order[:-1][same]))
            for shift in range(3):
                again[hit + shift] = True
            repeated = int(again.sum())
    return (
        n,
        len(text.translate(None, WHITE_SPACE + UTF8_CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        len(text) - len(text.translate(None, UPPER_CASE)),
    )


def measures(text: Column) -> Column:
    """``MEASURES`` of each text as one struct of longs; NULL counts as an empty text."""

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure(texts: pa.Array) -> pa.Array:
        rows = np.array([measure_text(t.as_py() or b"") for t in texts], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names=list(MEASURES))

    return measure.asNondeterministic()(text.cast("binary"))  # so Spark never runs it twice for one row


def mask(rules: Sequence[str]) -> int:
    """The bits of ``rules`` in a ledger."""
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


def ledger(docs: DataFrame, text: str = "text", into: str = "ledger") -> DataFrame:
    """``docs`` with a struct column ``into``: the measures of ``text`` and ``failures``, one bit per failed rule.

    Other columns are untouched, whatever their names; an existing column
    ``into`` is replaced.  Empty and NULL texts have zero words and fail
    ``few_words``.
    """
    m = F.col(into)
    bits = [F.when(fails(m), F.lit(mask([name]))).otherwise(0).cast("long") for name, fails in RULES.items()]
    failures = reduce(Column.bitwiseOR, bits)
    return docs.withColumn(into, measures(F.col(text))).withColumn(into, m.withField("failures", failures))


def accepted(failures: Column, policy: str = "v1") -> Column:
    """Whether a ledger's ``failures`` pass ``policy``."""
    return failures.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledgers: DataFrame, policy: str = "v1", into: str = "ledger") -> DataFrame:
    """What each rule of ``policy`` does: ``rule, rejected, rejected_alone, words_alone``.

    ``rejected_alone`` counts the texts that would come back if only this rule
    were dropped.  Texts are first counted per failure mask, so at most
    ``2 ** len(RULES)`` rows are left for the comparison.
    """
    wanted = mask(POLICIES[policy])
    counts = ledgers.groupBy(F.col(f"{into}.failures").bitwiseAND(F.lit(wanted)).alias("failures")).agg(
        F.count("*").alias("n"), F.sum(f"{into}.n_words").alias("words")
    )
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]])
    each = counts.select("*", F.inline(rules))
    alone = F.col("failures") == F.col("bit")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failures").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
        F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("rejected_alone"),
        F.sum(F.when(alone, F.col("words")).otherwise(0)).alias("words_alone"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures, base verdict and verdict of the current policy for every document."""
    docs = ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    failures = F.col("ledger.failures")
    return docs.select(
        "doc_id",
        *[f"ledger.{name}" for name in MEASURES[:5]],
        (~accepted(failures, "base")).alias("base_failed"),
        accepted(failures).alias("kept"),
        failures.alias("failures"),
    )
