"""Stretches of a text that repeat themselves with a fixed period, by seeds that grow along their diagonal.

Words at distance ``period`` from each other form a diagonal of the text
compared with itself.  A stretch of period p and enough repeats agrees with
itself, p words on, over some least number of words.  So two equal grams of that
length at distance p are a seed of every such stretch.  Each seed is extended
both ways while the words agree, and a table with the furthest word covered on
each diagonal keeps the stretch's other seeds from being extended again.

Grams at least as long as the period occur next at exactly the stretch's
smallest period.  Each gram is therefore paired with its next occurrence only,
and longer periods are looked for with longer grams.  The work is in proportion
to a text's length times its logarithm, however often its words repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24  # of a run
LEAST_PERIODS = 3
RUNS = "array<struct<start:long,length:long,period:long>>"


def joined(names: np.ndarray, shift: int) -> np.ndarray:
    """A number for each gram that two shorter ones ``shift`` words apart make up; equal grams get equal numbers."""
    return np.unique(names[:-shift] * (names.max() + 1) + names[shift:], return_inverse=True)[1]


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` have in common from their start on."""
    at, step = 0, 64
    while at < len(a):
        unlike = np.flatnonzero(a[at : at + step] != b[at : at + step])
        if len(unlike):
            return at + int(unlike[0])
        at, step = at + step, 2 * step
    return len(a)


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a sequence of word numbers, by start, then period.

    A run is a stretch that repeats with its smallest period at least
    ``LEAST_PERIODS`` times, has at least ``LEAST_WORDS`` words, and cannot be
    extended by a word on either side.
    """
    found, n = [], len(words)
    names, width = words, 1  # numbers of the grams of ``width`` words
    shortest = 1  # period looked for
    while n >= max(LEAST_WORDS, LEAST_PERIODS * shortest):
        # A run of period p agrees with itself over its length less p.
        overlap = min(max(LEAST_WORDS, LEAST_PERIODS * p) - p for p in range(shortest, max(shortest, LEAST_WORDS) + 1))
        while 2 * width <= overlap:
            names, width = joined(names, width), 2 * width
            if names.max() + 1 == len(names):  # no gram of this length occurs twice
                return sorted(found)
        grams = joined(names, overlap - width) if overlap > width else names
        order = np.argsort(grams, kind="stable")
        lag = np.diff(order)
        seeds = (grams[order[1:]] == grams[order[:-1]]) & (lag >= shortest) & (lag <= overlap)
        at, lag = order[:-1][seeds], lag[seeds]
        covered: dict[int, int] = {}
        for i in np.argsort(at).tolist():
            start, period = int(at[i]), int(lag[i])
            if start < covered.get(period, 0):
                continue
            end = start + agreement(words[start : n - period], words[start + period :])
            start -= agreement(words[:start][::-1], words[period : period + start][::-1])
            covered[period] = end
            length = end + period - start
            if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.append((start, length, period))
        shortest = overlap + 1
    return sorted(found)


def numbered(words: list[bytes]) -> np.ndarray:
    """Each word's number among the distinct ones."""
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def periodic_runs(text: Column) -> Column:
    """A struct of ``n_words``, the ``runs`` of each text and the text ``collapsed`` to one period of each.

    Words are runs without ASCII white space, counted from 0.  ``collapsed``
    has single spaces between words.  Empty and NULL texts have no runs and
    collapse to an empty text.
    """

    @F.arrow_udf(f"n_words long, runs {RUNS}, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        sizes, runs, left = [], [], []
        for value in texts:
            words = (value.as_py() or b"").split()
            found = runs_of(numbered(words)) if len(words) >= LEAST_WORDS else []
            if found:
                kept = np.ones(len(words), bool)
                for start, length, period in found:
                    kept[start + period : start + length] = False
                collapsed = [words[i] for i in np.flatnonzero(kept)]
            else:
                collapsed = words
            sizes.append(len(words))
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            left.append(b" ".join(collapsed).decode())
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(left, pa.string())], ["n_words", "runs", "collapsed"]
        )

    return find.asNondeterministic()(text.cast("binary"))


def strongest(runs: Column) -> Column:
    """The run that repeats most often, by exact length over period; the first of equals, NULL for none."""
    return F.reduce(
        runs,
        F.lit(None).cast("struct<start:long,length:long,period:long>"),
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )


def document_runs(docs: DataFrame) -> DataFrame:
    """For every document its number of runs, the strongest one, and digests of all runs and of the collapsed text.

    Needs ``doc_id`` and ``text``; other columns are not looked at, and rows
    that repeat a ``doc_id`` are returned as often.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    best = found.withColumn("best", strongest(F.col("runs")))
    line = lambda run: F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")])
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
