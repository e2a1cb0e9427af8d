"""Keyword search, tokenising and word frequencies over a text column."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def contains_any(col: str, keywords: Iterable[str]) -> Column:
    """Case-sensitive literal substring match against any keyword.

    ``contains`` treats ``%`` and ``_`` as themselves, unlike ``LIKE``.
    NULL text matches nothing.
    """
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | F.coalesce(F.col(col).contains(kw), F.lit(False))
    return cond


def search(df: DataFrame, col: str, keywords: Iterable[str]) -> DataFrame:
    """Rows whose ``col`` contains at least one keyword."""
    return df.where(contains_any(col, keywords))


def tokens(df: DataFrame, col: str, keep: Sequence[str], position: str = "position", token: str = "token") -> DataFrame:
    """One row per token of ``col`` split at every single U+0020 space.

    Consecutive spaces give empty tokens, which are kept; positions count from 1.
    NULL text gives no rows.  Splitting runs inside the scan's tasks.
    """
    split = F.split(F.col(col), " ", -1)
    return df.select(*keep, F.posexplode(split).alias("_pos", token)).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(position), token
    )


def exclude(df: DataFrame, col: str, lookup: DataFrame, lookup_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` matches no ``lookup_col`` of ``lookup`` (anti join).

    Spark chooses a broadcast hash join when the lookup's estimated size is
    under the broadcast threshold, and a shuffled join above it.
    """
    return df.join(lookup, df[col] == lookup[lookup_col], "left_anti")


def word_frequencies(
    df: DataFrame,
    col: str,
    stopwords: DataFrame,
    exclude_words: Iterable[str] = (),
    min_length: int = 2,
    group_by: Sequence[str] = (),
    word: str = "word",
    name: str = "n",
) -> DataFrame:
    """Occurrences of each lower-cased word of ``col`` (per ``group_by`` group).

    Text is split at every single space (punctuation stays inside words) and
    lower-cased.  Words shorter than ``min_length``, in ``exclude_words`` or
    equal to a ``stopwords.stopword`` are dropped before counting, so the most
    frequent tokens never reach the shuffle; the count is partially aggregated
    per task.
    """
    words = df.select(*group_by, F.explode(F.split(F.col(col), " ", -1)).alias("_token")).select(
        *group_by, F.lower("_token").alias(word)
    )
    words = words.where(F.length(word) >= min_length)
    excluded = list(exclude_words)
    if excluded:
        words = words.where(~F.col(word).isin(excluded))
    words = exclude(words, word, stopwords, "stopword")
    return words.groupBy(*group_by, word).agg(F.count(F.lit(1)).alias(name))
