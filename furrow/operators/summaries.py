"""Counts, distinct values, grouped totals, repeats and conflicts.

Every grouped operator is a single ``groupBy().agg()``: Spark computes a
partial aggregate inside each scan task before the shuffle, so a key holding
a third of all rows still sends one row per task, not a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_rows(df: DataFrame, where: Column | None = None, name: str = "n") -> DataFrame:
    """One row: the number of rows, or of rows matching ``where`` (NULL never matches).

    A global aggregate returns one row even for an empty input, holding 0.
    """
    if where is not None:
        df = df.where(where)
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """One row: the exact number of distinct non-NULL values of ``col``."""
    return df.agg(F.count_distinct(col).alias(name))


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct values (or combinations) of ``cols``, NULL included as a value."""
    return df.select(*cols).distinct()


def distinct_tuples(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Distinct combinations of ``cols`` as one struct column ``name``."""
    return df.select(F.struct(*cols).alias(name)).distinct()


def count_by(df: DataFrame, keys: str | Sequence[str], of: str | None = None, name: str = "n") -> DataFrame:
    """Rows per group, or non-NULL values of ``of`` per group; a NULL key is a group."""
    counted = F.count(F.lit(1)) if of is None else F.count(of)
    return df.groupBy(*_keys(keys)).agg(counted.alias(name))


def sum_by(df: DataFrame, keys: str | Sequence[str], measure: str | Column, name: str) -> DataFrame:
    """Sum of ``measure`` per group; a group whose values are all NULL sums to NULL."""
    return df.groupBy(*_keys(keys)).agg(F.sum(measure).alias(name))


def max_by_group(df: DataFrame, keys: str | Sequence[str], measure: str, name: str) -> DataFrame:
    """Largest single value of ``measure`` per group (not a total)."""
    return df.groupBy(*_keys(keys)).agg(F.max(measure).alias(name))


def repeated_values(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Non-NULL values of ``col`` on more than one row, with their row count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def exact_duplicates(df: DataFrame, name: str = "n_copies") -> DataFrame:
    """Rows that occur more than once over all columns (NULLs equal), with their count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def key_conflicts(
    df: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str] | None = None,
    rows_name: str = "n_rows",
    versions_name: str = "n_versions",
) -> DataFrame:
    """Keys carried by two or more distinct versions of the ``compared`` columns.

    Versions compare NULLs as equal.  The first aggregate collapses identical
    rows map-side, so the second only sees one row per version of a key.
    """
    keys = list(keys)
    compared = [c for c in df.columns if c not in keys] if compared is None else list(compared)
    versions = df.groupBy(*keys, *compared).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(*keys)
        .agg(F.sum("_copies").alias(rows_name), F.count(F.lit(1)).alias(versions_name))
        .where(F.col(versions_name) > 1)
    )


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Positional union that removes duplicate rows (NULLs equal)."""
    first, *rest = frames
    for frame in rest:
        first = first.union(frame)
    return first.distinct()
