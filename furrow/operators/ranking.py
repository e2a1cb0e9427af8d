"""Top-k rows, top-k per group, top groups and one leader per group.

Ranking follows one rule everywhere: the caller's order, then every other
column ascending with NULLs first, so ties resolve the same way under any
partitioning and the first k rows are a function of the data alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _name(c: str | Column) -> str | None:
    return c if isinstance(c, str) else None


def total_order(df: DataFrame, order_by: Sequence[str | Column], ordered: Sequence[str] = ()) -> list[Column]:
    """``order_by`` followed by the remaining columns, ascending with NULLs first.

    A column named as a string in ``order_by`` is sorted ascending, NULLs first;
    ``ordered`` names columns that ``order_by`` already sorts by as expressions.
    """
    named = {n for n in map(_name, order_by) if n} | set(ordered)
    head = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in named]
    return head + rest


def top_k(
    df: DataFrame, order_by: Sequence[str | Column], k: int, ordered: Sequence[str] = (), tie_break: bool = True
) -> DataFrame:
    """The first ``k`` whole rows by ``order_by``.

    Planned as ``TakeOrderedAndProject``: every task keeps its own top ``k`` and
    only those reach the final merge, so no task ever sorts the whole table.
    """
    order = total_order(df, order_by, ordered) if tie_break else list(order_by)
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The best ``k`` rows of each group, numbered 1..k in ``rank_name``.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit`` below
    the shuffle: each task keeps at most ``k`` rows per group before the
    exchange, so a hot group costs ``k`` rows per task rather than all its rows.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(window)).where(F.col(rank_name) <= k)


def top_groups(
    df: DataFrame,
    keys: Sequence[str],
    measure: str | Column,
    name: str,
    k: int,
) -> DataFrame:
    """The ``k`` groups with the largest sum of ``measure``; NULL sums rank last,
    ties by the keys ascending."""
    totals = df.groupBy(*keys).agg(F.sum(measure).alias(name))
    return totals.orderBy(F.col(name).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in keys]).limit(k)


def leader_per_group(
    df: DataFrame,
    keys: Sequence[str],
    candidate: str,
    measure: str,
) -> DataFrame:
    """For each group, the ``candidate`` with the largest ``measure``; ties go to
    the smallest candidate.

    ``df`` holds one row per (keys, candidate).  The choice is a plain
    aggregate, ``min_by`` on (-measure, candidate), so it combines map-side and
    never sorts a group.
    """
    best = F.min_by(F.struct(candidate, measure), F.struct((-F.col(measure)).alias("m"), F.col(candidate).alias("c")))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*")
