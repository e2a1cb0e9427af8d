"""Approximate distinct counts and quantiles with bounded, mergeable state.

Both are ordinary aggregate functions: each task keeps a fixed-size sketch per
group (HyperLogLog++ for distinct counts, a Greenwald-Khanna summary for
quantiles) and sketches merge after the shuffle, so memory per group stays
constant however many rows a group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(
    df: DataFrame, col: str, keys: Sequence[str] = (), name: str = "n", rsd: float = 0.01
) -> DataFrame:
    """Estimated number of distinct non-NULL ``col`` values (per group of ``keys``).

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    estimates well within 5% of the exact count.
    """
    agg = F.approx_count_distinct(col, rsd).alias(name)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def approx_quantiles(
    df: DataFrame,
    col: str,
    keys: Sequence[str],
    probabilities: dict[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of non-NULL ``col`` per group, as data values.

    The rank of each returned value is within ``1/accuracy`` times the group's
    count of the target rank.  Groups with no non-NULL value are dropped.
    """
    probs = list(probabilities.values())
    q = F.percentile_approx(col, probs, accuracy)
    out = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(q.alias("_q"))
    return out.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(probabilities)])
