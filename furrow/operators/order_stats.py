"""Exact per-group order statistics without gathering a large group in one task.

Spark's exact ``percentile`` merges every distinct value of a group in a
single task, which fails when one group holds a third of the data.  Here a
value at a given rank is found in three aggregate passes whose per-group
state stays bounded:

1. per group, the row count ``n`` and - for groups above
   :data:`SMALL_GROUP_ROWS` rows - a fixed-size approximate quantile summary
   that brackets the wanted rank: ``lo`` and ``hi`` are quantiles three rank
   errors either side of it (smaller groups use their whole range);
2. in one aggregate, rows below ``lo`` are only counted (as one pseudo-value
   that sorts first) and rows inside ``[lo, hi]`` are reduced to (value, count)
   pairs - at most about ``8 n / accuracy`` of them for a large group, at most
   :data:`SMALL_GROUP_ROWS` for a small one;
3. a running count over those pairs locates the value at the rank.

The result is exact: the summary's rank error is at most ``n / accuracy``,
and above :data:`SMALL_GROUP_ROWS` rows that is far more than the one-rank
difference between a target rank and ``p * n``, so the bracket holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
SMALL_GROUP_ROWS = 100_000

# A wanted statistic: the probability near which its rank lies, and its 1-based rank given n.
RankSpec = tuple[float, Callable[[Column], Column]]


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (a NULL group is a group).

    Spark plans ``<=>`` keys as ordinary hash or sort-merge join keys.
    """
    keys = list(keys)
    left_a, right_a = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    rest = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return left_a.join(right_a, cond, how).select(*[F.col(f"_l.{c}") for c in left.columns], *rest)


def _holds_rank(rank: Column) -> Column:
    """The (value, count) pair covers 1-based rank ``rank``."""
    return (F.col("_from") <= rank) & (F.col("_upto") >= rank)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    ranks: dict[str, RankSpec],
    accuracy: int = ACCURACY,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """One row per group of ``keys`` with a non-NULL value, and one column per
    entry of ``ranks``: the group's value at that 1-based rank (ascending).

    Exact whenever ``small_group_rows >= accuracy / 2`` (the defaults are).
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(*keys, v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    margin = 3.0 / accuracy
    probs = sorted({p for p, _ in ranks.values()})
    edges = sorted({min(1.0, max(0.0, p + s * margin)) for p in probs for s in (-1, 1)})
    summary = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", edges, accuracy).alias("_q"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    small = F.col("_n") <= small_group_rows

    def edge(p: float) -> Column:
        if p <= 0.0:
            return F.col("_min")
        if p >= 1.0:
            return F.col("_max")
        return F.col("_q")[edges.index(p)]

    targets = summary.select(
        *keys,
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("_stat"),
                        rank_of(F.col("_n")).alias("_rank"),
                        F.when(small, F.col("_min")).otherwise(edge(min(1.0, max(0.0, p - margin)))).alias("_lo"),
                        F.when(small, F.col("_max")).otherwise(edge(min(1.0, max(0.0, p + margin)))).alias("_hi"),
                    )
                    for name, (p, rank_of) in ranks.items()
                ]
            )
        ).alias("_t"),
    ).select(*keys, "_t.*")
    tagged = join_on_keys(vals, targets, keys).where(F.col("_v") <= F.col("_hi"))
    # rows below the bracket collapse into one pseudo-value that sorts first, so one
    # aggregate gives both their count and the (value, count) pairs inside the bracket
    folded = F.when(F.col("_v") < F.col("_lo"), F.lit(float("-inf"))).otherwise(F.col("_v"))
    band = tagged.groupBy(*keys, "_stat", "_rank", folded.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*keys, "_stat").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    band = (
        band.withColumn("_upto", F.sum("_c").over(running))
        .withColumn("_from", F.col("_upto") - F.col("_c") + 1)
        .where(_holds_rank(F.col("_rank")))
    )
    picked = band.groupBy(*keys).pivot("_stat", list(ranks)).agg(F.first("_v"))
    return picked


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    name: str = "median",
    accuracy: int = ACCURACY,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """One row per group of ``keys`` with a non-NULL value: the exact median of
    ``value`` (mean of the two middle values for an even count)."""
    middle = {
        "_m1": (0.5, lambda n: F.floor((n + 1) / 2)),
        "_m2": (0.5, lambda n: F.floor(n / 2) + 1),
    }
    picked = values_at_ranks(df, keys, value, middle, accuracy, small_group_rows)
    return picked.select(*keys, ((F.col("_m1") + F.col("_m2")) / 2).alias(name))


def nearest_rank(p: float) -> Callable[[Column], Column]:
    """The 1-based rank nearest to ``p * n`` (halves round up), within 1..n."""
    return lambda n: F.least(n, F.greatest(F.lit(1), F.floor(n * p + 0.5)))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    probabilities: dict[str, float],
    accuracy: int = ACCURACY,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Per group, the data value at the rank nearest to ``p * n`` for each named ``p``."""
    specs = {name: (p, nearest_rank(p)) for name, p in probabilities.items()}
    return values_at_ranks(df, keys, value, specs, accuracy, small_group_rows)
