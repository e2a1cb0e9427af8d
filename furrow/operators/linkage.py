"""Which rows of two tables describe the same thing, where no id is shared and no match is known.

Each pair that agrees in one of several blocks of columns is compared column by
column.  A column's outcome weighs by how much likelier it is in a right match than
in a chance pair.  Chance pairs are drawn from the tables; what right matches look
like is learned by expectation maximisation over the compared pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.sources.sinks import written

# Compares a column of two rows (given as structs): 0 for unlike, up to 1 or 2 for like, NULL where one is unknown.
Comparison = Callable[[Column, Column], Column]
OUTCOMES = 3
CHANCE_PAIRS = 4  # drawn per row
STEPS = 200


def same(name: str) -> Comparison:
    """1 if both values are equal, else 0."""
    return lambda a, b: (a[name] == b[name]).cast("int")


def near(name: str, tolerance: float = 0.2) -> Comparison:
    """1 if two counts differ by at most ``tolerance`` of the larger, and one more; else 0."""
    return lambda a, b: (F.abs(a[name] - b[name]) <= 1 + tolerance * F.greatest(a[name], b[name])).cast("int")


def shared_words(name: str) -> Comparison:
    """2 if the longer of two arrays of distinct words holds the whole shorter one, 1 if at least half of it, else 0."""

    def compare(a: Column, b: Column) -> Column:
        shorter = F.least(F.size(a[name]), F.size(b[name]))
        share = F.size(F.array_intersect(a[name], b[name])) / F.when(shorter > 0, shorter)
        return F.when(share >= 1, 2).when(share >= 0.5, 1).when(share >= 0, 0)

    return compare


def keyed(rows: DataFrame, id_column: str, blocks: Sequence[Sequence[str]]) -> DataFrame:
    """``id, row, blocks, copy``: each row with a key for each block of columns it has values in.

    Rows of equal content are numbered by ``copy``, and only equal numbers are
    compared, so that copies on both sides pair up once and not each with all.
    """
    content = [c for c in rows.columns if c != id_column]
    # A hash can only bring more pairs to the comparison, never hide one.
    keys = [F.when(F.greatest(*[F.col(c).isNull().cast("int") for c in block], F.lit(0)) == 0, F.xxhash64(F.lit(i), *block)) for i, block in enumerate(blocks)]
    numbered = rows.withColumn("copy", F.row_number().over(Window.partitionBy(*content).orderBy(id_column)))
    return numbered.select(F.col(id_column).alias("id"), F.struct(*content).alias("row"), F.array_compact(F.array(*keys)).alias("blocks"), "copy")


def outcomes(pairs: DataFrame, comparisons: Sequence[Comparison]) -> Column:
    return F.array(*[compare(F.col("left.row"), F.col("right.row")) for compare in comparisons])


def chance_rates(left: DataFrame, right: DataFrame, n_right: int, comparisons: Sequence[Comparison]) -> np.ndarray:
    """How often each comparison has each outcome in pairs drawn by chance from rows of different content that share no block."""
    drawn = lambda side, name: side.where("copy = 1").select(
        F.pmod(F.xxhash64("row", F.lit(name)), F.lit(max(1, n_right // CHANCE_PAIRS))).alias("draw"), F.struct("row", "blocks").alias(name)
    )
    pairs = drawn(left, "left").join(drawn(right, "right"), "draw").where(~F.arrays_overlap("left.blocks", "right.blocks"))
    seen = pairs.select(F.posexplode(outcomes(pairs, comparisons)).alias("column", "outcome")).where("outcome IS NOT NULL")
    counts = np.full((len(comparisons), OUTCOMES), 0.5)
    for r in seen.groupBy("column", "outcome").count().collect():  # a few rows per comparison
        counts[r["column"], r["outcome"]] += r["count"]
    return counts / counts.sum(axis=1, keepdims=True)


def learned_weights(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, all_pairs: float, start: float) -> tuple[np.ndarray, float]:
    """The log-odds weight of each comparison's outcomes, and the log odds that any pair is a match.

    ``patterns`` has a row of outcomes (-1: unknown) for each of ``counts``
    compared pairs; of ``all_pairs``, those not compared are no matches.
    ``start`` is the number of matches to begin with.
    """
    is_outcome = patterns[:, :, None] == np.arange(OUTCOMES)
    match = np.full_like(chance, 0.05) + np.eye(OUTCOMES)[1] * 0.4 + np.eye(OUTCOMES)[2] * 0.4
    matches = start
    for _ in range(STEPS):
        weights = np.log(match / chance)
        prior = np.log(matches / max(all_pairs - matches, 1.0))
        right = counts / (1 + np.exp(-np.clip(prior + (is_outcome * weights).sum(axis=(1, 2)), -500, 500)))
        seen = (right[:, None, None] * is_outcome).sum(axis=0) + 0.5
        moved = abs(right.sum() - matches)
        match, matches = seen / seen.sum(axis=1, keepdims=True), max(right.sum(), 1e-3)
        if moved < 1e-6 * matches:
            break
    return np.log(match / chance), float(np.log(matches / max(all_pairs - matches, 1.0)))


def matched_rows(
    spark: SparkSession, left: DataFrame, right: DataFrame, ids: tuple[str, str], blocks: Sequence[Sequence[str]], comparisons: Sequence[Comparison]
) -> DataFrame:
    """``*ids, match_probability``: pairs of rows that are more likely than not the same thing.

    ``left`` and ``right`` have their id, unique in each, and equally named other
    columns.  A row's candidates share one chance: where several look equally
    right none is likely, so each row has at most one match.
    """
    left, right = written(spark, keyed(left, ids[0], blocks), "left_rows"), written(spark, keyed(right, ids[1], blocks), "right_rows")
    n_left, n_right = left.count(), right.count()
    chance = chance_rates(left, right, n_right, comparisons)
    side = lambda rows, name: rows.select(F.explode("blocks").alias("block"), "copy", F.struct("id", "row", "blocks").alias(name))
    met = side(left, "left").join(side(right, "right"), ["block", "copy"])
    met = met.where(F.col("block") == F.array_intersect("left.blocks", "right.blocks")[0])  # a pair with several blocks in common counts once
    pairs = written(spark, met.select(F.col("left.id").alias(ids[0]), F.col("right.id").alias(ids[1]), outcomes(met, comparisons).alias("outcomes")), "compared_rows")
    kinds = pairs.groupBy("outcomes").count().collect()  # bounded by the combinations of outcomes
    patterns = np.array([[-1 if o is None else o for o in r["outcomes"]] for r in kinds], dtype=int).reshape(-1, len(comparisons))
    weights, prior = learned_weights(patterns, np.array([float(r["count"]) for r in kinds]), chance, float(n_left) * n_right, max(1.0, min(n_left, n_right) / 2))
    odds = F.lit(prior)
    for i, values in enumerate(weights.tolist()):
        odds = odds + F.coalesce(F.get(F.array(*map(F.lit, values)), F.get("outcomes", F.lit(i))), F.lit(0.0))
    scored = pairs.select(*ids, F.exp(F.least(odds, F.lit(500.0))).alias("odds"))
    rivals = F.greatest(*[F.sum("odds").over(Window.partitionBy(i)) for i in ids])
    return scored.select(*ids, (F.col("odds") / (1 + rivals)).alias("match_probability")).where("match_probability > 0.5")
