"""Rule-based quarantine: split rows into valid ones and rejects with a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_broken_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose predicate is true, else NULL.

    A predicate that evaluates to NULL (a NULL figure) breaks no rule.
    """
    reason = F.lit(None).cast("string")
    for name, broken in reversed(list(rules)):
        reason = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def quarantine(
    df: DataFrame, rules: Sequence[tuple[str, Column]], reason: str = "reason"
) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: rows breaking no rule, and rows breaking one with the
    first broken rule's name in ``reason``.  Both come from one projection, so
    writing them together scans the input once per write."""
    tagged = df.withColumn(reason, first_broken_rule(rules))
    valid = tagged.where(F.col(reason).isNull()).drop(reason)
    rejected = tagged.where(F.col(reason).isNotNull())
    return valid, rejected
