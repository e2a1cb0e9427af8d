"""Latest version per key, and the previous value in an ordered series.

Both avoid gathering a whole key in one task, since one listing or one
source may hold a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "_latest") -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as its columns.

    A ``max`` over a struct that leads with the ``order`` columns: a plain
    aggregate that combines inside each task, so identical re-deliveries and
    hot keys cost one row per task.  Ties on ``order`` resolve to the largest
    remaining values, the same under any arrival order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest)).alias(name)
    return df.groupBy(*keys).agg(best).select(*keys, f"{name}.*")


def previous_in_series(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Adds ``name``: ``value`` of the row with the next smaller ``order`` in the same key.

    ``order`` must be unique within a key.  Rows are windowed per (key,
    ``bucket``) - for example per key and day - so a key with most of the rows
    still spreads over many tasks.  The first row of each bucket takes the
    last value of the key's previous non-empty bucket, found by a second,
    small window over one row per (key, bucket).
    """
    keys = list(keys)
    staged = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(order)
    staged = staged.withColumn(name, F.lag(value).over(within)).withColumn(
        "_first", F.row_number().over(within) == 1
    )
    last = staged.groupBy(*keys, "_bucket").agg(F.max_by(value, order).alias("_last"))
    carried = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket"))).drop(
        "_last"
    )
    joined = staged.join(carried, [*keys, "_bucket"], "left")
    return joined.withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(name))).drop(
        "_bucket", "_first", "_carry"
    )
