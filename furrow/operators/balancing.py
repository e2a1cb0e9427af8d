"""Estimates in a two-way table, scaled until its rows and columns add up to given totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.sources.sinks import written

CLOSE = 1e-4
MOST_PASSES = 60


def balanced(
    spark: SparkSession,
    cells: DataFrame,
    value: str,
    row_totals: DataFrame,
    column_totals: DataFrame,
    close: float = CLOSE,
    most_passes: int = MOST_PASSES,
) -> DataFrame:
    """``cells`` with ``balanced``: the values times one factor per row and one per column of the table.

    ``row_totals`` and ``column_totals`` hold one line per row or column: its
    key columns, which ``cells`` has too, and ``total``.  Both must add up to the same sum.
    Column totals are met exactly.  The passes end when every row's total is met
    within the share ``close`` of it; if zeros in the table make that impossible, a
    ValueError says how far the totals are missed after ``most_passes``.
    Cells without a value above 0, or without totals above 0, are left out.

    Only the factors change from pass to pass.  They are stored each time, so a
    pass reads the cells once for the rows and once for the columns, and
    partial sums keep a long row or column from gathering in one task.
    """
    row_keys = [c for c in row_totals.columns if c != "total"]
    column_keys = [c for c in column_totals.columns if c != "total"]
    rows, columns = row_totals.where("total > 0"), column_totals.where("total > 0")
    usable = cells.where(F.col(value) > 0).join(rows.select(*row_keys), row_keys, "left_semi")
    usable = written(spark, usable.join(columns.select(*column_keys), column_keys, "left_semi"), "balance_cells")
    rows, columns = written(spark, rows, "balance_rows"), written(spark, columns, "balance_columns")

    def factors(keys: list[str], totals: DataFrame, weighted: DataFrame, weight: Column, name: str) -> DataFrame:
        sums = weighted.groupBy(*keys).agg(F.sum(weight).alias("_sum"))
        return sums.join(totals, keys).select(*keys, (F.col("total") / F.col("_sum")).alias(name))

    by_column = columns.select(*column_keys, F.lit(1.0).alias("_column"))
    by_row, missed = None, float("inf")
    for _ in range(most_passes):
        weighted = usable.join(by_column, column_keys)
        new = factors(row_keys, rows, weighted, F.col(value) * F.col("_column"), "_row")
        if by_row is not None:
            # A row's sum under the last factors is its total times the old factor over the new one.
            new = new.join(by_row.withColumnRenamed("_row", "_old"), row_keys)
            new = written(spark, new, "balance_factors")
            missed = new.agg(F.max(F.abs(F.col("_old") / F.col("_row") - 1))).first()[0] or 0.0
            if missed <= close:
                break
            new = new.drop("_old")
        else:
            new = written(spark, new, "balance_factors")
        by_row = new
        by_column = factors(column_keys, columns, usable.join(by_row, row_keys), F.col(value) * F.col("_row"), "_column")
        by_column = written(spark, by_column, "balance_factors")
    else:
        raise ValueError(f"after {most_passes} passes a row's total is still missed by {missed:.2%}")
    scaled = usable.join(by_row, row_keys).join(by_column, column_keys)
    return scaled.select(*cells.columns, (F.col(value) * F.col("_row") * F.col("_column")).alias("balanced"))
