"""Column profile: type, rows, NULLs, distinct values, min, max and commonest value.

Two passes over the data, both map-side combined:

1. one global ``agg`` computes the row count and, per column, the non-NULL
   count, minimum and maximum in the column's own type;
2. one ``unpivot`` turns every non-NULL cell into (column, value text) and a
   ``groupBy`` counts each value; smaller aggregates over those counts give
   the number of distinct values and the commonest one, which is the smallest
   text among the values with the column's highest count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions.format import value_text
from furrow.functions.time import utc_text

PROFILE_COLUMNS = [
    "column_name",
    "data_type",
    "n_rows",
    "n_null",
    "n_distinct",
    "min_value",
    "max_value",
    "top_value",
    "top_count",
]


def _group_text(name: str, dtype: T.DataType):
    """Cheap, injective text of a cell used as the grouping value."""
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 are one value
        return F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c).cast("string")
    if isinstance(dtype, T.TimestampType):
        return utc_text(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def _final_text(types: dict[str, T.DataType]) -> Column:
    """The grouping value as it is reported; only floating-point text differs."""
    text = F.col("_value")
    for dtype in (T.DoubleType(), T.FloatType()):
        names = [name for name, t in types.items() if t == dtype]
        if names:
            text = F.when(F.col("column_name").isin(names), value_text(F.col("_value").cast(dtype), dtype)).otherwise(text)
    return text


def profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column of ``df`` (or of ``cols``), in column order.

    ``min_value``/``max_value`` compare in the column's type (strings by code
    point, false below true), then are written as text.  ``top_value`` is the
    commonest non-NULL value as text, ties to the smallest text.  An all-NULL
    column gets NULLs and ``top_count`` 0.
    """
    cols = list(df.columns if cols is None else cols)
    types = {f.name: f.dataType for f in df.schema.fields}

    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(c).alias(f"_nn{i}") for i, c in enumerate(cols)],
        *[value_text(F.min(c), types[c]).alias(f"_min{i}") for i, c in enumerate(cols)],
        *[value_text(F.max(c), types[c]).alias(f"_max{i}") for i, c in enumerate(cols)],
    )
    per_column = stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_pos"),
                        F.lit(c).alias("column_name"),
                        F.lit(types[c].simpleString()).alias("data_type"),
                        F.col("_rows").alias("n_rows"),
                        (F.col("_rows") - F.col(f"_nn{i}")).alias("n_null"),
                        F.col(f"_min{i}").alias("min_value"),
                        F.col(f"_max{i}").alias("max_value"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )

    cells = df.select(*[_group_text(c, types[c]).alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "_value"
    )
    value_counts = (
        cells.where(F.col("_value").isNotNull())
        .groupBy("column_name", "_value")
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    # First the values of each count, then the highest count: the table is read once for both.
    by_count = value_counts.groupBy("column_name", "_count").agg(
        F.count(F.lit(1)).alias("_values"), F.min(_final_text({c: types[c] for c in cols})).alias("_first")
    )
    tops = by_count.groupBy("column_name").agg(
        F.sum("_values").alias("n_distinct"), F.max("_count").alias("top_count"), F.max_by("_first", "_count").alias("top_value")
    )
    return (
        per_column.join(tops, "column_name", "left")
        .select(
            "_pos",
            "column_name",
            "data_type",
            "n_rows",
            "n_null",
            F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
            "min_value",
            "max_value",
            "top_value",
            F.coalesce("top_count", F.lit(0)).alias("top_count"),
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def _sql_text(col: str, sql_type: str) -> str:
    if sql_type in ("float", "double"):
        return f"CASE WHEN {col} = 0 THEN '0.0' ELSE CAST({col} AS VARCHAR) END"
    if sql_type == "timestamp":
        return f"strftime({col}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({col} AS VARCHAR)"


def profile_sql(source: str, columns: Sequence[tuple[str, str]]) -> str:
    """A DuckDB statement giving :func:`profile` of relation ``source``.

    ``columns`` lists (name, type) in column order, types as :func:`profile`
    names them.  Used to check the Spark job.
    """
    parts = []
    for pos, (name, sql_type) in enumerate(columns):
        text = _sql_text(name, sql_type)
        parts.append(
            f"""SELECT {pos} AS pos, '{name}' AS column_name, '{sql_type}' AS data_type, s.n_rows, s.n_null,
       s.n_distinct, s.min_value, s.max_value, t.v AS top_value, coalesce(t.c, 0) AS top_count
FROM (SELECT count(*) AS n_rows, count(*) - count({name}) AS n_null, count(DISTINCT {text}) AS n_distinct,
             {_sql_text(f"min({name})", sql_type)} AS min_value, {_sql_text(f"max({name})", sql_type)} AS max_value
      FROM {source}) s
LEFT JOIN (SELECT {text} AS v, count(*) AS c FROM {source} WHERE {name} IS NOT NULL
           GROUP BY 1 ORDER BY c DESC, v ASC LIMIT 1) t ON true"""
        )
    body = "\nUNION ALL\n".join(f"({p})" for p in parts)
    return (
        "SELECT column_name, data_type, n_rows, n_null, n_distinct, min_value, max_value, top_value, top_count "
        f"FROM ({body}) ORDER BY pos"
    )
