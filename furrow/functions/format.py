"""Typed values written as text, the same way for every engine and session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions.time import utc_text


def _double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, in positional form.

    Spark writes doubles as Java does (``1.0E7``).  Positional text
    (``10000000.0``) is used from 1e-4 up to 1e16, exponent text outside it
    (``1e+16``, ``1.5e-05``), and ``nan``/``inf`` for the special values.
    Positional text comes from the exact decimal of Java's shortest digits.
    Both zeros print as ``0.0``: they are one value.
    """
    java = c.cast("string")
    plain = java.try_cast("decimal(38,21)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), "[.]$", ".0")
    sci = r"^(-?[0-9])[.]([0-9]*?)0*E(-?)([0-9]+)$"
    frac = F.regexp_extract(java, sci, 2)
    exp_digits = F.regexp_extract(java, sci, 4)
    scientific = F.concat(
        F.regexp_extract(java, sci, 1),
        F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        F.lit("e"),
        F.when(F.regexp_extract(java, sci, 3) == "-", F.lit("-")).otherwise(F.lit("+")),
        F.when(F.length(exp_digits) < 2, F.concat(F.lit("0"), exp_digits)).otherwise(exp_digits),
    )
    magnitude = F.abs(c)
    positional_range = (magnitude == 0) | ((magnitude >= 1e-4) & (magnitude < 1e16))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .when(c == 0, F.lit("0.0"))
        .when(positional_range, plain)
        .otherwise(scientific)
    )


def value_text(col: str | Column, dtype: T.DataType) -> Column:
    """Text of a value of type ``dtype``: integers in decimal, floating point in
    shortest round-trip decimal, timestamps as ``yyyy-MM-dd HH:mm:ss`` (UTC),
    booleans as ``true``/``false`` and strings unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.DoubleType):
        return _double_text(c)
    if isinstance(dtype, T.FloatType):
        # Float.toString is the shortest text that reads back as the same float.
        return _double_text(c.cast("string").cast("double"))
    if isinstance(dtype, T.TimestampType):
        return utc_text(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")
