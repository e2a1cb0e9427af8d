"""Numeric expressions with pinned precision and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_double(a: str | Column, b: str | Column) -> Column:
    """``a * b`` in double precision, NULL when either factor is NULL.

    Casting both factors first keeps an int-times-float product exact instead
    of rounding it to a 32-bit float.
    """
    return _col(a).cast("double") * _col(b).cast("double")


def round_half_up(x: str | Column, places: int = 2) -> Column:
    """Round half up on the value's shortest decimal form (Spark's ``round``)."""
    return F.round(_col(x), places)
