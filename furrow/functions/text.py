"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: str | Column) -> Column:
    """Strip U+0020 spaces from both ends; tabs and no-break spaces stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(" "))
