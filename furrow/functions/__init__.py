"""Column-level building blocks: pure Spark expressions, no UDFs."""

from furrow.functions.format import value_text
from furrow.functions.numeric import product_double, round_half_up
from furrow.functions.text import trim_spaces
from furrow.functions.time import parse_utc_z, utc_text, utc_month, utc_year

__all__ = [
    "parse_utc_z",
    "product_double",
    "round_half_up",
    "trim_spaces",
    "utc_month",
    "utc_text",
    "utc_year",
    "value_text",
]
