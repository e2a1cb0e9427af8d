"""Parse raw catalogue export lines into typed listings, with a quarantine.

Export files are CSV with a header line; their lines arrive as rows
``(file_name, line_no, line)``.  Every line is one record (a quoted line break
splits a record into two broken lines, and both are rejected).  Parsing is a
single projection of built-in expressions, so it runs inside the scan's tasks
with no Python and scales with the number of lines:

* a line with an odd number of double quotes has an unclosed quote;
* fields split at commas outside quotes (a comma followed by an even number of
  quotes up to the end of the line);
* a field wrapped in quotes loses them and ``""`` inside stands for ``"``;
  other text is kept as is; an empty field is NULL;
* a line with other than 12 fields is rejected;
* fields convert by position; text that does not convert becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.sources.tables import COURSE_LISTING_SCHEMA

LISTING_FIELDS = [f.name for f in COURSE_LISTING_SCHEMA.fields]
TYPED_COLUMNS = ["file_name", "line_no", *LISTING_FIELDS]

# A comma outside quotes: an even number of quotes follows it up to the end of the line.
_OUTSIDE_QUOTES_COMMA = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def _unquote(field: Column) -> Column:
    wrapped = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    text = F.when(wrapped, inner).otherwise(field)
    return F.when(text != "", text)


def _convert(text: Column, name: str) -> Column:
    dtype = COURSE_LISTING_SCHEMA[name].dataType.simpleString()
    if dtype == "string":
        return text
    if dtype == "boolean":
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return text.try_cast(dtype)


def parse_records(lines: DataFrame) -> DataFrame:
    """Every non-header, non-empty line parsed, without removing repeated lines.

    Columns: ``file_name, line_no``, the 12 typed listing fields, the raw
    ``line`` and ``reason`` (NULL for an accepted line, else
    ``unclosed_quote`` or ``wrong_field_count``; typed fields are NULL then).
    Stateless, so it also runs on a stream.
    """
    body = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    n_quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    fields = F.split(F.col("line"), _OUTSIDE_QUOTES_COMMA, -1)
    reason = (
        F.when(n_quotes % 2 == 1, F.lit("unclosed_quote"))
        .when(F.size(fields) != len(LISTING_FIELDS), F.lit("wrong_field_count"))
    )
    tagged = body.select("file_name", "line_no", "line", fields.alias("_fields"), reason.alias("reason"))
    accepted = F.col("reason").isNull()
    return tagged.select(
        "file_name",
        "line_no",
        *[
            F.when(accepted, _convert(_unquote(F.col("_fields")[i]), name)).alias(name)
            for i, name in enumerate(LISTING_FIELDS)
        ],
        "line",
        "reason",
    )


def split_outcomes(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(listings, rejects)`` from :func:`parse_records` output."""
    listings = records.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    rejects = records.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("line").alias("text"), "reason"
    )
    return listings, rejects


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(listings, rejects)`` from raw export lines.

    Lines repeating a ``(file_name, line_no)`` count once; line 1 of each file
    (the header) and empty lines are skipped.  ``rejects`` holds
    ``file_name, line_no, text, reason`` (the raw line as ``text``) with reason
    ``unclosed_quote`` or ``wrong_field_count``.
    """
    return split_outcomes(parse_records(lines.dropDuplicates(["file_name", "line_no"])))
