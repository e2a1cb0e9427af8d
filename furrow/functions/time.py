"""Timestamp parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publication times are written as 2016-05-01T10:00:00Z: a UTC time with a literal Z.
_UTC_Z_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_z(col: str | Column) -> Column:
    """Parse ``yyyy-MM-dd'T'HH:mm:ss'Z'`` text as a UTC instant.

    The whole text must have that shape and name a valid calendar date and
    time; anything else, NULL included, gives NULL and never raises, even with
    ANSI mode on.  The trailing ``Z`` is read as the UTC offset, so the result
    is the same instant whatever the session time zone.
    """
    c = _col(col)
    return F.when(c.rlike(_UTC_Z_SHAPE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def utc_year(text: str | Column, parsed: str | Column) -> Column:
    """Calendar year (UTC) of a time parsed by :func:`parse_utc_z`, from its text."""
    return F.when(_col(parsed).isNotNull(), F.substring(_col(text), 1, 4).cast("int"))


def utc_month(text: str | Column, parsed: str | Column) -> Column:
    """Calendar month (UTC) of a time parsed by :func:`parse_utc_z`, from its text."""
    return F.when(_col(parsed).isNotNull(), F.substring(_col(text), 6, 2).cast("int"))


def utc_wall_clock(ts: str | Column) -> Column:
    """The UTC wall clock (TIMESTAMP_NTZ) of an instant, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def utc_text(ts: str | Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` UTC wall-clock text."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd HH:mm:ss")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(utc_wall_clock(ts))


def wall_clock_utc(col: str | Column) -> Column:
    """A zone-less wall-clock time (TIMESTAMP_NTZ) read as UTC, as an instant (TIMESTAMP).

    The wall clock is first moved from UTC to the session zone, so the cast,
    which reads wall clocks in the session zone, lands on the UTC instant
    whatever the session zone is.
    """
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), _col(col)).cast("timestamp")
