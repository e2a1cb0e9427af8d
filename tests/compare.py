"""Compare a Spark result with rows from DuckDB, as multisets and in order."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import duckdb

TABLES = ("course_listings", "catalogue_lines", "crop_records", "listing_snapshots", "stop_words")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, float(f"{v:.10g}"))
    if isinstance(v, int):
        return (3, float(v)) if abs(v) < 2**53 else (3, v)
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if hasattr(v, "__float__") and not isinstance(v, str):
        return (3, float(f"{float(v):.10g}"))
    return (5, str(v))


def normalise(rows: Sequence[Sequence]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(spark_df, root: str, sql: str, order_by: Sequence[str] = (), nonempty: bool = True) -> None:
    """Spark rows equal DuckDB rows as a multiset; ``order_by`` columns also match row by row."""
    cols, expected = duck_rows(root, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if nonempty:
        assert expected, "the check query returned no rows"
    got = normalise([tuple(r) for r in got_rows])
    exp = normalise(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    assert sorted(got) == sorted(exp)
    if order_by:
        idx = [cols.index(c) for c in order_by]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in exp]
