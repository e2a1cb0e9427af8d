"""Catalogue line parsing equals a plain state-machine parser written in Python."""

from __future__ import annotations

import math

import numpy as np
import pytest

from furrow.plans.catalogue import course_csv_ingest_job
from furrow.sources.catalogue import parse_lines
from tests.conftest import data_root

FIELDS = 12


def split_line(line: str):
    """Plain splitter: toggle on every quote, split on commas outside quotes."""
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields, inside


def unquote(f: str):
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1].replace('""', '"')
    return f or None


def to_int(t, bits):
    if t is None:
        return None
    s = t.strip()
    if not s or not (s.lstrip("+-").isdigit()):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def to_float(t):
    if t is None:
        return None
    try:
        return float(np.float32(float(t)))
    except ValueError:
        return None


def convert(fs):
    f = [unquote(x) for x in fs]
    paid = {"true": True, "false": False}.get((f[3] or "").lower())
    return (
        to_int(f[0], 64), f[1], f[2], paid, to_float(f[4]), to_int(f[5], 32), to_int(f[6], 32),
        to_int(f[7], 32), f[8], to_float(f[9]), f[10], f[11],
    )


def expected_outcomes(rows):
    seen, out, rejected = set(), [], []
    for file_name, line_no, line in rows:
        if (file_name, line_no) in seen:
            continue
        seen.add((file_name, line_no))
        if line_no == 1 or line == "":
            continue
        fields, unclosed = split_line(line)
        if unclosed:
            rejected.append((file_name, line_no, "unclosed_quote"))
        elif len(fields) != FIELDS:
            rejected.append((file_name, line_no, "wrong_field_count"))
        else:
            out.append((file_name, line_no, *convert(fields)))
    return out, rejected


def _key(row):
    return tuple("<nan>" if isinstance(v, float) and math.isnan(v) else (v is None, v if v is not None else 0) for v in row)


def test_parse_matches_plain_parser(spark):
    raw = spark.read.parquet(f"{data_root()}/odd/catalogue_lines.parquet")
    rows = [tuple(r) for r in raw.collect()]
    want, want_rej = expected_outcomes(rows)
    listings, rejects = parse_lines(raw)
    got = [tuple(r) for r in listings.collect()]
    assert len(got) == len(want)
    assert sorted(map(_key, got)) == sorted(map(_key, want))
    got_rej = sorted((r.file_name, r.line_no, r.reason) for r in rejects.collect())
    assert got_rej == sorted(want_rej)
    assert want_rej, "the sample holds broken lines"


def test_small_lines(spark):
    # made-up export lines for the test
    lines = [
        ("f.csv", 1, "course_id,course_title,url,is_paid,price,num_subscribers,num_reviews,num_lectures,level,"
         "content_duration,published_timestamp,subject"),
        ("f.csv", 2, '7,"A ""quoted"", title",u,TRUE,Free,12k,3,4,All Levels,1.5,2016-05-01T10:00:00Z,Music'),
        ("f.csv", 2, '7,"A ""quoted"", title",u,TRUE,Free,12k,3,4,All Levels,1.5,2016-05-01T10:00:00Z,Music'),
        ("f.csv", 3, ""),
        ("f.csv", 4, '8,"open title,u,yes,1,2,3,4,x,1,t,s'),
        ("f.csv", 5, "9,t,u,false,1,2,3,4,x,1,t,s,extra"),
        ("f.csv", 6, "10,,u,yes,2.5,0,0,0, Expert Level ,,,"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    listings, rejects = parse_lines(df)
    got = {r.line_no: r for r in listings.collect()}
    assert sorted(got) == [2, 6]
    assert got[2].course_title == 'A "quoted", title'
    assert got[2].is_paid is True and got[2].price is None and got[2].num_subscribers is None
    assert got[6].course_title is None and got[6].is_paid is None and got[6].level == " Expert Level "
    assert got[6].subject is None and got[6].price == 2.5
    assert {(r.line_no, r.reason) for r in rejects.collect()} == {(4, "unclosed_quote"), (5, "wrong_field_count")}


def test_job_writes_listings(spark):
    out = course_csv_ingest_job(spark, f"{data_root()}/sf0.001")
    assert out.columns[:3] == ["file_name", "line_no", "course_id"]
    assert out.count() > 0
    assert out.groupBy("file_name", "line_no").count().where("count > 1").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, scale):
    from furrow.plans.catalogue import COURSE_CSV_INGEST_SQL
    from tests.compare import assert_same

    root = f"{data_root()}/{scale}"
    assert_same(course_csv_ingest_job(spark, root), root, COURSE_CSV_INGEST_SQL)


def test_current_catalogue_takes_the_best_listing_and_the_latest_figures(spark):
    """Chosen again row by row, and unchanged when every row arrives twice."""
    from furrow.plans import catalogue, courses, listings
    from tests.compare import normalise
    from tests.conftest import data_root

    root = f"{data_root()}/odd"
    raw = courses.raw_courses(spark, root)
    valid, _ = listings.validate(listings.snapshots(spark, root), listings.listed_ids(spark, root))
    low = lambda values: [(v is not None, v) if v is not None else (False,) for v in values]
    best, latest = {}, {}
    for row in courses.clean_courses(raw).collect():
        subscribers = row.num_subscribers if row.num_subscribers is not None else float("-inf")
        rank = (-subscribers, low(v for k, v in row.asDict().items() if k != "num_subscribers"))
        if row.course_id not in best or rank < best[row.course_id][0]:
            best[row.course_id] = (rank, row)
    for row in valid.collect():
        rank = low([row.scraped_at, row.received_at, row.num_subscribers, row.num_reviews, row.price, row.is_paid, row.status])
        if row.course_id not in latest or rank > latest[row.course_id][0]:
            latest[row.course_id] = (rank, row)
    expected = []
    for course_id, (_, row) in best.items():
        values, seen = row.asDict(), latest.get(course_id, (None, None))[1]
        for name in catalogue.REFRESHED:
            if seen and seen[name] is not None:
                values[name] = seen[name]
        expected.append((*values.values(), seen and seen.status, seen and seen.scraped_at))
    for listed, seen in ((raw, valid), (raw.union(raw), valid.union(valid))):
        got = catalogue.current_catalogue(listed, seen).collect()
        assert sorted(normalise(got)) == sorted(normalise(expected))
    assert catalogue.course_catalogue_build_job(spark, root).count() >= len(expected)
