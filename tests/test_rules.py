"""Edge rules on small tables built here: counts, peaks, revenue precision, time
parsing, ties, NULL order, tokens, search, repeats, trimming and empty input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furrow.functions.text import trim_spaces
from furrow.operators import ranking
from furrow.plans import courses, crops
from furrow.sources.tables import COURSE_LISTING_SCHEMA, CROP_RECORD_SCHEMA


def listings(spark, rows):
    """Raw listing rows from partial dicts; unspecified fields are NULL.

    Titles, subjects and figures in these tests are made up for the test.
    """
    names = [f.name for f in COURSE_LISTING_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], COURSE_LISTING_SCHEMA)


def records(spark, rows):
    names = [f.name for f in CROP_RECORD_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CROP_RECORD_SCHEMA)


def test_course_counts_skip_null_figures_and_totals_sum_them(spark):
    raw = listings(spark, [{"course_id": i, "subject": "X", "num_subscribers": s} for i, s in enumerate([10, 0, None])])
    cleaned = courses.clean_courses(raw)
    assert [tuple(r) for r in courses.count_by_subject(cleaned).collect()] == [("X", 2)]
    assert courses.subscriber_totals(cleaned, ["subject"]).first().subscribers == 10


def test_peaks_are_single_records_and_leaders_are_totals(spark):
    rows = [("A", 6.0), ("A", 6.0), ("B", 10.0)]
    raw = records(spark, [{"state_name": s, "district_name": "D", "crop_year": 2010, "season": "Kharif",
                           "crop": "Rice", "production": p} for s, p in rows])
    cleaned = crops.clean_crops(raw)
    assert [tuple(r) for r in crops.state_peaks(cleaned).collect()] == [("Rice", "B", 10.0), ("Rice", "A", 6.0)]
    assert tuple(crops.leading_state(cleaned).first()) == ("Rice", "A", 12.0)


def test_revenue_is_exact_in_double(spark):
    raw = listings(spark, [{"course_id": 1, "subject": "X", "num_subscribers": 123457, "price": 195.0}])
    assert courses.revenue_by_subject(courses.clean_courses(raw)).first().revenue == 24074115.0


def test_bad_times_become_null_without_error(spark):
    texts = ["nope", "2020-02-30T00:00:00Z", "2020-01-01T00:00:00.123Z", "", " 2020-01-01T00:00:00Z",
             "2020-01-01T00:00:00Z", "2016-02-29T23:59:59Z"]
    raw = listings(spark, [{"course_id": i, "published_timestamp": t} for i, t in enumerate(texts)])
    got = {r.course_id: r for r in courses.clean_courses(raw).collect()}
    for i in range(5):
        assert got[i].published_timestamp is None and got[i].published_year is None
    assert got[5].published_timestamp == dt.datetime(2020, 1, 1) and got[5].published_month == 1
    assert (got[6].published_year, got[6].published_month) == (2016, 2)
    rejects = {r.course_id for r in courses.timestamp_rejects(raw).collect()}
    assert rejects == {0, 1, 2, 3, 4}


def test_times_do_not_depend_on_the_session_zone(spark):
    raw = listings(spark, [{"course_id": 1, "published_timestamp": "2016-12-31T23:30:00Z"}])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = courses.clean_courses(raw).select(
            "published_year", "published_month", F.unix_timestamp("published_timestamp").alias("s")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.published_year, row.published_month, row.s) == (2016, 12, 1483227000)


def test_top_k_ties_are_stable_under_repartitioning(spark):
    df = spark.createDataFrame([(i, 5, f"t{i}") for i in (4, 2, 3, 1)], "id int, m int, t string")
    want = [tuple(r) for r in ranking.top_k(df, [F.col("m").desc()], 3, ordered=["m"]).collect()]
    for n in (1, 3, 7):
        again = ranking.top_k(df.repartition(n), [F.col("m").desc()], 3, ordered=["m"])
        assert [tuple(r) for r in again.collect()] == want == [(1, 5, "t1"), (2, 5, "t2"), (3, 5, "t3")]


def test_ascending_sort_puts_nulls_first(spark):
    raw = listings(spark, [{"course_id": i, "content_duration": d} for i, d in enumerate([1.0, None, 2.0])])
    assert [r.content_duration for r in courses.shortest(courses.clean_courses(raw)).collect()] == [None, 1.0, 2.0]


def test_words_keep_punctuation_and_drop_stop_words(spark):
    raw = listings(spark, [{"course_id": 1, "course_title": "Learn C  Java: java The"}])
    stop = spark.createDataFrame([("the",)], "stopword string")
    got = {r.word: r.n for r in courses.title_keywords(courses.clean_courses(raw), stop).collect()}
    assert got == {"java:": 1, "java": 1}


def test_search_is_case_sensitive_and_literal(spark):
    titles = ["JavaScript", "java", None, "100%_Arabic", "Ja%a"]
    raw = listings(spark, [{"course_id": i, "course_title": t} for i, t in enumerate(titles)])
    found = {r.course_title for r in courses.title_search(courses.clean_courses(raw)).collect()}
    assert found == {"JavaScript", "100%_Arabic"}
    assert courses.title_search(courses.clean_courses(raw), ["a%a"]).first().course_title == "Ja%a"


def test_padded_titles_repeat_and_null_titles_never_do(spark):
    raw = listings(spark, [{"course_id": i, "course_title": t} for i, t in enumerate(["a", "a ", None, None])])
    assert [tuple(r) for r in courses.repeated_titles(courses.clean_courses(raw)).collect()] == [("a", 2)]


def test_trim_removes_only_plain_spaces(spark):
    df = spark.createDataFrame([("\u0020\ta\u00a0\u0020\u0020",), ("\u0020\u0020b\u0020",)], "s string")
    assert [r.t for r in df.select(trim_spaces("s").alias("t")).collect()] == ["\ta\u00a0", "b"]


def test_empty_input(spark):
    empty = courses.clean_courses(listings(spark, []))
    assert courses.total(empty).first().n_courses == 0
    assert courses.count_by_subject(empty).count() == 0
    assert courses.top_reviewed(empty).count() == 0
