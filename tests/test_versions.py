"""Figures as of a date, catalogue versions, and listings from files."""

from __future__ import annotations

from furrow.plans import catalogue, course_files, courses, listings
from tests.compare import assert_same


def test_figures_as_of_match_a_search_for_the_last_scrape(spark, odd):
    assert_same(listings.listing_figures_as_of_job(spark, odd), odd, listings.LISTING_FIGURES_AS_OF_SQL)


def test_history_has_no_gaps_and_no_order(spark, sf001):
    valid, _ = listings.validate(listings.snapshots(spark, sf001), listings.listed_ids(spark, sf001))
    history = listings.figure_history(valid).collect()
    assert sorted(map(str, history)) == sorted(map(str, listings.figure_history(valid.union(valid).orderBy("price")).collect()))
    states = {}
    for row in history:
        states.setdefault(row.course_id, []).append((row.scraped_at, row.valid_to))
    for periods in map(sorted, states.values()):
        assert [end for _, end in periods] == [start for start, _ in periods[1:]] + [None]


def test_version_changes(spark):
    """Made-up versions with each kind of change."""
    schema = "course_id long, price float, level string, status string, as_of int"
    old = [(1, 5.0, None, None, 1), (2, 5.0, "a", "live", 1), (3, 5.0, "a", "live", 1), (4, 5.0, "a", "draft", 1), (5, 5.0, "a", "retired", 1)]
    new = [(1, 5.0, None, None, 2), (2, None, "b", "live", 2), (3, 5.0, "a", "retired", 2), (4, 5.0, "a", None, 2), (5, 6.0, "a", "draft", 2), (6, 1.0, "c", "live", 2)]
    old, new = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    got = {tuple(r) for r in catalogue.version_changes(old, new).collect()}
    assert got == {(2, "changed", "price,level"), (3, "removed", None), (4, "added", None), (6, "added", None)}
    assert catalogue.version_changes(new, new).count() == 0


def test_courses_from_csv_files(spark, tmp_path):
    """Made-up lines with quotes, commas, a line break, bad values and empty fields."""
    header = "course_id,course_title,url,is_paid,price,num_subscribers,num_reviews,num_lectures,level,content_duration,published_timestamp,subject\n"
    (tmp_path / "a.csv").write_text(header + '1," A ""b"", c\nd ",u,True,Free,12k,3,4, All ,1.5,2016-05-01T10:00:00Z,\n2,"",,False,0.1,5,,,,,bad,x\n')
    (tmp_path / "b.csv").write_text(header)
    rows = sorted(courses.clean_courses(course_files.courses_from_csv(spark, str(tmp_path))).collect())
    assert [tuple(r)[:8] for r in rows] == [(1, 'A "b", c\nd', True, None, None, 3, 4, "All"), (2, None, False, rows[1].price, 5, None, None, None)]
    assert [(r.subject, r.published_year) for r in rows] == [(None, 2016), ("x", None)] and abs(rows[1].price - 0.1) < 1e-7


def test_history_tasks_grow_with_the_snapshots(spark, sf001, monkeypatch):
    """No task sorts more than its share, and the history does not depend on how it is dealt out."""
    monkeypatch.setattr(listings, "HISTORY_ROWS_PER_TASK", 100)
    valid, _ = listings.validate(listings.snapshots(spark, sf001), listings.listed_ids(spark, sf001))
    dealt = listings.figure_history(valid, 3_650)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert "37), REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan.split("REPARTITION_BY_NUM")[0].split("SortAggregate")[-1]
    assert sorted(map(str, dealt.collect())) == sorted(map(str, listings.figure_history(valid).collect()))
