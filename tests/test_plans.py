"""Physical plans have the shape the operators promise."""

from __future__ import annotations

import pytest

from furrow.plans import courses, crops, listings
from tests.conftest import data_root

ROOT = f"{data_root()}/sf0.001"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_per_group_trims_before_shuffle(spark):
    text = plan(courses.course_top_per_subject_job(spark, ROOT))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_keywords_drop_stop_words_with_a_broadcast_anti_join(spark):
    text = plan(courses.course_title_keywords_job(spark, ROOT))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_season_ranking_scans_once(spark):
    text = plan(crops.crop_top_crops_per_season_job(spark, ROOT))
    assert text.count("FileScan") == 1


def test_profiles_read_their_table_twice(spark):
    for job in (courses.course_profile_job, crops.crop_profile_job):
        assert plan(job(spark, ROOT)).count("FileScan") == 2


def test_filters_and_columns_reach_the_scan(spark):
    text = plan(crops.crop_drill_down_job(spark, ROOT))
    assert "PushedFilters: [IsNotNull(crop_year), EqualTo(crop_year,2015)" in text
    revenue = plan(courses.course_revenue_by_subject_job(spark, ROOT))
    assert "ReadSchema: struct<price:float,num_subscribers:int,subject:string>" in revenue


JOBS = [
    courses.course_revenue_by_subject_job,
    courses.course_title_keywords_job,
    courses.course_profile_job,
    courses.course_title_near_duplicates_job,
    crops.crop_yield_outliers_job,
    crops.crop_year_over_year_job,
    listings.listing_subscriber_deltas_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, job):
    text = plan(job(spark, ROOT))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def _all_jobs():
    from furrow.plans import catalogue

    jobs = []
    for module in (courses, crops, listings, catalogue):
        jobs += [getattr(module, n) for n in sorted(dir(module)) if n.endswith("_job")]
    return jobs


ALL_JOBS = _all_jobs()
FORBIDDEN = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "PythonUDF",
    "BatchEvalPython",
    "ArrowEvalPython",
    "percentile(",
    "collect_list",
    "collect_set",
)


@pytest.mark.parametrize("job", ALL_JOBS, ids=[j.__name__ for j in ALL_JOBS])
def test_no_pairs_python_or_gathered_groups(spark, job):
    text = plan(job(spark, ROOT))
    for marker in FORBIDDEN:
        assert marker not in text, marker


def test_stored_clean_records_prune_years_and_push_names(spark):
    stored = crops.crop_records_clean_job(spark, ROOT)
    text = plan(crops.drill_down(stored))
    assert "PartitionFilters: [isnotnull(crop_year" in text and "(crop_year" in text and "= 2015)" in text
    assert "EqualTo(crop,Groundnut)" in text
