"""Reports store every analysis, with the same rows as running it directly."""

from __future__ import annotations

from furrow.plans import courses, crops, reports
from tests.conftest import data_root

ROOT = f"{data_root()}/sf0.001"


def test_course_report(spark):
    index = {r.result: r for r in reports.course_catalogue_report(spark, ROOT).collect()}
    assert set(reports.COURSE_ANALYSES) <= set(index)
    assert index["course_total"].n_rows == 1
    assert index["course_title_keywords"].n_rows == courses.course_title_keywords_job(spark, ROOT).count()
    assert index["course_catalogue_clean"].n_rows == courses.raw_courses(spark, ROOT).count()


def test_crop_report(spark):
    index = {r.result: r for r in reports.crop_production_report(spark, ROOT).collect()}
    assert set(reports.CROP_ANALYSES) <= set(index)
    assert index["crop_profile"].n_rows == 7
    assert index["crop_state_peaks"].n_rows == crops.crop_state_peaks_job(spark, ROOT).count()
