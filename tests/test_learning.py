"""Learned models meet their quality bars on held-out rows and cover every row."""

from __future__ import annotations

from pyspark.sql import functions as F

from furrow.plans import learning
from furrow.plans.courses import cleaned_courses
from furrow.plans.crops import cleaned_crops
from furrow.sources.tables import CROP_RECORD_SCHEMA
from tests.conftest import data_root

ROOT = f"{data_root()}/sf0.01"


def test_subject_classifier_quality(spark):
    courses = cleaned_courses(spark, ROOT)
    predictions = learning.subject_classifier(courses)
    assert predictions.count() == courses.where(F.col("course_title").isNotNull()).count()
    assert {r.predicted for r in predictions.select("predicted").distinct().collect()} <= set(learning.SUBJECTS)
    assert learning.held_out_accuracy(courses, predictions).first().accuracy >= 0.85


def test_production_regression_quality(spark):
    records = cleaned_crops(spark, ROOT)
    predictions = learning.production_regression(records)
    assert predictions.count() == records.where(F.col("area") > 0).count()
    assert predictions.where(F.col("predicted_production") < 0).count() == 0
    assert learning.holdout_r2(predictions).first().r2 >= 0.5


def test_a_district_counts_by_its_distance_from_usual_yields(spark):
    """Two made-up districts, one with twice the other's yield of both crops, and one without figures to learn from."""
    rows = [
        ("S", district, year, "Kharif", crop, 100.0, None if factor is None else 100.0 * factor * usual)
        for district, factor in (("A", 1.0), ("B", 2.0), ("C", None))
        for crop, usual in (("Rice", 5.0), ("Wheat", 50.0))
        for year in range(1997, 2015)
        for _ in range(4)
    ]
    predictions = learning.production_regression(spark.createDataFrame(rows, CROP_RECORD_SCHEMA))
    assert predictions.count() == len(rows)
    held = predictions.where("crop_year = 2014").groupBy("district_name", "crop").agg(F.avg("predicted_production").alias("p"))
    found = {(r.district_name, r.crop): r.p for r in held.collect()}
    for crop in ("Rice", "Wheat"):
        assert 1.9 < found["B", crop] / found["A", crop] < 2.1
        assert found["A", crop] < found["C", crop] < found["B", crop]


def test_district_clusters_cover_every_sown_district(spark):
    records = cleaned_crops(spark, ROOT)
    clusters = learning.district_clusters(records)
    districts = records.where(F.col("area") > 0).select("state_name", "district_name").distinct()
    assert clusters.count() == districts.count()
    assert clusters.select("state_name", "district_name").distinct().count() == districts.count()
    assert clusters.where((F.col("cluster") < 0) | (F.col("cluster") >= learning.N_CLUSTERS)).count() == 0
