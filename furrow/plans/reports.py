"""Whole explorations: load, clean once, then write every analysis as a result.

The cleaned table is written first and every analysis reads the stored copy,
so cleaning runs once and each result's lineage starts from stored files.
Each result is a Parquet table under one report folder; the returned index
lists every result with its location and row count, counted while it was
written.  Results are written by
a few concurrent Spark jobs, so small analyses overlap instead of queueing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from furrow.plans import courses as c
from furrow.plans import crops as p
from furrow.sources.sinks import new_run_folder, read_stored, write_table

COURSE_ANALYSES: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "course_total": lambda df, sw: c.total(df),
    "course_distinct_titles": lambda df, sw: c.distinct_titles(df),
    "course_levels": lambda df, sw: c.levels(df),
    "course_subjects": lambda df, sw: c.subjects(df),
    "course_missing_subject": lambda df, sw: c.missing_subject(df),
    "course_unsubscribed": lambda df, sw: c.unsubscribed(df),
    "course_revenue_by_subject": lambda df, sw: c.revenue_by_subject(df),
    "course_count_by_subject": lambda df, sw: c.count_by_subject(df),
    "course_count_by_level": lambda df, sw: c.count_by_level(df),
    "course_top_revenue_titles": lambda df, sw: c.top_revenue_titles(df),
    "course_expert_by_subject": lambda df, sw: c.level_by_subject(df),
    "course_top_reviewed": lambda df, sw: c.top_reviewed(df),
    "course_top_free": lambda df, sw: c.top_free(df),
    "course_most_lectures": lambda df, sw: c.most_lectures(df),
    "course_longest": lambda df, sw: c.longest(df),
    "course_unsubscribed_by_subject": lambda df, sw: c.unsubscribed_by_subject(df),
    "course_shortest": lambda df, sw: c.shortest(df),
    "course_title_search": lambda df, sw: c.title_search(df),
    "course_title_keywords": lambda df, sw: c.title_keywords(df, sw),
    "course_per_year": lambda df, sw: c.per_year(df),
    "course_repeated_titles": lambda df, sw: c.repeated_titles(df),
    "course_subscriber_totals": lambda df, sw: c.subscriber_totals(df),
    "course_per_month": lambda df, sw: c.per_month(df),
    "course_repeated_title_rows": lambda df, sw: c.repeated_title_rows(df),
    "course_profile": lambda df, sw: c.course_profile(df),
    "course_revenue_by_year": lambda df, sw: c.revenue_by_year(df),
    "course_top_per_subject": lambda df, sw: c.top_per_subject(df),
    "course_free_or_expert": lambda df, sw: c.free_or_expert(df),
    "course_keyword_trends": lambda df, sw: c.keyword_trends(df, sw),
    "course_subscriber_percentiles": lambda df, sw: c.subscriber_percentiles(df),
    "course_price_bands": lambda df, sw: c.price_bands(df),
}

CROP_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "crop_profile": p.crop_profile,
    "crop_missing_combinations": p.missing_combinations,
    "crop_top_crops": p.top_crops,
    "crop_top_state_crop_years": p.top_state_crop_years,
    "crop_top_district_crops": p.top_district_crops,
    "crop_staple_districts": p.staple_districts,
    "crop_top_crops_per_season": p.top_crops_per_season,
    "crop_state_peaks_in_year": p.state_peaks_in_year,
    "crop_seasons": p.seasons,
    "crop_names": p.crop_names,
    "crop_state_peaks": p.state_peaks,
    "crop_yearly_trend": p.yearly_trend,
    "crop_drill_down": p.drill_down,
    "crop_state_totals": p.state_totals,
    "crop_top_yield": p.top_yield,
    "crop_leading_state": p.leading_state,
    "crop_leading_state_in_year": lambda df: p.leading_state(df, p.PEAK_YEAR),
    "crop_districts_per_state": p.districts_per_state,
    "crop_rows_per_year": p.rows_per_year,
    "crop_missing_by_state_year": p.missing_by_state_year,
    "crop_yield_by_state_crop_year": p.yield_by_state_crop_year,
    "crop_year_over_year": p.year_over_year,
    "crop_share_of_state": p.share_of_state,
    "crop_top_districts_per_state": p.top_districts_per_state,
    "crop_production_quantiles": p.production_quantiles,
    "crop_area_trend": p.area_trend,
}


PARALLEL_WRITES = 8


def _write_counted(frame: DataFrame, path: str) -> tuple[str, int]:
    """Write ``frame`` and count its rows during that same write (no second scan)."""
    seen = Observation()
    write_table(frame.observe(seen, F.count(F.lit(1)).alias("n_rows")), path)
    return path, seen.get["n_rows"]


def _write_all(frames: dict[str, DataFrame], folder: str) -> list[tuple[str, str, int]]:
    """Write every frame to ``folder/<name>``, a few jobs at a time; returns (name, path, rows) in order."""
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        done = pool.map(lambda item: _write_counted(item[1], f"{folder}/{item[0]}"), frames.items())
        return [(name, path, n) for name, (path, n) in zip(frames, done)]


def _index(spark: SparkSession, written: list[tuple[str, str, int]]) -> DataFrame:
    """One row per stored result: its name, location and row count."""
    return spark.createDataFrame(written, "result string, path string, n_rows bigint")


def course_catalogue_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean the listings, then write every course analysis; returns the result index."""
    folder = new_run_folder(spark, "course_catalogue_report")
    fresh = c.cleaned_courses(spark, root)
    cleaned_path, n_cleaned = _write_counted(fresh, f"{folder}/course_catalogue_clean")
    cleaned = read_stored(spark, cleaned_path, fresh)
    words = c.stop_words(spark, root)
    stop_path, n_stop = _write_counted(words, f"{folder}/stop_words_load")
    stop = read_stored(spark, stop_path, words)
    written = [("course_catalogue_clean", cleaned_path, n_cleaned), ("stop_words_load", stop_path, n_stop)]
    written += _write_all({name: analysis(cleaned, stop) for name, analysis in COURSE_ANALYSES.items()}, folder)
    return _index(spark, written)


def crop_production_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean the records, then write the profile and every crop analysis; returns the result index."""
    folder = new_run_folder(spark, "crop_production_report")
    # most analyses scan every year, so the report's working copy is not partitioned
    fresh = p.cleaned_crops(spark, root)
    cleaned_path, n_cleaned = _write_counted(fresh, f"{folder}/crop_records_clean")
    cleaned = read_stored(spark, cleaned_path, fresh)
    written = [("crop_records_clean", cleaned_path, n_cleaned)]
    written += _write_all({name: analysis(cleaned) for name, analysis in CROP_ANALYSES.items()}, folder)
    return _index(spark, written)
