"""Every crop analysis equals its DuckDB statement over the raw table."""

from __future__ import annotations

import pytest

from furrow.plans import crops as p
from tests.compare import assert_same

CASES = [
    (p.crop_seasons_job, p.CROP_SEASONS_SQL, ()),
    (p.crop_names_job, p.CROP_NAMES_SQL, ()),
    (p.crop_missing_combinations_job, p.CROP_MISSING_COMBINATIONS_SQL, ()),
    (p.crop_missing_by_state_year_job, p.CROP_MISSING_BY_STATE_YEAR_SQL, ()),
    (p.crop_districts_per_state_job, p.CROP_DISTRICTS_PER_STATE_SQL, ()),
    (p.crop_rows_per_year_job, p.CROP_ROWS_PER_YEAR_SQL, ()),
    (p.crop_exact_duplicates_job, p.CROP_EXACT_DUPLICATES_SQL, ()),
    (p.crop_conflicting_records_job, p.CROP_CONFLICTING_RECORDS_SQL, ()),
    (p.crop_records_validate_job, p.CROP_RECORDS_VALIDATE_SQL, ()),
    (p.crop_top_crops_job, p.CROP_TOP_CROPS_SQL, ("crop", "total")),
    (p.crop_top_state_crop_years_job, p.CROP_TOP_STATE_CROP_YEARS_SQL, ("state_name", "crop", "crop_year")),
    (p.crop_top_district_crops_job, p.CROP_TOP_DISTRICT_CROPS_SQL, ("district_name", "crop")),
    (p.crop_staple_districts_job, p.CROP_STAPLE_DISTRICTS_SQL, ("total",)),
    (p.crop_top_crops_per_season_job, p.CROP_TOP_CROPS_PER_SEASON_SQL, ("season", "crop")),
    (p.crop_state_peaks_in_year_job, p.CROP_STATE_PEAKS_IN_YEAR_SQL, ("crop", "peak")),
    (p.crop_state_peaks_job, p.CROP_STATE_PEAKS_SQL, ("crop", "peak")),
    (p.crop_yearly_trend_job, p.CROP_YEARLY_TREND_SQL, ()),
    (p.crop_drill_down_job, p.CROP_DRILL_DOWN_SQL, ()),
    (p.crop_state_totals_job, p.CROP_STATE_TOTALS_SQL, ("total",)),
    (p.crop_top_yield_job, p.CROP_TOP_YIELD_SQL, ("state_name", "district_name")),
    (p.crop_yield_by_state_crop_year_job, p.CROP_YIELD_BY_STATE_CROP_YEAR_SQL, ()),
    (p.crop_leading_state_job, p.CROP_LEADING_STATE_SQL, ()),
    (p.crop_leading_state_in_year_job, p.CROP_LEADING_STATE_IN_YEAR_SQL, ()),
    (p.crop_year_over_year_job, p.CROP_YEAR_OVER_YEAR_SQL, ()),
    (p.crop_share_of_state_job, p.CROP_SHARE_OF_STATE_SQL, ()),
    (p.crop_top_districts_per_state_job, p.CROP_TOP_DISTRICTS_PER_STATE_SQL, ()),
    (p.crop_yield_outliers_job, p.CROP_YIELD_OUTLIERS_SQL, ()),
    (p.crop_records_clean_job, p.CROP_RECORDS_CLEAN_SQL, ()),
    (p.crop_area_trend_job, p.CROP_AREA_TREND_SQL, ()),
    (p.crop_season_mix_job, p.CROP_SEASON_MIX_SQL, ()),
]


@pytest.mark.parametrize("job,sql,order_by", CASES, ids=[f[0].__name__ for f in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, job, sql, order_by):
    from tests.conftest import data_root

    root = f"{data_root()}/{scale}"
    assert_same(job(spark, root), root, sql, order_by)
