"""Every course analysis equals its DuckDB statement over the raw tables."""

from __future__ import annotations

import pytest

from furrow.plans import courses as c
from tests.compare import assert_same

CASES = [
    (c.course_total_job, c.COURSE_TOTAL_SQL, ()),
    (c.course_distinct_titles_job, c.COURSE_DISTINCT_TITLES_SQL, ()),
    (c.course_levels_job, c.COURSE_LEVELS_SQL, ()),
    (c.course_subjects_job, c.COURSE_SUBJECTS_SQL, ()),
    (c.course_missing_subject_job, c.COURSE_MISSING_SUBJECT_SQL, ()),
    (c.course_unsubscribed_job, c.COURSE_UNSUBSCRIBED_SQL, ()),
    (c.course_unsubscribed_by_subject_job, c.COURSE_UNSUBSCRIBED_BY_SUBJECT_SQL, ()),
    (c.course_count_by_subject_job, c.COURSE_COUNT_BY_SUBJECT_SQL, ("n_courses",)),
    (c.course_count_by_level_job, c.COURSE_COUNT_BY_LEVEL_SQL, ("n_courses",)),
    (c.course_expert_by_subject_job, c.COURSE_EXPERT_BY_SUBJECT_SQL, ("n_courses",)),
    (c.course_revenue_by_subject_job, c.COURSE_REVENUE_BY_SUBJECT_SQL, ("revenue",)),
    (c.course_revenue_by_year_job, c.COURSE_REVENUE_BY_YEAR_SQL, ()),
    (c.course_top_revenue_titles_job, c.COURSE_TOP_REVENUE_TITLES_SQL, ("course_title", "subject", "revenue")),
    (c.course_subscriber_totals_job, c.COURSE_SUBSCRIBER_TOTALS_SQL, ()),
    (c.course_per_year_job, c.COURSE_PER_YEAR_SQL, ("n_courses",)),
    (c.course_per_month_job, c.COURSE_PER_MONTH_SQL, ("published_year", "published_month")),
    (c.course_repeated_titles_job, c.COURSE_REPEATED_TITLES_SQL, ("n",)),
    (c.course_repeated_title_rows_job, c.COURSE_REPEATED_TITLE_ROWS_SQL, ()),
    (c.course_exact_duplicates_job, c.COURSE_EXACT_DUPLICATES_SQL, ()),
    (c.course_id_conflicts_job, c.COURSE_ID_CONFLICTS_SQL, ()),
    (c.course_timestamp_rejects_job, c.COURSE_TIMESTAMP_REJECTS_SQL, ()),
    (c.course_top_reviewed_job, c.COURSE_TOP_REVIEWED_SQL, c.CLEAN_COLUMNS),
    (c.course_top_free_job, c.COURSE_TOP_FREE_SQL, c.CLEAN_COLUMNS),
    (c.course_most_lectures_job, c.COURSE_MOST_LECTURES_SQL, c.CLEAN_COLUMNS),
    (c.course_longest_job, c.COURSE_LONGEST_SQL, c.CLEAN_COLUMNS),
    (c.course_shortest_job, c.COURSE_SHORTEST_SQL, ("content_duration",)),
    (c.course_top_per_subject_job, c.COURSE_TOP_PER_SUBJECT_SQL, ()),
    (c.course_preview_job, c.COURSE_PREVIEW_SQL, ("course_id", "course_title", "url", "price")),
    (c.course_free_or_expert_job, c.COURSE_FREE_OR_EXPERT_SQL, ()),
    (c.course_title_search_job, c.COURSE_TITLE_SEARCH_SQL, ()),
    (c.course_title_tokens_job, c.COURSE_TITLE_TOKENS_SQL, ()),
    (c.course_title_keywords_job, c.COURSE_TITLE_KEYWORDS_SQL, ("n",)),
    (c.course_keyword_trends_job, c.COURSE_KEYWORD_TRENDS_SQL, ()),
    (c.stop_words_load_job, c.STOP_WORDS_LOAD_SQL, ()),
    (c.course_price_bands_job, c.COURSE_PRICE_BANDS_SQL, ()),
    (c.course_subject_keywords_job, c.COURSE_SUBJECT_KEYWORDS_SQL, ()),
]


@pytest.mark.parametrize("job,sql,order_by", CASES, ids=[f[0].__name__ for f in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, scale, job, sql, order_by):
    from tests.conftest import data_root

    root = f"{data_root()}/{scale}"
    assert_same(job(spark, root), root, sql, order_by)
