"""Operators equal their textbook formulations, whatever the partitioning."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators import text
from furrow.plans import courses, crops
from tests.compare import normalise
from tests.conftest import data_root


def rows(df):
    return sorted(normalise([tuple(r) for r in df.collect()]))


def test_top_k_per_group_equals_union_of_per_group_limits(spark):
    cleaned = courses.cleaned_courses(spark, f"{data_root()}/odd")
    got = courses.top_per_subject(cleaned).drop("rank")
    order = [F.col("num_reviews").desc_nulls_last(), F.col("course_id").asc_nulls_first(),
             F.col("course_title").asc_nulls_first()]
    narrow = cleaned.select("subject", "course_id", "course_title", "num_reviews")
    subjects = [r.subject for r in narrow.select("subject").distinct().collect()]
    parts = [narrow.where(F.col("subject").eqNullSafe(F.lit(s))).orderBy(*order).limit(3) for s in subjects]
    want = reduce(DataFrame.unionByName, parts)
    assert rows(got) == rows(want)


def test_anti_join_equals_left_join_with_null_filter(spark):
    words = spark.createDataFrame([(w,) for w in ["java", "the", "python", "the", None, "data"]], "word string")
    # a lookup with repeated entries and a NULL
    lookup = spark.createDataFrame([("the",), ("the",), ("data",), (None,)], "stopword string")
    got = text.exclude(words, "word", lookup, "stopword")
    joined = words.join(lookup, words["word"] == lookup["stopword"], "left")
    want = joined.where(F.col("stopword").isNull()).select("word")
    assert rows(got) == rows(want)


CASES = [
    lambda c, p: courses.title_keywords(c, courses.load_stop_words(p["stop_words"])),
    lambda c, p: courses.top_per_subject(c),
    lambda c, p: courses.top_reviewed(c),
    lambda c, p: courses.course_profile(c),
    lambda c, p: crops.top_crops_per_season(p["crops"]),
    lambda c, p: crops.yield_outliers(p["crops"]),
    lambda c, p: crops.leading_state(p["crops"]),
]


@pytest.mark.parametrize("case", range(len(CASES)))
def test_results_do_not_depend_on_partitioning(spark, case):
    from furrow.sources.tables import read_table

    root = f"{data_root()}/odd"
    raw = courses.raw_courses(spark, root)
    extra = {"stop_words": read_table(spark, root, "stop_words"), "crops": crops.cleaned_crops(spark, root)}
    base = rows(CASES[case](courses.clean_courses(raw), extra))
    for n in (1, 13):
        shuffled = {k: v.repartition(n) for k, v in extra.items()}
        assert rows(CASES[case](courses.clean_courses(raw.repartition(n)), shuffled)) == base
