"""The same courses in two sources that share no ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.linkage import matched_rows, near, same, shared_words
from furrow.operators.similarity import normal_form

COMPARED = ["num_subscribers", "num_reviews", "num_lectures", "price", "content_duration", "level", "subject", "published_timestamp"]
# Columns in which two listings must agree to be compared: either its time of publication or its extent and price.
BLOCKS = [["first_word", "published_timestamp"], ["first_word", "num_lectures", "price", "content_duration"]]


def described(courses: DataFrame, id_column: str) -> DataFrame:
    """What two sources can have in common of a course: its figures and the words of its title."""
    words = F.split(F.when(normal_form("course_title") != "", normal_form("course_title")), " ")
    return courses.select(id_column, words.alias("words"), F.get(words, F.lit(0)).alias("first_word"), *COMPARED)


def course_matches(spark: SparkSession, records: DataFrame, courses: DataFrame) -> DataFrame:
    """``record_id, course_id, match_probability``: the cleaned ``records`` of another source that are listed in ``courses``.

    Both have the columns of cleaned listings, ``records`` with a ``record_id``.
    They are matched by content alone; each id has at most one match.
    """
    figures = [near("num_subscribers"), near("num_reviews")]
    others = [same(c) for c in COMPARED if c not in ("num_subscribers", "num_reviews")]
    return matched_rows(
        spark, described(records, "record_id"), described(courses, "course_id"), ("record_id", "course_id"), BLOCKS, [shared_words("words"), *figures, *others]
    )
