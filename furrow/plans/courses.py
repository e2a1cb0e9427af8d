"""Online-course catalogue analyses.

``clean_courses`` turns raw listings into the cleaned table every analysis
reads: titles, subjects and levels lose surrounding U+0020 spaces, the
publication time is parsed as UTC (unreadable text becomes NULL), its year and
month are added and the url is dropped.  No row is removed: repeated rows and
repeated ids stay and count as rows.

Each analysis is a lazy function of the cleaned table.  ``*_job`` functions
take a session and the folder holding the tables, and run the analysis over
the whole input.  Where SQL can state the result, a DuckDB statement over the
raw tables sits beside the function (``*_SQL``) as an independent check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.numeric import product_double
from furrow.functions.text import trim_spaces
from furrow.functions.time import parse_utc_z, utc_month, utc_year
from furrow.operators import ranking, sketches, summaries, text
from furrow.operators.order_stats import exact_quantiles
from furrow.operators.profiling import profile, profile_sql
from furrow.operators.similarity import near_duplicate_groups
from furrow.sources.sinks import written
from furrow.sources.tables import read_table

CLEAN_COLUMNS = [
    "course_id",
    "course_title",
    "is_paid",
    "price",
    "num_subscribers",
    "num_reviews",
    "num_lectures",
    "level",
    "content_duration",
    "published_timestamp",
    "subject",
    "published_year",
    "published_month",
]

# Six generic course words left out of title word counts, besides stop words.
GENERIC_COURSE_WORDS = ("learn", "complete", "beginners", "beginner", "introduction", "build")

# The level and keywords the catalogue exploration asks about.
EXPERT_LEVEL = "Expert Level"
SEARCH_KEYWORDS = ("Arabic", "Java")


# --------------------------------------------------------------------------- cleaning


def clean_courses(raw: DataFrame) -> DataFrame:
    """Cleaned listings: 13 columns, one row per raw row."""
    parsed = parse_utc_z("published_timestamp")
    return raw.select(
        "course_id",
        trim_spaces("course_title").alias("course_title"),
        "is_paid",
        "price",
        "num_subscribers",
        "num_reviews",
        "num_lectures",
        trim_spaces("level").alias("level"),
        "content_duration",
        parsed.alias("published_timestamp"),
        trim_spaces("subject").alias("subject"),
        utc_year("published_timestamp", parsed).alias("published_year"),
        utc_month("published_timestamp", parsed).alias("published_month"),
    )


def load_stop_words(words: DataFrame, col: str = "word") -> DataFrame:
    """Distinct lower-cased stop words, as column ``stopword``."""
    return words.select(F.lower(col).alias("stopword")).distinct()


def raw_courses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "course_listings")


def cleaned_courses(spark: SparkSession, root: str) -> DataFrame:
    return clean_courses(raw_courses(spark, root))


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return load_stop_words(read_table(spark, root, "stop_words"))


COURSES_CLEANED_SQL = """
SELECT course_id,
       trim(course_title, ' ') AS course_title,
       is_paid, price, num_subscribers, num_reviews, num_lectures,
       trim(level, ' ') AS level,
       content_duration,
       published_ts AS published_timestamp,
       trim(subject, ' ') AS subject,
       CAST(year(published_ts) AS INTEGER) AS published_year,
       CAST(month(published_ts) AS INTEGER) AS published_month
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(published_timestamp,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(published_timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS published_ts
  FROM course_listings
)
"""


def _with_courses(body: str) -> str:
    return f"WITH courses AS ({COURSES_CLEANED_SQL})\n{body}"


STOP_WORDS_SQL = "SELECT DISTINCT lower(word) AS stopword FROM stop_words"

COURSE_CATALOGUE_CLEAN_SQL = _with_courses("SELECT * FROM courses")


def course_catalogue_clean_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw listings and store them as a table; returns the stored table."""
    return written(spark, cleaned_courses(spark, root), "course_catalogue_clean")


STOP_WORDS_LOAD_SQL = STOP_WORDS_SQL


def stop_words_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The header-less stop-word list as distinct lower-case words."""
    return stop_words(spark, root)


# --------------------------------------------------------------------------- counts and lists


def total(courses: DataFrame) -> DataFrame:
    """Number of rows, repeats included."""
    return summaries.count_rows(courses, name="n_courses")


COURSE_TOTAL_SQL = _with_courses("SELECT count(*) AS n_courses FROM courses")


def course_total_job(spark: SparkSession, root: str) -> DataFrame:
    return total(cleaned_courses(spark, root))


def distinct_titles(courses: DataFrame) -> DataFrame:
    """Number of distinct non-NULL trimmed titles (exact, case-sensitive)."""
    return summaries.count_distinct(courses, "course_title", "n_titles")


COURSE_DISTINCT_TITLES_SQL = _with_courses("SELECT count(DISTINCT course_title) AS n_titles FROM courses")


def course_distinct_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_titles(cleaned_courses(spark, root))


def approx_distinct_titles(courses: DataFrame) -> DataFrame:
    """Estimated number of distinct titles (HyperLogLog++, about 1% error)."""
    return sketches.approx_distinct(courses, "course_title", name="n_titles")


def course_approx_distinct_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_titles(cleaned_courses(spark, root))


def levels(courses: DataFrame) -> DataFrame:
    """Distinct levels, NULL included."""
    return summaries.distinct_values(courses, "level")


COURSE_LEVELS_SQL = _with_courses("SELECT DISTINCT level FROM courses")


def course_levels_job(spark: SparkSession, root: str) -> DataFrame:
    return levels(cleaned_courses(spark, root))


def subjects(courses: DataFrame) -> DataFrame:
    """Distinct subjects, NULL included; case-sensitive."""
    return summaries.distinct_values(courses, "subject")


COURSE_SUBJECTS_SQL = _with_courses("SELECT DISTINCT subject FROM courses")


def course_subjects_job(spark: SparkSession, root: str) -> DataFrame:
    return subjects(cleaned_courses(spark, root))


def missing_subject(courses: DataFrame) -> DataFrame:
    """Number of rows whose subject is NULL (an empty subject is not NULL)."""
    return summaries.count_rows(courses, F.col("subject").isNull(), "n_courses")


COURSE_MISSING_SUBJECT_SQL = _with_courses("SELECT count(*) AS n_courses FROM courses WHERE subject IS NULL")


def course_missing_subject_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_subject(cleaned_courses(spark, root))


def unsubscribed(courses: DataFrame) -> DataFrame:
    """Number of rows with zero subscribers (NULL is not zero)."""
    return summaries.count_rows(courses, F.col("num_subscribers") == 0, "n_courses")


COURSE_UNSUBSCRIBED_SQL = _with_courses("SELECT count(*) AS n_courses FROM courses WHERE num_subscribers = 0")


def course_unsubscribed_job(spark: SparkSession, root: str) -> DataFrame:
    return unsubscribed(cleaned_courses(spark, root))


def unsubscribed_by_subject(courses: DataFrame) -> DataFrame:
    """Zero-subscriber rows per subject, NULL subject a group; no order."""
    return summaries.count_by(courses.where(F.col("num_subscribers") == 0), "subject", name="n_courses")


COURSE_UNSUBSCRIBED_BY_SUBJECT_SQL = _with_courses(
    "SELECT subject, count(*) AS n_courses FROM courses WHERE num_subscribers = 0 GROUP BY subject"
)


def course_unsubscribed_by_subject_job(spark: SparkSession, root: str) -> DataFrame:
    return unsubscribed_by_subject(cleaned_courses(spark, root))


# --------------------------------------------------------------------------- grouped counts and totals


def count_by_subject(courses: DataFrame) -> DataFrame:
    """Rows with a known subscriber figure per subject, largest first.

    It counts courses, not subscribers; see :func:`subscriber_totals` for those.
    """
    return summaries.count_by(courses, "subject", of="num_subscribers", name="n_courses").orderBy(
        F.col("n_courses").desc()
    )


COURSE_COUNT_BY_SUBJECT_SQL = _with_courses(
    "SELECT subject, count(num_subscribers) AS n_courses FROM courses GROUP BY subject ORDER BY n_courses DESC"
)


def course_count_by_subject_job(spark: SparkSession, root: str) -> DataFrame:
    return count_by_subject(cleaned_courses(spark, root))


def count_by_level(courses: DataFrame) -> DataFrame:
    """Rows with a known subscriber figure per level, largest first."""
    return summaries.count_by(courses, "level", of="num_subscribers", name="n_courses").orderBy(
        F.col("n_courses").desc()
    )


COURSE_COUNT_BY_LEVEL_SQL = _with_courses(
    "SELECT level, count(num_subscribers) AS n_courses FROM courses GROUP BY level ORDER BY n_courses DESC"
)


def course_count_by_level_job(spark: SparkSession, root: str) -> DataFrame:
    return count_by_level(cleaned_courses(spark, root))


def level_by_subject(courses: DataFrame, level: str = EXPERT_LEVEL) -> DataFrame:
    """Within one level, rows with a known subscriber figure per subject, largest first."""
    return count_by_subject(courses.where(F.col("level") == level))


COURSE_EXPERT_BY_SUBJECT_SQL = _with_courses(
    "SELECT subject, count(num_subscribers) AS n_courses FROM courses WHERE level = 'Expert Level' "
    "GROUP BY subject ORDER BY n_courses DESC"
)


def course_expert_by_subject_job(spark: SparkSession, root: str) -> DataFrame:
    return level_by_subject(cleaned_courses(spark, root))


def revenue(courses: DataFrame) -> DataFrame:
    """Adds ``revenue``: subscribers times price in double precision."""
    return courses.withColumn("revenue", product_double("num_subscribers", "price"))


def revenue_by_subject(courses: DataFrame) -> DataFrame:
    """Sum of subscribers times price per non-NULL subject, largest first.

    ``is_paid`` plays no part.  A subject whose products are all NULL has a
    NULL revenue and sorts last.
    """
    with_subject = courses.where(F.col("subject").isNotNull())
    totals = summaries.sum_by(with_subject, "subject", product_double("num_subscribers", "price"), "revenue")
    return totals.orderBy(F.col("revenue").desc_nulls_last())


COURSE_REVENUE_BY_SUBJECT_SQL = _with_courses(
    "SELECT subject, sum(CAST(num_subscribers AS DOUBLE) * CAST(price AS DOUBLE)) AS revenue "
    "FROM courses WHERE subject IS NOT NULL GROUP BY subject ORDER BY revenue DESC NULLS LAST"
)


def course_revenue_by_subject_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_subject(cleaned_courses(spark, root))


def revenue_by_year(courses: DataFrame) -> DataFrame:
    """Revenue and row count per publication year and subject; NULLs are groups."""
    return courses.groupBy("published_year", "subject").agg(
        F.sum(product_double("num_subscribers", "price")).alias("revenue"),
        F.count(F.lit(1)).alias("n_courses"),
    )


COURSE_REVENUE_BY_YEAR_SQL = _with_courses(
    "SELECT published_year, subject, sum(CAST(num_subscribers AS DOUBLE) * CAST(price AS DOUBLE)) AS revenue, "
    "count(*) AS n_courses FROM courses GROUP BY published_year, subject"
)


def course_revenue_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_year(cleaned_courses(spark, root))


def top_revenue_titles(courses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (title, subject) groups with the largest revenue; repeated titles add up."""
    return ranking.top_groups(
        courses, ["course_title", "subject"], product_double("num_subscribers", "price"), "revenue", k
    )


COURSE_TOP_REVENUE_TITLES_SQL = _with_courses(
    "SELECT course_title, subject, sum(CAST(num_subscribers AS DOUBLE) * CAST(price AS DOUBLE)) AS revenue "
    "FROM courses GROUP BY course_title, subject "
    "ORDER BY revenue DESC NULLS LAST, course_title ASC NULLS FIRST, subject ASC NULLS FIRST LIMIT 10"
)


def course_top_revenue_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return top_revenue_titles(cleaned_courses(spark, root))


def subscriber_totals(courses: DataFrame, keys: Sequence[str] = ("subject", "level")) -> DataFrame:
    """Actual subscriber totals and row counts per group of ``keys``; NULLs are groups."""
    return courses.groupBy(*keys).agg(
        F.sum("num_subscribers").alias("subscribers"), F.count(F.lit(1)).alias("n_courses")
    )


COURSE_SUBSCRIBER_TOTALS_SQL = _with_courses(
    "SELECT subject, level, CAST(sum(num_subscribers) AS BIGINT) AS subscribers, count(*) AS n_courses "
    "FROM courses GROUP BY subject, level"
)


def course_subscriber_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return subscriber_totals(cleaned_courses(spark, root))


def subscriber_percentiles(courses: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of subscribers per subject (NULL subject a group).

    Each is the data value at the rank nearest to ``p * n``, found exactly
    from a fixed-size sketch bracket (see :mod:`furrow.operators.order_stats`),
    so it meets any rank-error bound a sketch alone would.
    """
    picked = exact_quantiles(courses, ["subject"], "num_subscribers", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return picked.select("subject", *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])


COURSE_SUBSCRIBER_PERCENTILES_SQL = _with_courses(
    """, ranked AS (
  SELECT subject, num_subscribers AS v,
         row_number() OVER (PARTITION BY subject ORDER BY num_subscribers) AS r,
         count(*) OVER (PARTITION BY subject) AS n
  FROM courses WHERE num_subscribers IS NOT NULL
)
SELECT subject,
       CAST(max(v) FILTER (WHERE r = least(n, greatest(1, floor(n * 0.5 + 0.5)))) AS INTEGER) AS p50,
       CAST(max(v) FILTER (WHERE r = least(n, greatest(1, floor(n * 0.9 + 0.5)))) AS INTEGER) AS p90,
       CAST(max(v) FILTER (WHERE r = least(n, greatest(1, floor(n * 0.99 + 0.5)))) AS INTEGER) AS p99
FROM ranked GROUP BY subject"""
)


def course_subscriber_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return subscriber_percentiles(cleaned_courses(spark, root))


def per_year(courses: DataFrame) -> DataFrame:
    """Rows with a title per publication year (NULL year a group), most first."""
    return summaries.count_by(courses, "published_year", of="course_title", name="n_courses").orderBy(
        F.col("n_courses").desc()
    )


COURSE_PER_YEAR_SQL = _with_courses(
    "SELECT published_year, count(course_title) AS n_courses FROM courses GROUP BY published_year "
    "ORDER BY n_courses DESC"
)


def course_per_year_job(spark: SparkSession, root: str) -> DataFrame:
    return per_year(cleaned_courses(spark, root))


def per_month(courses: DataFrame) -> DataFrame:
    """Rows with a title per publication year and month, in calendar order, NULLs first."""
    return summaries.count_by(
        courses, ["published_year", "published_month"], of="course_title", name="n_courses"
    ).orderBy(F.col("published_year").asc_nulls_first(), F.col("published_month").asc_nulls_first())


COURSE_PER_MONTH_SQL = _with_courses(
    "SELECT published_year, published_month, count(course_title) AS n_courses FROM courses "
    "GROUP BY published_year, published_month "
    "ORDER BY published_year ASC NULLS FIRST, published_month ASC NULLS FIRST"
)


def course_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    return per_month(cleaned_courses(spark, root))


# --------------------------------------------------------------------------- repeats and quality


def repeated_titles(courses: DataFrame) -> DataFrame:
    """Titles on more than one row (repeats count), most frequent first."""
    return summaries.repeated_values(courses, "course_title", "n").orderBy(F.col("n").desc())


COURSE_REPEATED_TITLES_SQL = _with_courses(
    "SELECT course_title, count(*) AS n FROM courses WHERE course_title IS NOT NULL "
    "GROUP BY course_title HAVING count(*) > 1 ORDER BY n DESC"
)


def course_repeated_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_titles(cleaned_courses(spark, root))


def repeated_title_rows(courses: DataFrame) -> DataFrame:
    """Every row whose title is repeated, repeats included.

    A semi join with the repeated titles.  They are stored first: Spark then
    splits a title with a large share of the rows over several tasks, which it
    does not when an aggregate on the title feeds the join.
    """
    repeated = summaries.repeated_values(courses, "course_title", "n").select("course_title")
    repeated = written(courses.sparkSession, repeated, "repeated_titles")
    return courses.join(repeated, "course_title", "left_semi").select(*CLEAN_COLUMNS)


COURSE_REPEATED_TITLE_ROWS_SQL = _with_courses(
    "SELECT c.* FROM courses c WHERE c.course_title IN "
    "(SELECT course_title FROM courses WHERE course_title IS NOT NULL GROUP BY course_title HAVING count(*) > 1)"
)


def course_repeated_title_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_title_rows(cleaned_courses(spark, root))


def exact_duplicates(raw: DataFrame) -> DataFrame:
    """Raw rows occurring more than once over all 12 columns, with ``n_copies``."""
    return summaries.exact_duplicates(raw, "n_copies")


COURSE_EXACT_DUPLICATES_SQL = (
    "SELECT *, count(*) AS n_copies FROM course_listings GROUP BY ALL HAVING count(*) > 1"
)


def course_exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return exact_duplicates(raw_courses(spark, root))


def id_conflicts(raw: DataFrame) -> DataFrame:
    """Ids carried by two or more distinct raw rows, with row and version counts."""
    return summaries.key_conflicts(raw, ["course_id"])


COURSE_ID_CONFLICTS_SQL = """
SELECT course_id, sum(n) AS n_rows, count(*) AS n_versions
FROM (SELECT *, count(*) AS n FROM course_listings GROUP BY ALL)
GROUP BY course_id HAVING count(*) > 1
"""


def course_id_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return id_conflicts(raw_courses(spark, root))


def dedup(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (NULLs equal); ids may still repeat."""
    return raw.distinct()


COURSE_LISTINGS_DEDUP_SQL = "SELECT DISTINCT * FROM course_listings"


def course_listings_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate the raw listings and store them as a table; returns the stored table."""
    return written(spark, dedup(raw_courses(spark, root)), "course_listings_dedup")


def timestamp_rejects(raw: DataFrame) -> DataFrame:
    """Rows whose publication time is present but unreadable, with the raw text."""
    return raw.where(F.col("published_timestamp").isNotNull() & parse_utc_z("published_timestamp").isNull()).select(
        "course_id", "published_timestamp"
    )


COURSE_TIMESTAMP_REJECTS_SQL = """
SELECT course_id, published_timestamp FROM course_listings
WHERE published_timestamp IS NOT NULL
  AND (NOT regexp_full_match(published_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
       OR try_strptime(published_timestamp, '%Y-%m-%dT%H:%M:%SZ') IS NULL)
"""


def course_timestamp_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return timestamp_rejects(raw_courses(spark, root))


def course_profile(courses: DataFrame) -> DataFrame:
    """Profile of the 13 cleaned columns."""
    return profile(courses)


COURSE_PROFILE_SQL = (
    f"WITH courses AS ({COURSES_CLEANED_SQL}) "
    + profile_sql(
        "courses",
        [
            ("course_id", "bigint"),
            ("course_title", "string"),
            ("is_paid", "boolean"),
            ("price", "float"),
            ("num_subscribers", "int"),
            ("num_reviews", "int"),
            ("num_lectures", "int"),
            ("level", "string"),
            ("content_duration", "float"),
            ("published_timestamp", "timestamp"),
            ("subject", "string"),
            ("published_year", "int"),
            ("published_month", "int"),
        ],
    )
)


def course_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return course_profile(cleaned_courses(spark, root))


# --------------------------------------------------------------------------- rankings and rows


def _top_rows_by(courses: DataFrame, measure: str, k: int) -> DataFrame:
    return ranking.top_k(courses, [F.col(measure).desc_nulls_last()], k, ordered=[measure])


def top_reviewed(courses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most reviewed rows."""
    return _top_rows_by(courses, "num_reviews", k)


def top_free(courses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` free rows (``is_paid`` false, not price 0) with most subscribers."""
    return _top_rows_by(courses.where(F.col("is_paid") == F.lit(False)), "num_subscribers", k)


def most_lectures(courses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with most lectures."""
    return _top_rows_by(courses, "num_lectures", k)


def longest(courses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the longest content duration."""
    return _top_rows_by(courses, "content_duration", k)


def _top_rows_sql(measure: str, where: str = "") -> str:
    rest = ", ".join(f"{c} ASC NULLS FIRST" for c in CLEAN_COLUMNS if c != measure)
    return _with_courses(f"SELECT * FROM courses {where} ORDER BY {measure} DESC NULLS LAST, {rest} LIMIT 10")


COURSE_TOP_REVIEWED_SQL = _top_rows_sql("num_reviews")
COURSE_TOP_FREE_SQL = _top_rows_sql("num_subscribers", "WHERE is_paid = false")
COURSE_MOST_LECTURES_SQL = _top_rows_sql("num_lectures")
COURSE_LONGEST_SQL = _top_rows_sql("content_duration")


def course_top_reviewed_job(spark: SparkSession, root: str) -> DataFrame:
    return top_reviewed(cleaned_courses(spark, root))


def course_top_free_job(spark: SparkSession, root: str) -> DataFrame:
    return top_free(cleaned_courses(spark, root))


def course_most_lectures_job(spark: SparkSession, root: str) -> DataFrame:
    return most_lectures(cleaned_courses(spark, root))


def course_longest_job(spark: SparkSession, root: str) -> DataFrame:
    return longest(cleaned_courses(spark, root))


def shortest(courses: DataFrame) -> DataFrame:
    """Every row by ascending content duration, NULLs first, NaN last; no limit.

    The remaining columns follow as tie-breakers so the range partitioning of
    the global sort can split a heavily repeated duration across tasks.
    """
    order = ranking.total_order(courses, [F.col("content_duration").asc_nulls_first()], ["content_duration"])
    return courses.orderBy(*order)


COURSE_SHORTEST_SQL = _with_courses("SELECT * FROM courses ORDER BY content_duration ASC NULLS FIRST")


def course_shortest_job(spark: SparkSession, root: str) -> DataFrame:
    return shortest(cleaned_courses(spark, root))


def top_per_subject(courses: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most reviewed rows of each subject (NULL subject a group)."""
    order = [
        F.col("num_reviews").desc_nulls_last(),
        F.col("course_id").asc_nulls_first(),
        F.col("course_title").asc_nulls_first(),
    ]
    narrow = courses.select("subject", "course_id", "course_title", "num_reviews")
    ranked = ranking.top_k_per_group(narrow, ["subject"], order, k)
    return ranked.select("subject", F.col("rank").cast("int").alias("rank"), "course_id", "course_title", "num_reviews")


COURSE_TOP_PER_SUBJECT_SQL = _with_courses(
    "SELECT subject, CAST(rank AS INTEGER) AS rank, course_id, course_title, num_reviews FROM ("
    "SELECT subject, course_id, course_title, num_reviews, row_number() OVER (PARTITION BY subject "
    "ORDER BY num_reviews DESC NULLS LAST, course_id ASC NULLS FIRST, course_title ASC NULLS FIRST) AS rank "
    "FROM courses) WHERE rank <= 3"
)


def course_top_per_subject_job(spark: SparkSession, root: str) -> DataFrame:
    return top_per_subject(cleaned_courses(spark, root))


def preview_raw(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` raw rows with the smallest ids; ties by the other columns."""
    return ranking.top_k(raw, ["course_id"], n)


COURSE_PREVIEW_SQL = (
    "SELECT * FROM course_listings ORDER BY "
    + ", ".join(
        f"{c} ASC NULLS FIRST"
        for c in [
            "course_id",
            "course_title",
            "url",
            "is_paid",
            "price",
            "num_subscribers",
            "num_reviews",
            "num_lectures",
            "level",
            "content_duration",
            "published_timestamp",
            "subject",
        ]
    )
    + " LIMIT 20"
)


def course_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return preview_raw(raw_courses(spark, root))


def free_or_expert(courses: DataFrame, level: str = EXPERT_LEVEL) -> DataFrame:
    """Distinct rows that are free or of ``level``; NULL flags do not qualify.

    One scan with an OR-ed filter, then one distinct: the same rows as a
    distinct union of the two selections, at half the reading.
    """
    keep = (F.col("is_paid") == F.lit(False)) | (F.col("level") == level)
    return courses.where(keep).distinct()


COURSE_FREE_OR_EXPERT_SQL = _with_courses(
    "SELECT * FROM courses WHERE is_paid = false UNION SELECT * FROM courses WHERE level = 'Expert Level'"
)


def course_free_or_expert_job(spark: SparkSession, root: str) -> DataFrame:
    return free_or_expert(cleaned_courses(spark, root))


# --------------------------------------------------------------------------- text


def title_search(courses: DataFrame, keywords: Sequence[str] = SEARCH_KEYWORDS) -> DataFrame:
    """Rows whose title contains any keyword (case-sensitive, literal)."""
    return text.search(courses, "course_title", keywords)


COURSE_TITLE_SEARCH_SQL = _with_courses(
    "SELECT * FROM courses WHERE contains(course_title, 'Arabic') OR contains(course_title, 'Java')"
)


def course_title_search_job(spark: SparkSession, root: str) -> DataFrame:
    return title_search(cleaned_courses(spark, root))


def title_tokens(courses: DataFrame) -> DataFrame:
    """One row per space-separated token of each title, with its 1-based position."""
    return text.tokens(courses, "course_title", ["course_id"])


COURSE_TITLE_TOKENS_SQL = _with_courses(
    "SELECT course_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position, unnest(parts) AS token "
    "FROM (SELECT course_id, string_split(course_title, ' ') AS parts FROM courses "
    "WHERE course_title IS NOT NULL)"
)


def course_title_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return title_tokens(cleaned_courses(spark, root))


def title_keywords(
    courses: DataFrame, stopwords: DataFrame, exclude: Sequence[str] = GENERIC_COURSE_WORDS
) -> DataFrame:
    """Title word counts without stop words, short tokens and generic words, most first."""
    counts = text.word_frequencies(courses, "course_title", stopwords, exclude)
    return counts.orderBy(F.col("n").desc())


_KEYWORD_TOKENS_SQL = """
tokens AS (
  SELECT published_year, lower(unnest(string_split(course_title, ' '))) AS word
  FROM courses WHERE course_title IS NOT NULL
),
kept AS (
  SELECT * FROM tokens
  WHERE length(word) >= 2
    AND word NOT IN ('learn', 'complete', 'beginners', 'beginner', 'introduction', 'build')
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE lower(s.word) = tokens.word)
)
"""

COURSE_TITLE_KEYWORDS_SQL = (
    f"WITH courses AS ({COURSES_CLEANED_SQL}), {_KEYWORD_TOKENS_SQL}"
    "SELECT word, count(*) AS n FROM kept GROUP BY word ORDER BY n DESC"
)


def course_title_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    return title_keywords(cleaned_courses(spark, root), stop_words(spark, root))


def keyword_trends(
    courses: DataFrame, stopwords: DataFrame, exclude: Sequence[str] = GENERIC_COURSE_WORDS
) -> DataFrame:
    """Title word counts per publication year, under the keyword rules."""
    return text.word_frequencies(courses, "course_title", stopwords, exclude, group_by=["published_year"])


COURSE_KEYWORD_TRENDS_SQL = (
    f"WITH courses AS ({COURSES_CLEANED_SQL}), {_KEYWORD_TOKENS_SQL}"
    "SELECT published_year, word, count(*) AS n FROM kept GROUP BY published_year, word"
)


def course_keyword_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return keyword_trends(cleaned_courses(spark, root), stop_words(spark, root))


def title_heavy_hitters(
    courses: DataFrame,
    stopwords: DataFrame,
    support: float = 0.005,
    exclude: Sequence[str] = GENERIC_COURSE_WORDS,
) -> DataFrame:
    """Title words holding at least ``support`` of all kept word occurrences.

    Counts are exact, partially aggregated per task, so the answer meets any
    heavy-hitter error bound.  The grand total is a scalar subquery over the
    same counts, evaluated once and inlined into the filter.
    """
    counts = text.word_frequencies(courses, "course_title", stopwords, exclude)
    grand = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= grand * support).orderBy(F.col("n").desc(), "word")


COURSE_TITLE_HEAVY_HITTERS_SQL = (
    f"WITH courses AS ({COURSES_CLEANED_SQL}), {_KEYWORD_TOKENS_SQL}, "
    "counts AS (SELECT word, count(*) AS n FROM kept GROUP BY word) "
    "SELECT word, n FROM counts WHERE n >= (SELECT sum(n) FROM counts) * 0.005 ORDER BY n DESC, word"
)


def course_title_heavy_hitters_job(spark: SparkSession, root: str) -> DataFrame:
    return title_heavy_hitters(cleaned_courses(spark, root), stop_words(spark, root))


def title_near_duplicates(courses: DataFrame) -> DataFrame:
    """Groups of titles that are near copies through chains of similar titles
    (Jaccard index of word sets at least 0.8)."""
    return near_duplicate_groups(courses.where(F.col("course_title").isNotNull()), "course_title")


COURSE_TITLE_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE courses AS (
  SELECT trim(course_title, ' ') AS course_title FROM course_listings WHERE course_title IS NOT NULL
), toks AS (
  SELECT DISTINCT list_transform(regexp_extract_all(course_title, '[\p{L}\p{N}]+'), lambda t: lower(t)) AS t
  FROM courses
), items AS (
  SELECT DISTINCT array_to_string(list_filter(t, lambda x, i: list_position(t, x) = i), ' ') AS title_norm
  FROM toks WHERE len(t) > 0
), sets AS (
  SELECT title_norm, string_split(title_norm, ' ') AS ts, len(string_split(title_norm, ' ')) AS n FROM items
), pairs AS (
  SELECT a.title_norm AS a, b.title_norm AS b
  FROM sets a JOIN sets b
    ON a.title_norm < b.title_norm AND 4 * greatest(a.n, b.n) <= 5 * least(a.n, b.n)
  WHERE 5 * len(list_intersect(a.ts, b.ts)) >= 4 * (a.n + b.n - len(list_intersect(a.ts, b.ts)))
), edges AS (
  SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), walk(node, start) AS (
  SELECT DISTINCT a, a FROM edges
  UNION
  SELECT e.b, w.start FROM walk w JOIN edges e ON e.a = w.node
), groups AS (
  SELECT node AS title_norm, min(start) AS group_id FROM walk GROUP BY node
)
SELECT title_norm, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""


def course_title_near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return title_near_duplicates(cleaned_courses(spark, root))


# Upper bounds of the paid price bands, in the listing currency.
PRICE_BAND_EDGES = (50, 100, 150)


def price_band(price: str = "price", is_paid: str = "is_paid"):
    """``free`` (not paid, or price 0), ``under 50``, ``50-99``, ``100-149`` or ``150+``; NULL price gives NULL."""
    p = F.col(price)
    band = F.when((F.col(is_paid) == F.lit(False)) | (p == 0), F.lit("free"))
    lower = 0
    for edge in PRICE_BAND_EDGES:
        label = f"under {edge}" if lower == 0 else f"{lower}-{edge - 1}"
        band = band.when(p < edge, F.lit(label))
        lower = edge
    return band.when(p.isNotNull(), F.lit(f"{lower}+"))


def price_bands(courses: DataFrame) -> DataFrame:
    """Listings, subscribers and revenue per price band and level."""
    return courses.groupBy(price_band().alias("price_band"), "level").agg(
        F.count(F.lit(1)).alias("n_courses"),
        F.sum("num_subscribers").alias("subscribers"),
        F.sum(product_double("num_subscribers", "price")).alias("revenue"),
    )


COURSE_PRICE_BANDS_SQL = _with_courses(
    """SELECT CASE WHEN is_paid = false OR price = 0 THEN 'free'
            WHEN price < 50 THEN 'under 50' WHEN price < 100 THEN '50-99'
            WHEN price < 150 THEN '100-149' WHEN price IS NOT NULL THEN '150+' END AS price_band,
       level, count(*) AS n_courses, CAST(sum(num_subscribers) AS BIGINT) AS subscribers,
       sum(CAST(num_subscribers AS DOUBLE) * CAST(price AS DOUBLE)) AS revenue
FROM courses GROUP BY 1, 2"""
)


def course_price_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return price_bands(cleaned_courses(spark, root))


def subject_keywords(
    courses: DataFrame, stopwords: DataFrame, k: int = 10, exclude: Sequence[str] = GENERIC_COURSE_WORDS
) -> DataFrame:
    """The ``k`` most frequent title words of each subject (NULL subject a group),
    under the keyword rules; ties by word."""
    counts = text.word_frequencies(courses, "course_title", stopwords, exclude, group_by=["subject"])
    ranked = ranking.top_k_per_group(counts, ["subject"], [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("subject", F.col("rank").cast("int").alias("rank"), "word", "n")


COURSE_SUBJECT_KEYWORDS_SQL = (
    f"WITH courses AS ({COURSES_CLEANED_SQL}), "
    + _KEYWORD_TOKENS_SQL.replace("SELECT published_year, lower(", "SELECT subject, lower(")
    + ", counts AS (SELECT subject, word, count(*) AS n FROM kept GROUP BY subject, word) "
    "SELECT subject, CAST(rank AS INTEGER) AS rank, word, n FROM ("
    "SELECT *, row_number() OVER (PARTITION BY subject ORDER BY n DESC, word ASC) AS rank FROM counts"
    ") WHERE rank <= 10"
)


def course_subject_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    return subject_keywords(cleaned_courses(spark, root), stop_words(spark, root))
