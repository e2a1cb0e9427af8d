"""Spelling variants in a corpus: words one letter apart, grouped under the commonest form.

Words are joined by asymmetric chunks.  One word is cut into two chunks, and a
single edit leaves one of them whole.  The other word gives its grams at every
place where such a chunk can then stand, which is at most one letter off.
Many words share a chunk such as a common ending.  So a key also holds that half
of the remaining letters which the edit leaves alone, and groups stay small.
Words that meet are compared in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.sources.sinks import written

# Latin-1 with A-Z in lower case and a space for all that is not a letter (from 0xC0 on, all count as letters).
LETTERS = bytes(b if b >= 0xC0 else ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else 32 for b in range(256))
HELD_WORDS = 200_000  # distinct words that a task counts before it hands them on
LEAST_LETTERS = 5
LEAST_COUNT = 3  # rarer words are not looked at
RATIO = 2  # a form is at least so many times as frequent as its variant


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of Latin letters of a text, in Latin-1, with A-Z in lower case; other scripts are no letters here."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs, with A-Z in lower case.  NULL texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in seen]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                seen.update(letter_runs(value.as_py()))
                if len(seen) >= HELD_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    words = docs.select(text).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def keys(word: Column, length: Column, shift: int) -> Column:
    """What an edit leaves of ``word`` for each quarter that it may be in, with that quarter's number.

    ``length`` is that of the word that is cut; ``word`` has ``shift`` letters
    more.  Two quarters are a chunk and the third is half of the other one.
    """
    cuts = [F.floor(length * i / 4).cast("int") for i in range(5)]
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("quarter"),
                length.alias("length"),
                F.concat(F.substring(word, F.lit(1), cuts[i]), F.lit(" "), F.substring(word, cuts[i + 1] + shift + 1, length)).alias("rest"),
            )
            for i in range(4)
        ]
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of different words one inserted, deleted or replaced letter apart, both ways round.

    ``words`` has each ``word`` once, with its count ``n``.
    """
    size = F.length("word")
    chunks = words.select("word", F.inline(keys(F.col("word"), size, 0)))
    grams = F.concat(*[keys(F.col("word"), size - shift, shift) for shift in (-1, 0, 1)])
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.inline(grams))
    met = chunks.join(grams, ["quarter", "length", "rest"]).where(F.levenshtein("word", "near", 1) == 1)
    return met.select("word", "near", "near_n").distinct()


def follow(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``word, root`` for each ``word, form``: where its form, that one's form and so on end.

    Each step doubles how far a word has followed its forms.
    """
    roots = written(spark, forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = written(spark, moved, "spelling_roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_forms(spark: SparkSession, counts: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word with enough letters and occurrences.

    ``counts`` holds each ``word`` once with its count ``n``; NULL words are left out.
    ``form`` is the most frequent near word, the first of equals, if it occurs
    ``RATIO`` times as often; ``root`` is where forms lead, the word itself if it has none.
    """
    words = counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)).select("word", "n")
    words = written(spark, words, "spelling_words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("has_form", -F.col("best.less") >= RATIO * F.col("n"))
    found = written(
        spark,
        found.select(
            "word",
            F.when(F.col("has_form"), F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("has_form"), -F.col("best.less")).alias("form_n"),
        ),
        "spelling_forms",
    )
    roots = follow(spark, found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
