"""Toxic passages as maximum-scoring segments of token log-odds.

A token's score says how much likelier it is in toxic texts: log-odds with a
Dirichlet prior from the frequencies in the whole corpus, shrunk towards zero by
their own uncertainty.  One linear scan over a text finds its segments of
maximal score.  How high such segments get in clean texts by chance follows an
extreme-value law in the text's length, which tells the significant passages and
makes scores of short and long texts comparable.  A text's passages add up to
its evidence, and a logistic curve turns that into a probability.

Tokens are words cut to their first letters, so inflected forms count
together.  Scripts without spaces between words give overlapping pairs of
characters instead, so that every word of a clause counts.  Tokens are hashed to a fixed number of buckets, so the model's size does not
grow with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.sources.sinks import written
from furrow.sources.tables import read_table

BUCKETS = 1 << 18
STEM = 4  # letters
FOLDS = 4  # labels of one are never learned from; the others score each other
HIDDEN = 2
TRAINING_LABELS = 200_000  # at most about so many labels are learned from
DOUBT = 2.0  # standard errors taken off every log-odds
DRIFT = 0.02  # taken off every token, so that segments end where nothing speaks for them
CHANCE = 0.05  # how many segments as high as a significant one a clean text of the same length has on average
LEAST_CONSTANT = 0.001  # of the extreme-value law; segments that no larger constant makes significant are not kept
THRESHOLD = 0.3
# Thai, Lao, Burmese, Khmer, Japanese syllables and Chinese characters.
UNSPACED = (
    "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u1000-\u103f\u1050-\u108f\u1780-\u17d3"
    "\u3005-\u3007\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\uff66-\uff9f"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
)
WORD = re.compile(r"\w+")
WORD_OR_CLAUSE = re.compile(rf"([{UNSPACED}]+)|[^\W{UNSPACED}]+")
ANY_UNSPACED = re.compile(f"[{UNSPACED}]")
NO_PASSAGES = "CAST(array() AS array<struct<begin:int,end:int,score:double>>)"


class Stems(dict):
    """Word stem to bucket; forgets everything at a million stems."""

    def __missing__(self, stem: str) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        bucket = self[stem] = crc32(stem.encode()) % BUCKETS
        return bucket


def tokens(text: str) -> list[str]:
    """The stems of a text's words, in order; a run of an unspaced script gives each two neighbouring characters."""
    text = text.lower()
    if text.isascii() or not ANY_UNSPACED.search(text):
        return [word[:STEM] for word in WORD.findall(text)]
    found = []
    for match in WORD_OR_CLAUSE.finditer(text):
        run = match[0]
        found += [run[i : i + 2] for i in range(max(1, len(run) - 1))] if match[1] else [run[:STEM]]
    return found


def buckets(text: str | None, stems: Stems) -> np.ndarray:
    """The bucket of every token of a text, in order; a NULL text has none."""
    return np.array([stems[token] for token in tokens(text or "")], np.int64)


def fold(key: Column) -> Column:
    """The fold, 0 to ``FOLDS - 1``, of a document."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(FOLDS)).cast("int")


def training_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """``key, toxic, fold`` of the labels to learn from: those outside the hidden fold.

    If there are more than ``TRAINING_LABELS``, a share of them is taken by
    their keys' hashes.  The result is small enough to broadcast.  Repeated
    keys count once, as toxic if any says so; NULL labels are left out.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(key)).agg(F.max(F.col(label).cast("int")).alias("toxic"))
    known = known.withColumn("fold", fold(F.col(key))).where(F.col("fold") != HIDDEN)
    share = min(1.0, TRAINING_LABELS / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)))


def token_counts(docs: DataFrame, text: str) -> np.ndarray:
    """Tokens per bucket over all ``docs``: one row of ``BUCKETS`` for unlabelled texts, then one per fold and label."""
    rows = 1 + 2 * FOLDS
    columns = [f"c{i}" for i in range(rows)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems, counts = Stems(), np.zeros((rows, BUCKETS), np.int64)
        for batch in batches:
            found = [[] for _ in range(rows)]
            for value, fold, toxic in zip(*[column.to_pylist() for column in batch.columns]):
                found[0 if toxic is None else 1 + 2 * fold + toxic].append(buckets(value, stems))
            for row, parts in zip(counts, found):
                if parts:
                    row += np.bincount(np.concatenate(parts), minlength=BUCKETS)
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c) for c in counts[:, used]]], ["bucket", *columns])

    schema = ", ".join(f"{name} long" for name in ["bucket", *columns])
    sums = docs.select(text, "fold", "toxic").mapInArrow(count, schema).groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns])
    table = sums.toArrow()  # at most BUCKETS rows
    counts = np.zeros((rows, BUCKETS), np.int64)
    counts[:, table["bucket"].to_numpy()] = [table[c].to_numpy() for c in columns]
    return counts


def log_odds(toxic: np.ndarray, clean: np.ndarray, corpus: np.ndarray) -> tuple[np.ndarray, float]:
    """The score of each bucket, and the decay rate of segment scores in clean texts.

    The prior has as many tokens as the toxic texts, dealt as in the corpus,
    and half a token for each bucket.
    """
    prior = toxic.sum() * corpus / corpus.sum() + 0.5
    a, b = toxic + prior, clean + prior
    delta = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    sure = np.maximum(0, np.abs(delta) - DOUBT * np.sqrt(1 / a + 1 / b))
    scores = np.sign(delta) * sure - DRIFT
    # The rate is the positive root of: the mean of exp(rate * score) over clean tokens is 1.
    share, low, high = b / b.sum(), 1e-3, 10.0
    for _ in range(60):
        rate = (low + high) / 2
        low, high = (rate, high) if share @ np.exp(rate * scores) < 1 else (low, rate)
    return scores, low


def segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments ``(score, begin, end)`` of a sequence, in linear time (Ruzzo and Tompa, 1999)."""
    total = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[float, float, int, int]] = []  # totals before and after, begin, end
    for i in np.flatnonzero(scores > 0).tolist():
        left, right, begin = total[i], total[i + 1], i
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= left:
                k -= 1
            if k < 0 or found[k][1] >= right:
                break
            left, begin = found[k][0], found[k][2]
            del found[k:]
        found.append((left, right, begin, i + 1))
    return [(right - left, begin, end) for left, right, begin, end in found]


@dataclass
class Model:
    """Scores and rates, the law's constant and the logistic curve.

    There is one row of scores for each fold, learned without it, and a last one learned from all training labels.
    """

    scores: np.ndarray
    rates: np.ndarray
    constant: float = 1.0
    curve: tuple[float, float] = (0.0, 1.0)


def scored_segments(text: Column, fold: Column, model: Model) -> Column:
    """``n_words``; ``best``, the highest segment score; and the ``passages`` that may be significant.

    Scores are multiplied by their fold's rate.  Words are counted as ``tokens``
    gives them, and passages go from number ``begin`` up to ``end``.
    """
    scores, rates = model.scores.astype(np.float32), model.rates
    kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf("n_words long, best double, passages array<struct<begin:int,end:int,score:double>>")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        stems = Stems()
        for texts, folds in batches:
            sizes, highest, passages = [], [], []
            for value, fold in zip(texts.to_pylist(), folds.to_pylist()):
                each = scores[fold, buckets(value, stems)].astype(np.float64)
                total = np.concatenate(([0.0], np.cumsum(each)))
                best = rates[fold] * (total - np.minimum.accumulate(total)).max()
                least = np.log(LEAST_CONSTANT * max(1, len(each)) / CHANCE)
                found = segments(each) if best >= least else []
                sizes.append(len(each))
                highest.append(best)
                passages.append([{"begin": b, "end": e, "score": rates[fold] * s} for s, b, e in found if rates[fold] * s >= least])
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(highest, pa.float64()), pa.array(passages, kind)], ["n_words", "best", "passages"]
            )

    return run.asNondeterministic()(text, fold)


def by_chance(model: Model) -> Column:
    """The score that one segment of a clean text of this length reaches on average."""
    return F.log(F.lit(model.constant) * F.greatest(F.col("n_words"), F.lit(1)))


def significant(model: Model) -> Column:
    """The passages that a clean text of this length has at most ``CHANCE`` of on average."""
    limit = by_chance(model) - float(np.log(CHANCE))
    return F.filter("passages", lambda passage: passage["score"] >= limit)


def evidence(model: Model) -> Column:
    """The best segment's score above chance, and what every further significant passage has above the limit."""
    limit = by_chance(model) - float(np.log(CHANCE))
    above = F.aggregate(significant(model), F.lit(0.0), lambda total, passage: total + passage["score"] - limit)
    return F.col("best") - by_chance(model) + F.greatest(F.lit(0.0), above - F.greatest(F.lit(0.0), F.col("best") - limit))


def fit_curve(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the logistic curve through counts at ``x``, by Newton's method with a weak ridge."""
    w, design = np.zeros(2), np.stack([np.ones_like(x), x], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (toxic - (toxic + clean) * p) - 0.01 * w
        hessian = (design.T * ((toxic + clean) * p * (1 - p))) @ design + 0.01 * np.eye(2)
        w = w + np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(w[0]), float(w[1])


def toxicity(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    carry: Sequence[str] = (),
) -> DataFrame:
    """``key, fold, n_words, score, passages`` for every document; ``score`` is the probability of the label 1.

    ``passages`` are the significant toxic ones: word numbers ``begin`` up to ``end``, and ``score``.

    Token statistics cover every document.  The curve is fitted to documents
    scored by what the other folds' labels taught.  All documents then get the
    score of one model learned from all training labels, so equal texts have
    equal scores whatever their keys.
    Empty and NULL texts have no segment and get the score of nothing found.
    Without labels of both kinds every score is 0.  A repeated or NULL key is
    scored like any other.  The columns in ``carry`` come back with their row's
    score, as a struct ``carried``; others of ``docs`` are not looked at.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"), *carried)
    carried = ["carried"] if carry else []
    docs = docs.withColumn("fold", F.coalesce(fold(F.col("doc")), F.lit(HIDDEN)))
    known = training_labels(labels, key, label).select(F.col(key).alias("doc"), "toxic")
    known = written(spark, known, "toxicity_labels")
    counts = token_counts(docs.join(F.broadcast(known), "doc", "left"), "text")
    corpus, by_label = counts.sum(axis=0), counts[1:].reshape(FOLDS, 2, BUCKETS)
    if not by_label.sum(axis=(0, 2)).all():
        return docs.select(F.col("doc").alias(key), "fold", F.lit(0).cast("long").alias("n_words"), F.lit(0.0).alias("score"), F.expr(NO_PASSAGES).alias("passages"), *carried)
    without = [by_label.sum(axis=0) - by_label[f] for f in range(FOLDS)] + [by_label.sum(axis=0)]
    learned = [log_odds(toxic, clean, corpus) for clean, toxic in without]
    model = Model(np.stack([scores for scores, _ in learned]), np.array([rate for _, rate in learned]))

    labelled = docs.join(F.broadcast(known), "doc").select("toxic", scored_segments(F.col("text"), F.col("fold"), model).alias("found"))
    labelled = written(spark, labelled.select("toxic", "found.*"), "toxicity_segments")
    # The chance that a clean text stays below x is exp(-constant * n_words * exp(-x)).
    clean = labelled.where("toxic = 0").agg(F.count("*"), F.sum(F.col("n_words") * F.exp(-F.col("best")))).first()
    model.constant = max(LEAST_CONSTANT, clean[0] / clean[1]) if clean[1] else 1.0
    x = F.least(F.greatest(evidence(model), F.lit(-20)), F.lit(60))
    level = F.round(x * 4) / 4
    table = labelled.groupBy(level.alias("x")).agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toPandas()
    model.curve = fit_curve(*[table[c].to_numpy(float) for c in ("x", "toxic", "clean")])
    score = 1 / (1 + F.exp(-(model.curve[0] + model.curve[1] * x)))

    found = docs.select("doc", "fold", *carried, scored_segments(F.col("text"), F.lit(FOLDS), model).alias("found"))
    found = found.select("doc", "fold", *carried, "found.*")
    return found.select(F.col("doc").alias(key), "fold", "n_words", score.alias("score"), significant(model).alias("passages"), *carried)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside the held-out fold."""
    scored = toxicity(spark, read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.select(
        "doc_id",
        (F.col("fold") == HIDDEN).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
