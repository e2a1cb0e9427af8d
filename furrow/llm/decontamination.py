"""Passages of benchmark items in training texts, found with an FM-index per shard.

Items are cut into phrases of ``WINDOW`` consecutive words, which are stored in
blocks of bounded size and searched one block after another.  Up to
``SHARD_TEXTS`` documents are a shard: its words become numbers, the Burrows-Wheeler transform
of that sequence goes into a wavelet matrix, and all phrases are searched in
it at once, backward, word by word.  Places come from sampled suffix positions.
Words that no item has are breaks in the sequence, and stretches between
breaks that are too short for any phrase are left out of the index.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.shared_files import new_file, open_filesystem
from furrow.sources.sinks import new_run_folder, written
from furrow.sources.tables import read_table

WINDOW = 10
SAMPLE = 8  # every eighth suffix position is kept
ITEM_WORDS = 500_000  # of benchmark text searched at once
SHARD_TEXTS = 500  # in one index, whose arrays take several times the memory of the texts
PIECE_WORDS = 1000  # phrases of an item that stay together
HITS = "struct<n_words:long,spans:array<struct<begin:long,end:long>>,items:array<string>>"
# A-Z in lower case, other ASCII characters but digits and letters as spaces, the rest unchanged.
WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or "").encode().translate(WORD_BYTES).split()


class WaveletMatrix:
    """Counts of any number in any prefix of a sequence, for many questions at once."""

    def __init__(self, values: np.ndarray, limit: int):
        self.levels = []
        for shift in reversed(range(max(1, (limit - 1).bit_length()))):
            bit = (values >> shift) & 1
            ones = np.concatenate(([0], np.cumsum(bit)))
            self.levels.append((shift, len(values) - ones[-1], ones))
            values = np.concatenate((values[bit == 0], values[bit == 1]))
        self.first = np.zeros(limit, np.int64)
        self.first = self._down(np.arange(limit), self.first)

    def _down(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, zeros, ones in self.levels:
            up = ones[at]
            at = np.where((value >> shift) & 1, zeros + up, at - up)
        return at

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before ``at``."""
        return self._down(value, at) - self.first[value]

    def value_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value at ``at`` and how often it occurs before."""
        value = np.zeros(len(at), np.int64)
        for shift, zeros, ones in self.levels:
            up = ones[at]
            bit = ones[at + 1] - up
            value |= bit << shift
            at = np.where(bit, zeros + up, at - up)
        return value, at - self.first[value]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order; it ends with 0, and each 0 differs from all others.

    Doubles the length by which suffixes are ordered until all differ, which is
    once it exceeds the longest stretch without 0.
    """
    zeros = text == 0
    rank = np.where(zeros, np.cumsum(zeros) - 1, text + zeros.sum())
    length = 1
    while True:
        follow = np.zeros_like(rank)
        follow[:-length] = rank[length:]
        key = rank * (rank.max() + 1) + follow
        order = np.argsort(key)
        changes = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty_like(rank)
        rank[order] = changes
        if changes[-1] == len(text) - 1 or 2 * length >= len(text):
            return order
        length *= 2


class FmIndex:
    """Search in a sequence of numbers below ``limit`` in which 0 is a break and the last is 0."""

    def __init__(self, text: np.ndarray, limit: int):
        order = suffix_order(text)
        self.n = len(text)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=limit))))
        self.wavelet = WaveletMatrix(text[order - 1], limit)
        # Suffixes after a break are kept too, so that no walk crosses one.
        kept = (order % SAMPLE == 0) | (text[order - 1] == 0)
        self.kept, self.places = np.concatenate(([0], np.cumsum(kept))), order[kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; phrases are rows, last word first."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for i in range(phrases.shape[1]):
            live = np.flatnonzero((lengths > i) & (low < high))
            word = phrases[live, i]
            low[live] = self.before[word] + self.wavelet.rank(word, low[live])
            high[live] = self.before[word] + self.wavelet.rank(word, high[live])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where the given suffixes start: steps back to one whose position is kept."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        while len(walking := np.flatnonzero(self.kept[at + 1] == self.kept[at])):
            value, rank = self.wavelet.value_and_rank(at[walking])
            at[walking] = self.before[value] + rank
            steps[walking] += 1
        return self.places[self.kept[at]] + steps


class Phrases:
    """The distinct phrases of some items, as numbers."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        owners: dict[tuple[int, ...], set[int]] = defaultdict(set)
        self.numbers: dict[bytes, int] = {}
        names: dict[str, int] = {}
        for name, words in items:
            item = names.setdefault(name, len(names))
            numbers = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            for i in range(max(1, len(numbers) - window + 1)):
                owners[tuple(numbers[i : i + window])].add(item)
        owners.pop((), None)
        self.names = np.array(list(names), object)
        self.lengths = np.array([len(phrase) for phrase in owners], np.int64)
        self.words = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.words, owners):
            row[: len(phrase)] = phrase[::-1]
        self.owners = np.array([item for items in owners.values() for item in sorted(items)], np.int64)
        self.owner_ends = np.cumsum([0] + [len(items) for items in owners.values()])

    def find(self, texts: list[str | None]) -> pa.Array:
        """``HITS`` of each text."""
        number, parts, sizes = self.numbers.get, [], []
        for text in texts:
            words = words_of(text)
            sizes.append(len(words))
            parts += [np.fromiter(map(number, words, repeat(0)), np.int64, len(words)), np.zeros(1, np.int64)]
        shard = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        starts = np.cumsum([0] + [n + 1 for n in sizes])[:-1]
        place, phrase = self._occurrences(shard)
        doc = np.searchsorted(starts, place, "right") - 1
        # Overlapping places merge: a word is hit where more spans have begun than ended.
        change = np.bincount(place, minlength=len(shard) + 1) - np.bincount(place + self.lengths[phrase], minlength=len(shard) + 1)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(change) > 0))))
        begin, end = edges[::2], edges[1::2]
        span_doc = np.searchsorted(starts, begin, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(begin - starts[span_doc]), pa.array(end - starts[span_doc])], ["begin", "end"])
        owner, at = self._expand(self.owner_ends[phrase], self.owner_ends[phrase + 1])
        pairs = np.unique(doc[at] * len(self.names) + self.owners[owner])
        item_doc, item = np.divmod(pairs, max(1, len(self.names)))
        lists = [
            pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32()), values)
            for of, values in ((span_doc, spans), (item_doc, pa.array(self.names[item], pa.string())))
        ]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n_words", "spans", "items"])

    @staticmethod
    def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All numbers of the ranges, and the range that each is from."""
        sizes = high - low
        at = np.repeat(np.arange(len(low)), sizes)
        return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[at], at

    def _occurrences(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases begin in the shard, and which."""
        breaks = np.flatnonzero(shard == 0)
        run = np.diff(np.concatenate(([-1], breaks)))  # a stretch with the break that ends it
        kept = np.flatnonzero(np.repeat(run > self.lengths.min(initial=WINDOW), run))
        if not len(kept) or not len(self.lengths):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        index = FmIndex(shard[kept], len(self.numbers) + 1)
        suffixes, phrase = self._expand(*index.search(self.words, self.lengths))
        return kept[index.locate(suffixes)], phrase


def phrase_files(items: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW) -> list[str]:
    """Files in shared storage with the ``Phrases`` of all items, from about ``ITEM_WORDS`` words each.

    Long items are cut into pieces that overlap, so that no phrase is lost.
    Rows with the same key are one item, a NULL key is the item ``null``, and
    items without words have no phrases.
    """
    spark, step = items.sparkSession, PIECE_WORDS

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            words = words_of(value)
            starts = range(0, max(1, len(words) - window + 1), step)
            out.append([b" ".join(words[i : i + step + window - 1]).decode() for i in starts])
        return pa.array(out, pa.list_(pa.string()))

    pieces = items.select(F.coalesce(F.col(key).cast("string"), F.lit("null")).alias("item"), F.explode(cut(F.col(text))).alias("piece"))
    pieces = written(spark, pieces.where("piece != ''").distinct(), "benchmark_pieces")
    n_words = pieces.agg(F.sum(F.size(F.split("piece", " ")))).first()[0] or 0
    block = F.pmod(F.xxhash64("item", "piece"), F.lit(max(1, -(-n_words // ITEM_WORDS))))
    folder = new_run_folder(spark, "benchmark_phrases")

    def store(group: pa.Table) -> pa.Table:
        found = Phrases(zip(group["item"].to_pylist(), map(words_of, group["piece"].to_pylist())), window)
        uri, files, path = new_file(folder, ".phrases")
        with files.open_output_stream(path) as out:
            pickle.dump(found, out, pickle.HIGHEST_PROTOCOL)
        return pa.table({"uri": [uri]})

    stored = pieces.withColumn("block", block).groupBy("block").applyInArrow(store, "uri string")
    return [row.uri for row in stored.collect()]


def without_words(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans``, which are sorted, and what stands between them."""
    data = text.encode()
    word = np.frombuffer(data.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], word, [False]))))
    starts, ends = edges[::2], edges[1::2]
    upto, left = 0, []
    for begin, end in spans:
        left.append(data[upto : max(upto, starts[begin])])
        upto = max(upto, ends[end - 1])
    return b"".join([*left, data[upto:]]).decode()


def hits_of(text: Column, phrases: list[str], cut: bool = False) -> Column:
    """``found``, an array with the ``HITS`` of ``text`` for each file of phrases, and with ``cut`` the text that is ``left`` without them.

    Both come from one Python step.  Tasks hold one file of phrases at a time, and keep a single one.
    """

    @F.arrow_udf(f"found array<{HITS}>, left string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held: dict[str, Phrases] = {}

        def load(uri: str) -> Phrases:
            if uri not in held:
                held.clear()
                files, path = open_filesystem(uri)
                with files.open_input_stream(path) as data:
                    held[uri] = pickle.loads(data.read())
            return held[uri]

        def search(block: Phrases, texts: pa.Array) -> pa.Array:
            starts = range(0, max(1, len(texts)), SHARD_TEXTS)
            return pa.concat_arrays([block.find(texts.slice(i, SHARD_TEXTS).to_pylist()) for i in starts])

        def remaining(texts: pa.Array, found: list[pa.Array]) -> pa.Array:
            spans = [hits.field("spans") for hits in found]
            hit = np.flatnonzero(np.any([pa.compute.list_value_length(s).to_numpy(False) > 0 for s in spans], axis=0))
            left = texts.to_pylist() if len(hit) else []
            for i in hit.tolist():
                left[i] = without_words(left[i], sorted((s["begin"], s["end"]) for of in spans for s in of[i].as_py()))
            return pa.array(left, pa.string()) if len(hit) else texts.cast(pa.string())

        for texts in batches:
            found = [search(load(uri), texts) for uri in phrases] or [search(Phrases([], WINDOW), texts)]
            by_text = np.arange(len(found) * len(texts)).reshape(len(found), -1).T.ravel()
            ends = np.arange(len(texts) + 1) * len(found)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(found).take(pa.array(by_text)))
            left = remaining(texts, found) if cut else pa.nulls(len(texts), pa.string())
            yield pa.StructArray.from_arrays([lists, left], ["found", "left"])

    return find.asNondeterministic()(text)


def with_hits(docs: DataFrame, items: DataFrame, text: str = "text", into: str = "hits", left: str | None = None) -> DataFrame:
    """``docs`` with a struct column ``into`` (``HITS``), replacing one of that name.

    ``spans`` are the words of ``text`` inside phrases, as word numbers from
    ``begin`` up to ``end``; ``items`` are those whose phrases occur.  NULL
    texts have no words, and without items nothing is hit.  If ``left`` is
    given, that column holds the text without the phrases.
    """
    found = F.col("__hits_of.found")
    merged = F.struct(
        found[0]["n_words"].alias("n_words"),
        F.array_sort(F.flatten(found["spans"])).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(found["items"]))).alias("items"),
    )
    searched = docs.withColumn("__hits_of", hits_of(F.col(text), phrase_files(items), cut=left is not None))
    return searched.withColumns({into: merged} | ({left: F.col("__hits_of.left")} if left else {})).drop("__hits_of")


def n_hit(spans: Column) -> Column:
    """How many words sorted spans cover."""
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, span: Column) -> Column:
        more = F.greatest(F.lit(0), span["end"] - F.greatest(seen["upto"], span["begin"]))
        return F.struct(F.greatest(seen["upto"], span["end"]).alias("upto"), (seen["n"] + more).alias("n"))

    return F.aggregate(spans, start, add, lambda seen: seen["n"])


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words are in passages of benchmark items, and of which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    hits = F.col("hits")
    return with_hits(docs, read_table(spark, root, "benchmark")).select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        n_hit(hits["spans"]).alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", hits["items"]), 256).alias("items_sha256"),
        (F.size(hits["spans"]) > 0).alias("contaminated"),
    )
