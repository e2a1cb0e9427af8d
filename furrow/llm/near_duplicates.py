"""Groups of near-duplicate documents by MinHash, banding and exact verification.

A document's set is its distinct shingles.  Sets are sketched with fast
similarity sketching (Dahlgaard, Knudsen and Thorup, 2017), banded, and
documents that share a band are compared in full.  Documents are linked when
their sets' similarity reaches the threshold; groups are what links connect.

No step lists the pairs of a group.  Equal sets are one document to the
search.  Those that share a band are tied to one of them, which gives clusters
of candidates.  A cluster is dealt into blocks of bounded size that all hold its
first document, and each block returns only which of its documents are
connected.  Only documents not yet connected with the first one are then
compared with the other blocks, so a large group of copies costs what its rows do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.graph import connected_components
from furrow.sources.sinks import written
from furrow.sources.tables import read_table

WORDS = 4  # per shingle
SIMILARITY = 80  # percent of the union
BANDS, ROWS = 32, 5  # two sets of similarity 0.8 share no band with a chance of 3 in a million
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 500_000
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them (the finish of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text, with A-Z in lower case.

    Words are runs without ASCII white space.  A text of fewer than ``words``
    words is one shingle; a text without words has none.
    """
    found = text.translate(LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    out = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix(out * STEP + h[i : i + len(out)])
    return np.unique(out)


def sketch(members: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """``size`` coordinates of a set, each equal for two sets with the chance of their similarity.

    In each round every member falls into a random bin with a random value,
    and values of later rounds are larger.  After ``size`` rounds the bins
    still empty get all members in turn, so every coordinate is filled; most
    sets are done after two or three rounds.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    bins = np.full(size, empty)
    for turn in range(2 * size):
        h = mix(members + np.uint64(int(STEP) * (turn + 1) % 2**64))
        value = (h >> np.uint64(32)) | np.uint64(turn << 32)
        if turn < size:
            np.minimum.at(bins, ((h & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32), value)
        else:
            bins[turn - size] = min(bins[turn - size], value.min())
        if bins.max() != empty:
            break
    return bins


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ``ROWS`` coordinates; equal keys of different bands do not meet."""
    rows = coordinates.reshape(-1, ROWS)
    keys = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys * STEP + rows[:, i])
    return keys.view(np.int64)


def sketches(text: Column, words: int = WORDS) -> Column:
    """``n_shingles``, a 128-bit ``digest`` of the set and its ``bands``; both are NULL for an empty set."""

    @F.arrow_udf("n_shingles long, digest binary, bands array<long>")
    def run(texts: pa.Array) -> pa.Array:
        sizes, digests, bands = [], [], []
        for t in texts:  # one set at a time, because those of a whole batch take more memory than its texts
            found = shingles(t.as_py() or b"", words)
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            bands.append(band_keys(sketch(found)) if len(found) else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["n_shingles", "digest", "bands"],
        )

    return run.asNondeterministic()(text.cast("binary"))


def connected(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """For each set the smallest index that links lead to, from exact similarities of all of them.

    Shingles that two sets share become columns of a matrix, some at a time;
    its product with itself counts what each two sets have in common.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    rows, columns = np.repeat(np.arange(n), sizes)[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((n, n), np.float32)  # counts below 2**24 are exact
    width = max(64, 4_000_000 // n)
    for low in range(0, int((times > 1).sum()), width):
        a, b = np.searchsorted(columns, [low, low + width])
        part = np.zeros((n, min(width, int(columns[b - 1]) + 1 - low)), np.float32)
        part[rows[a:b], columns[a:b] - low] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    near = 100 * common >= similarity * (sizes[:, None] + sizes - common)
    np.fill_diagonal(near, True)
    label = np.arange(n)
    while True:
        lower = np.where(near, label, n).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def links_within(members: DataFrame, texts: DataFrame, similarity: int, words: int = WORDS) -> DataFrame:
    """``doc, first``: each document linked, directly or through others, with an earlier one in the same place.

    ``places`` of ``members`` lists where in its cluster a document is compared.
    """

    def link(group: pa.Table) -> pa.Table:
        ids = group["doc"].to_numpy()
        order = np.argsort(ids)
        texts = group["text"]
        label = connected([shingles(texts[int(i)].as_py(), words) for i in order], similarity)
        linked = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"doc": ids[order[linked]], "first": ids[order[label[linked]]]})

    placed = members.select("doc", "cluster", "places").join(texts, "doc").select("cluster", "doc", F.col("text").cast("binary").alias("text"), F.inline("places"))
    return placed.groupBy("cluster", "side", "low", "high").applyInArrow(link, "doc long, first long")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY, words: int = WORDS
) -> DataFrame:
    """``key, n_shingles, component_id`` for every document; ``component_id`` is the smallest key of its group.

    Shingles have ``words`` words; the more they have, the fewer texts are similar.
    Empty and NULL texts have no shingles and are alone in their groups.
    ``key`` must be an integer and not NULL; rows that repeat a key are
    returned as often.  Other columns of ``docs`` are not looked at.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    sketched = written(spark, docs.select("doc", sketches(F.col("text"), words).alias("s")).select("doc", "s.*"), "sketches")
    # One document stands for all with the same set.
    firsts = sketched.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc").alias("doc"), F.any_value("bands").alias("bands"), F.max("n_shingles").alias("size"), F.count("*").alias("copies")
    )
    firsts = written(spark, firsts, "distinct_sets")
    # All that share a band are tied to the first of them.
    banded = firsts.select("doc", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    ties = banded.join(written(spark, hubs, "bands"), "band").where("doc != hub").select("doc", "hub").distinct()
    clusters = connected_components(ties, "doc", "hub").select(F.col("vertex").alias("doc"), F.col("component").alias("cluster"))
    clusters = written(spark, clusters.join(firsts.select("doc", "size"), "doc"), "clusters")

    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    sizes = written(spark, clusters.groupBy("cluster").agg(blocks.alias("blocks")), "cluster_blocks")
    # Few texts are compared; stored apart, so that all others are passed over once.
    texts = written(spark, docs.join(clusters.select("doc"), "doc"), "compared_texts")
    members = clusters.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
    # A cluster is named after its first document, which is put into every block and so ties them together.
    places = F.when(F.col("doc") == F.col("cluster"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    places = F.transform(places, lambda block: F.struct(F.lit(0).alias("side"), block.alias("low"), block.alias("high")))
    links = written(spark, links_within(members.withColumn("places", places), texts, similarity, words), "links")

    # What is now connected with a cluster's first document needs no comparison among itself, only with the others.
    tied = links.select("doc", F.col("first").alias("cluster"), F.lit(True).alias("tied")).distinct()
    split = members.where("blocks > 1").join(tied, ["doc", "cluster"], "left")
    split = written(spark, split.withColumn("tied", F.coalesce("tied", F.col("doc") == F.col("cluster"))), "split_clusters")
    others = written(spark, split.where("NOT tied").groupBy("cluster").agg(blocks.alias("rest")), "other_blocks")
    if not others.isEmpty():
        own = F.pmod(F.xxhash64("doc"), F.col("rest")).cast("int")
        rest, tied_blocks = F.sequence(F.lit(0), F.col("rest") - 1), F.sequence(F.lit(0), F.col("blocks") - 1)
        place = lambda side, low, high: F.struct(F.lit(side).alias("side"), low.alias("low"), high.alias("high"))
        places = F.when(F.col("tied"), F.transform(rest, lambda block: place(1, F.col("own"), block))).otherwise(
            F.concat(
                F.transform(tied_blocks, lambda block: place(1, block, own)),
                F.transform(rest, lambda block: place(2, F.least(own, block), F.greatest(own, block))),
            )
        )
        links = links.union(links_within(split.join(others, "cluster").withColumn("places", places), texts, similarity, words))
    groups = connected_components(links, "doc", "first").withColumnRenamed("vertex", "doc")
    # Stored, so that Spark can split a set that a large share of the documents have.
    found = firsts.join(groups, "doc", "left").where("copies > 1 OR component IS NOT NULL")
    found = written(spark, found.select("digest", F.coalesce("component", "doc").alias("component")), "duplicate_sets")
    return sketched.join(found, "digest", "left").select(
        F.col("doc").alias(key), "n_shingles", F.coalesce("component", "doc").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, of which the first is kept."""
    groups = near_duplicates(spark, read_table(spark, root, "documents"), words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
