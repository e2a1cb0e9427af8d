"""Sets of items that many baskets hold, counted exactly.

Which baskets hold an item is kept as bits, in blocks of baskets.  The baskets
that hold a set are then the common bits of its items, so counting a set costs
a few bytes per item and block, however much the baskets differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.sources.sinks import written

# Bytes of common bits that are held at a time while sets are counted.
COUNTING_BYTES = 8_000_000


def _as_bits(names: list[str]):
    """A function that turns baskets into blocks: for each of ``names`` one bit per basket."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(names, pa.string())
        for batch in batches:
            items = batch.column("items")
            code = pc.index_in(pc.list_flatten(items), known)
            basket = pc.list_parent_indices(items).filter(code.is_valid())
            held = np.zeros((len(names), len(items)), bool)
            held[code.drop_null().to_numpy(), basket.to_numpy()] = True
            yield pa.RecordBatch.from_pydict({"bits": pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())})

    return pack


def _counting(sets: np.ndarray, n_names: int):
    """A function that counts, over its blocks, the baskets that hold each of ``sets``, given as rows of item numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_held = np.zeros(len(sets), np.int64)
        for batch in batches:
            for block in batch.column("bits"):
                bits = np.frombuffer(block.as_buffer(), np.uint8).reshape(n_names, -1)
                step = max(1, COUNTING_BYTES // max(1, bits.shape[1]))
                for start in range(0, len(sets), step):
                    some = sets[start : start + step]
                    common = bits[some[:, 0]]
                    for place in range(1, some.shape[1]):
                        common &= bits[some[:, place]]
                    n_held[start : start + step] += np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"set": np.arange(len(sets)), "n": n_held})

    return count


def _one_larger(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets with one more item of which every part with one item less is among ``sets``."""
    known, endings = set(sets), {}
    for items in sorted(sets):
        endings.setdefault(items[:-1], []).append(items[-1])
    larger = (start + pair for start, last in endings.items() for pair in combinations(last, 2))
    return [items for items in larger if all(part in known for part in combinations(items, len(items) - 1))]


def frequent_itemsets(spark: SparkSession, baskets: DataFrame, least: int) -> DataFrame:
    """``items, freq``: every set of items that at least ``least`` baskets hold, and how many do.

    ``baskets`` has an array of distinct texts, ``items``.  Sets are counted
    by size; a set is counted only if all its parts are frequent.  The driver
    holds the frequent sets, whose number does not grow with the baskets at a given share.
    """
    least = max(1, least)
    single = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    single = sorted(tuple(row) for row in single.where((F.col("n") >= least) & F.col("item").isNotNull()).collect())
    names = [name for name, _ in single]
    found = [([name], n) for name, n in single]
    sets = _one_larger([(code,) for code in range(len(names))])
    if sets:
        blocks = written(spark, baskets.select("items").mapInArrow(_as_bits(names), "bits binary"), "basket_bits")
    while sets:
        counts = blocks.mapInArrow(_counting(np.array(sets), len(names)), "set long, n long").groupBy("set").agg(F.sum("n").alias("n"))
        frequent = [(sets[row.set], row.n) for row in counts.where(F.col("n") >= least).collect()]
        found += [([names[code] for code in items], n) for items, n in frequent]
        sets = _one_larger([items for items, _ in frequent])
    return spark.createDataFrame(found, "items array<string>, freq long")
