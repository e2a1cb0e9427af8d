"""The most similar items by cosine, found in small groups that random projections make.

Each of several trees halves the items again and again at the median of a random
projection, until a group is small.  Similar items mostly fall on the same side,
so they meet in some tree.  Groups stay small however the items clump, and the
number of comparisons grows with the items, not with their pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.ranking import top_k_per_group
from furrow.sources.sinks import written

TREES = 16
GROUP_SIZE = 128


def unit_vectors(rows: DataFrame, item: list[str], name: str, weight: str) -> DataFrame:
    """``*item, names, weights``: each item's weights by name, in the order of the names, scaled to length 1.  Names occur once per item."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col(name).alias("name"), F.col(weight).cast("double").alias("weight"))))
    listed = rows.where(F.col(weight) != 0).groupBy(*item).agg(pairs.alias("pairs"))
    length = F.sqrt(F.aggregate("pairs.weight", F.lit(0.0), lambda total, w: total + w * w))
    return listed.withColumn("length", length).select(
        *item, F.col("pairs.name").alias("names"), F.transform("pairs.weight", lambda w: w / F.col("length")).alias("weights")
    )


def projection_groups(spark: SparkSession, vectors: DataFrame, trees: int, group_size: int) -> DataFrame:
    """``vectors`` once per tree, with the ``tree`` and the ``group`` they fall into."""
    levels = max(0, math.ceil(math.log2(max(1, vectors.count()) / group_size)))
    if levels == 0:  # a single group holds everything
        return vectors.withColumns({"tree": F.lit(0), "group": F.lit(0)})

    def along(level: int):
        sign = lambda name: F.when(F.xxhash64(name, F.col("tree"), F.lit(level)) % 2 == 0, 1.0).otherwise(-1.0)
        return F.aggregate(F.zip_with("names", "weights", lambda name, w: sign(name) * w), F.lit(0.0), lambda total, w: total + w)

    # The vectors stay where they are while the groups are halved; only their projections move.
    placed = vectors.withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(trees))))
    placed = placed.select("id", "tree", F.lit(0).cast("long").alias("group"), F.array(*[along(level) for level in range(levels)]).alias("along"))
    placed = written(spark, placed, "projected_items")
    for level in range(levels):
        middles = placed.groupBy("tree", "group").agg(F.percentile_approx(F.col("along")[level], 0.5).alias("middle"))
        side = (F.col("along")[level] > F.col("middle")).cast("long")
        halves = placed.join(middles, ["tree", "group"]).select("id", "tree", (F.col("group") * 2 + side).alias("group"), "along")
        placed = written(spark, halves, "projected_items")
    return placed.drop("along").join(vectors, "id")


def nearest_in_group(k: int):
    """A function that compares one group's vectors and gives each one's ``k`` most similar others."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        codes, names = pd.factorize(np.concatenate(group["names"].to_list()))
        dense = np.zeros((len(ids), len(names)))
        dense[np.repeat(np.arange(len(ids)), group["names"].map(len)), codes] = np.concatenate(group["weights"].to_list())
        similarity = dense @ dense.T
        np.fill_diagonal(similarity, 0.0)
        best = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame({"id": np.repeat(ids, best.shape[1]), "near": ids[best.ravel()], "similarity": np.take_along_axis(similarity, best, 1).ravel()})
        return found[found["similarity"] > 0]

    return compare


def nearest_items(
    spark: SparkSession, vectors: DataFrame, item: list[str], k: int = 5, trees: int = TREES, group_size: int = GROUP_SIZE
) -> DataFrame:
    """``item, near, rank, similarity``: up to ``k`` other items that share a name with each, most similar first.

    ``vectors`` comes from :func:`unit_vectors`; ``item`` and ``near`` are structs of its
    item columns.  Similarities are exact; a few near items can be missed.
    Items with equal vectors are compared as one, of which ``k + 1`` stand in for all:
    no item needs more of them, so a crowd of equals never lands in one group.
    """
    key = F.sha2(F.to_json(F.struct("names", "weights")), 256).alias("id")
    items = written(spark, vectors.select(key, F.struct(*item).alias("item"), "names", "weights"), "vector_items")
    distinct = written(spark, items.groupBy("id").agg(F.first("names").alias("names"), F.first("weights").alias("weights")), "distinct_vectors")
    groups = projection_groups(spark, distinct, trees, group_size)
    met = groups.groupBy("tree", "group").applyInPandas(nearest_in_group(k), "id string, near string, similarity double")
    found = top_k_per_group(met.distinct().groupBy("id", "near").agg(F.max("similarity").alias("similarity")), ["id"], [F.col("similarity").desc(), F.col("near")], k, "place")
    equals = distinct.select("id", F.col("id").alias("near"), F.lit(1.0).alias("similarity"))
    shown = top_k_per_group(items.select(F.col("id").alias("near"), F.col("item").alias("near_item")), ["near"], [F.col("near_item")], k + 1, "place")
    shown = shown.groupBy("near").agg(F.collect_list("near_item").alias("near_items"))
    lists = found.select("id", "near", "similarity").union(equals).join(shown, "near")
    offers = lists.groupBy("id").agg(F.collect_list(F.struct("similarity", "near_items")).alias("offers"))
    offered = items.select("id", "item").join(offers, "id").select("item", F.inline("offers")).select("item", "similarity", F.explode("near_items").alias("near"))
    ranked = top_k_per_group(offered.where(F.col("item") != F.col("near")), ["item"], [F.col("similarity").desc(), F.col("near")], k, "rank")
    return ranked.select("item", "near", F.col("rank").cast("int").alias("rank"), F.least("similarity", F.lit(1.0)).alias("similarity"))
