"""Connected components of an edge list, as DataFrame iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges`` (self-loops aside);
    the component is its smallest vertex.

    Alternates the large-star and small-star steps (Kiveris et al., SoCC 2014),
    which need O(log^2 n) rounds even on long paths:

    * large-star: every vertex links each larger neighbour to the smallest
      vertex of its neighbourhood;
    * small-star: every vertex links itself and each smaller neighbour to the
      smallest of them.

    Each step is an aggregate (a neighbourhood minimum) and a join back to the
    edges, so no vertex's neighbours are ever gathered in one place.  The minima
    are stored before the join, because Spark splits a vertex with very many
    neighbours only where a join's inputs are not aggregated on its key.  Each
    step's edges are checkpointed to the session's checkpoint folder, which
    keeps plans short and lets a lost executor resume from the last step.
    The loop stops when a round leaves the edges unchanged; every component
    is then a star around its smallest vertex.
    """
    current = _undirected(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))).checkpoint()
    while True:
        low = current.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")).checkpoint()
        large = current.join(low, "a").where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.col("m").alias("b")
        )
        large = _undirected(large).checkpoint()
        smaller = large.where(F.col("b") < F.col("a"))
        low_small = smaller.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
        small = smaller.join(low_small, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            low_small.select("a", F.col("m").alias("b"))
        )
        small = _undirected(small).checkpoint()
        unchanged = small.exceptAll(current).isEmpty() and current.exceptAll(small).isEmpty()
        current = small
        if unchanged:
            break
    return current.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")).withColumnRenamed(
        "a", "vertex"
    )
