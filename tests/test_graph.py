"""Connected components on graphs built here, against union-find."""

from __future__ import annotations

import random


from furrow.operators.graph import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_long_shuffled_path_and_small_parts(spark):
    rng = random.Random(5)
    names = [f"v{i:05d}" for i in range(600)]
    rng.shuffle(names)  # the smallest name sits somewhere inside the path
    path = list(zip(names, names[1:]))
    extra = [("a", "b"), ("b", "c"), ("x", "x"), ("p", "q")]
    edges = path + extra
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    want = union_find([(a, b) for a, b in edges if a != b])
    assert got == want


def test_chain_against_its_order_converges(spark):
    names = [f"n{i:03d}" for i in range(64)][::-1]
    df = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    found = connected_components(df).collect()
    assert len(found) == 64 and {r.component for r in found} == {"n000"}
