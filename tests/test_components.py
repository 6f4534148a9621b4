"""Connected components against a union-find, on chains, stars and odd rows."""

from __future__ import annotations

import random

from tavola.operators.components import connected_components


def _by_union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def _labels(spark, edges):
    df = spark.createDataFrame(edges, "src int, dst int")
    return {r["node"]: r["component"] for r in connected_components(df).collect()}


def test_long_chain_ordered_against_the_labels(spark):
    order = [1, *range(1000, 1, -1)]
    edges = list(zip(order, order[1:]))
    assert _labels(spark, edges) == {n: 1 for n in order}


def test_random_graph_with_stars_loops_and_nulls(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    edges += [(400, n) for n in range(401, 450)] + edges[:20]
    usable = [(a, b) for a, b in edges if a != b]
    got = _labels(spark, edges + [(7, 7), (None, 3), (3, None)])
    assert got == _by_union_find(usable)


def test_no_edges(spark):
    assert _labels(spark, []) == {}
