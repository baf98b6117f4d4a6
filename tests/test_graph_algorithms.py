"""PageRank and connected components: against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rally.operators.components import connected_components


def brute_pagerank(vertices, edges, reset=0.15, tol=0.001):
    """The delta recurrence, written plainly over Python dicts."""
    out = {}
    for s, d in edges:
        out.setdefault(s, []).append(d)
    rank = {v: reset for v in vertices}
    delta = dict(rank)
    while any(x > tol for x in delta.values()):
        msgs = {}
        for v, x in delta.items():
            if x > tol:
                for d in out.get(v, []):
                    msgs[d] = msgs.get(d, 0.0) + x / len(out[v])
        delta = {v: (1 - reset) * m for v, m in msgs.items()}
        for v, x in delta.items():
            rank[v] += x
    total = sum(rank.values())
    return {v: r * len(rank) / total for v, r in rank.items()}


def brute_components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    roots = {v: find(v) for v in vertices}
    smallest = {}
    for v, r in roots.items():
        smallest[r] = min(smallest.get(r, v), v)
    return {v: smallest[roots[v]] for v in vertices}


def random_graph(seed, n=40, m=80, strings=False):
    rng = random.Random(seed)
    ids = [f"p{rng.randrange(10**6):06d}" if strings else rng.randrange(10**6) for _ in range(n)]
    ids = sorted(set(ids))
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(m)]
    edges += edges[:5]  # parallel edges
    edges.append((ids[0], ids[0]))  # a self-loop
    return ids, edges


@pytest.mark.parametrize("strings", [False, True])
def test_keyed_components_match_union_find(spark, strings):
    rows_v, rows_e, want = [], [], {}
    for g in range(3):
        ids, edges = random_graph(10 + g, n=60, m=40, strings=strings)
        rows_v += [(g, i) for i in ids]
        rows_e += [(g, s, d) for s, d in edges]
        want.update({(g, k): c for k, c in brute_components(ids, edges).items()})
    t = "string" if strings else "bigint"
    v = spark.createDataFrame(rows_v, f"g int, id {t}")
    e = spark.createDataFrame(rows_e, f"g int, src {t}, dst {t}")
    got = {(r.g, r.id): r.component for r in connected_components(v, e, keys=["g"]).collect()}
    assert got == want


def test_components_long_chain_and_dangling(spark):
    n = 300
    v = spark.range(0, n).select("id")
    chain = spark.createDataFrame([(i, i + 1) for i in range(n - 2)] + [(5, 10**9)], "src bigint, dst bigint")
    got = {r.id: r.component for r in connected_components(v, chain).collect()}
    assert {c for i, c in got.items() if i < n - 1} == {0}
    assert got[n - 1] == n - 1
