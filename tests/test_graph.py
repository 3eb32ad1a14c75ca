"""Graph iterations against direct computations on small graphs."""

from __future__ import annotations

import numpy as np

from tessera.operators.graph import connected_components, weighted_pagerank


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = np.random.default_rng(3)
    nodes = list(range(1, 80))
    edges = [(int(a), int(b)) for a, b in rng.integers(1, 80, size=(60, 2))]
    edges += [(i, i + 1) for i in range(100, 140)]  # a long path
    nodes += list(range(100, 141))
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id long"), spark.createDataFrame(edges, "u long, v long")
    )
    assert {r.id: r.component for r in got.collect()} == _union_find(nodes, edges)


def test_pagerank_matches_linear_solve(spark):
    rng = np.random.default_rng(5)
    n = 12
    edges = [(int(a), int(b), float(w)) for a, b, w in zip(rng.integers(0, n, 40), rng.integers(0, n, 40), rng.integers(1, 5, 40))]
    edges = [e for e in edges if e[0] != 3]  # node 3 is dangling
    got = weighted_pagerank(
        spark.createDataFrame([(i,) for i in range(n)], "id long"), spark.createDataFrame(edges, "src long, dst long, w double")
    )
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[a, b] += x
    m = np.zeros((n, n))
    for a in range(n):
        m[:, a] = w[a] / w[a].sum() if w[a].sum() > 0 else 1.0 / n
    expected = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    scores = {r.id: r.score for r in got.collect()}
    assert max(abs(scores[i] - expected[i]) / expected[i] for i in range(n)) < 1e-6
