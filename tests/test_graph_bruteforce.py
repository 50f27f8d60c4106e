"""Graph algorithms against plain-Python models on a random multigraph.

The graph has parallel edges, reversed copies, self-loops and isolated vertices.
"""

import random
from collections import Counter, deque
from itertools import combinations

import pytest

from scholarweave.operators.centrality import degrees
from scholarweave.operators.graph import Graph
from scholarweave.operators.triangles import clustering_table

from graph_fixtures import graph

N = 24


def random_edges(seed):
    rng = random.Random(seed)
    edges = []
    for _ in range(70):
        a = rng.randrange(N - 3)  # the last three vertices stay isolated
        b = (a + rng.randint(1, 4)) % (N - 3) if rng.random() < 0.8 else rng.randrange(N - 3)
        edges.append((a, b, 1.0))
    edges += edges[:5]  # parallel copies
    edges += [(b, a, w) for a, b, w in edges[5:9]]  # reversed copies
    return edges


def neighbours(edges):
    nb = {v: set() for v in range(N)}
    for a, b, _ in edges:
        if a != b:
            nb[a].add(b)
            nb[b].add(a)
    return nb


def brandes(nb, k=None):
    score = {v: 0.0 for v in nb}
    for s in nb:
        dist, sigma, order, preds = {s: 0}, Counter({s: 1}), [], {v: [] for v in nb}
        q = deque([s])
        while q:
            v = q.popleft()
            order.append(v)
            if k is not None and dist[v] >= k:
                continue
            for w in nb[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = Counter()
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                score[w] += delta[w]
    return score


@pytest.fixture(scope="module", params=[11, 29])
def case(request, spark):
    edges = random_edges(request.param)
    return graph(spark, list(range(N)), edges), edges


def test_degrees_and_clustering(case):
    g, edges = case
    nb = neighbours(edges)
    deg = Counter()
    for a, b, _ in edges:
        deg[a] += 1
        deg[b] += 1
    got = {r.id: r.degree for r in degrees(g).collect()}
    assert got == {v: deg[v] for v in range(N)}
    stored = {(a, b) for a, b, _ in edges if a != b}
    rows = {r.id: r for r in clustering_table(g).collect()}
    for v in range(N):
        k = len(nb[v])
        tri = sum(1 for x, y in combinations(nb[v], 2) if y in nb[x])
        e = sum(1 for x in nb[v] for y in nb[v] if x != y and (x, y) in stored)
        assert rows[v].triangles == tri
        assert rows[v].undirected == pytest.approx(0.0 if k < 2 else 2 * tri / (k * (k - 1)))
        assert rows[v].as_stored == pytest.approx(0.0 if k < 2 else e / (k * (k - 1)))
