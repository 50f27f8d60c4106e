"""Graph algorithms on the eight-vertex toy graph: two triangles, a bridge, a leaf, an isolate."""

import pytest
from pyspark.sql import functions as F

from scholarweave.operators.centrality import degrees, pagerank
from scholarweave.operators.graph import symmetrize
from scholarweave.operators.triangles import clustering_table

from graph_fixtures import graph, toy


def by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def test_degree(spark):
    d = by_id(degrees(toy(spark)), "degree")
    assert [d[i] for i in range(8)] == [2, 2, 3, 3, 2, 3, 1, 0]


def test_pagerank_as_stored_and_undirected(spark):
    g = toy(spark)
    stored = by_id(pagerank(g, tol=1e-6), "rank")
    want = [0.3843, 0.5477, 1.0132, 1.2455, 0.9137, 1.6903, 1.8211, 0.3843]
    for i, w in enumerate(want):
        assert stored[i] == pytest.approx(w, rel=1e-3)
    und = by_id(pagerank(symmetrize(g), tol=1e-6), "rank")
    want = [0.9821, 0.9821, 1.4008, 1.4052, 0.9870, 1.4860, 0.5889, 0.1678]
    for i, w in enumerate(want):
        assert und[i] == pytest.approx(w, rel=1e-3)
    assert sum(und.values()) == pytest.approx(8.0)


def test_triangles_and_clustering(spark):
    t = clustering_table(toy(spark)).collect()
    rows = {r["id"]: r for r in t}
    assert [rows[i]["triangles"] for i in range(8)] == [1, 1, 1, 1, 1, 1, 0, 0]
    want_stored = [1 / 2, 1 / 2, 1 / 6, 1 / 6, 1 / 2, 1 / 6, 0, 0]
    want_und = [1, 1, 1 / 3, 1 / 3, 1, 1 / 3, 0, 0]
    for i in range(8):
        assert rows[i]["as_stored"] == pytest.approx(want_stored[i])
        assert rows[i]["undirected"] == pytest.approx(want_und[i])
    avg = clustering_table(toy(spark)).agg(F.avg("as_stored"), F.avg("undirected")).first()
    assert avg[0] == pytest.approx(0.25) and avg[1] == pytest.approx(0.5)


def test_clustering_ignores_copies_and_counts_reverse_direction(spark):
    g = graph(spark, [0, 1, 2], [(0, 1, 1.0), (1, 0, 1.0), (0, 2, 1.0), (2, 1, 1.0),
                                 (0, 1, 1.0), (2, 2, 1.0)])
    rows = {r["id"]: r for r in clustering_table(g).collect()}
    # Vertex 2 sees neighbours 0 and 1 joined in both directions: e = 2, k = 2.
    assert rows[2]["as_stored"] == pytest.approx(1.0)
    assert rows[0]["as_stored"] == pytest.approx(0.5)
    assert all(rows[i]["triangles"] == 1 for i in range(3))


def _assignment(spark, groups):
    return spark.createDataFrame([(v, min(g)) for g in groups for v in g], "id long, community long")
