"""Triangles and local clustering on the simple undirected graph.

Triangles are listed once each by orienting every edge from the endpoint with the smaller
(degree, id) to the larger and closing the wedges formed by pairs of out-edges.  Out-degree
in that orientation is at most sqrt(2m), so a hub produces few wedges however many
neighbours it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import Graph, adjacency, simple_edges


def simple_degrees(simple: DataFrame) -> DataFrame:
    """Number of distinct neighbours per vertex that has any."""
    return adjacency(simple).groupBy("id").agg(F.count("*").alias("k"))


def list_triangles(simple: DataFrame) -> DataFrame:
    """Every triangle once: ``u, v, w`` plus ``d_uv, d_uw, d_vw`` (stored directions)."""
    deg = simple_degrees(simple)
    e = (simple.join(deg.select(F.col("id").alias("lo"), F.col("k").alias("_klo")), "lo")
         .join(deg.select(F.col("id").alias("hi"), F.col("k").alias("_khi")), "hi"))
    key_lo = F.struct(F.col("_klo").alias("k"), F.col("lo").alias("i"))
    key_hi = F.struct(F.col("_khi").alias("k"), F.col("hi").alias("i"))
    lo_first = key_lo < key_hi
    oriented = e.select(
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("a"),
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("b"),
        F.when(lo_first, key_hi).otherwise(key_lo).alias("b_key"),
        "dirs")
    e1 = oriented.select(F.col("a").alias("u"), F.col("b").alias("v"),
                         F.col("b_key").alias("v_key"), F.col("dirs").alias("d_uv"))
    e2 = oriented.select(F.col("a").alias("u"), F.col("b").alias("w"),
                         F.col("b_key").alias("w_key"), F.col("dirs").alias("d_uw"))
    wedges = e1.join(e2, "u").filter(F.col("v_key") < F.col("w_key"))
    closing = oriented.select(F.col("a").alias("v"), F.col("b").alias("w"),
                              F.col("dirs").alias("d_vw"))
    return wedges.join(closing, ["v", "w"]).select("u", "v", "w", "d_uv", "d_uw", "d_vw")


def clustering_table(g: Graph) -> DataFrame:
    """Per vertex: ``k``, ``triangles``, stored-direction pair count ``e`` and both coefficients."""
    simple = simple_edges(g)
    tri = list_triangles(simple)
    per_vertex = tri.select(F.explode(F.array(
        F.struct(F.col("u").alias("id"), F.col("d_vw").alias("e")),
        F.struct(F.col("v").alias("id"), F.col("d_uw").alias("e")),
        F.struct(F.col("w").alias("id"), F.col("d_uv").alias("e")))).alias("t")).select("t.*")
    counts = per_vertex.groupBy("id").agg(F.count("*").alias("triangles"),
                                          F.sum("e").alias("e"))
    out = (g.vertices.select("id").join(simple_degrees(simple), "id", "left")
           .join(counts, "id", "left").fillna(0, ["k", "triangles", "e"]))
    pairs = (F.col("k") * (F.col("k") - 1)).cast("double")
    return out.select(
        "id", F.col("k").cast("long").alias("k"), F.col("triangles").cast("long").alias("triangles"),
        F.when(F.col("k") >= 2, F.col("e") / pairs).otherwise(F.lit(0.0)).alias("as_stored"),
        F.when(F.col("k") >= 2, 2.0 * F.col("triangles") / pairs).otherwise(F.lit(0.0))
        .alias("undirected"))


def triangle_counts(g: Graph) -> DataFrame:
    """``id, triangles``: triangles through each vertex, direction and copies ignored."""
    return clustering_table(g).select("id", "triangles")


def local_clustering(g: Graph, directed: bool = True) -> DataFrame:
    """``id, coefficient``: stored-direction formula by default, else the undirected one."""
    col = "as_stored" if directed else "undirected"
    return clustering_table(g).select("id", F.col(col).alias("coefficient"))


def average_clustering(g: Graph) -> DataFrame:
    """One row: vertex count and the mean of both coefficients over all vertices."""
    return clustering_table(g).agg(F.count("*").alias("vertices"),
                                   F.avg("as_stored").alias("as_stored"),
                                   F.avg("undirected").alias("undirected"))
