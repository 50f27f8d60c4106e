"""A graph as two DataFrames, and the transforms the algorithms build on.

``Graph.vertices`` has an ``id`` column (plus attributes) and ``Graph.edges`` has ``src`` and
``dst`` (plus attributes).  Edges are a directed multigraph as stored: parallel edges,
reversed pairs and self-loops are kept unless a transform removes them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame
    rejected_edges: DataFrame | None = field(default=None, compare=False)

    def subgraph(self, vertex_filter: Column) -> "Graph":
        """Induced subgraph on the vertices passing ``vertex_filter``."""
        kept = self.vertices.filter(vertex_filter)
        ids = kept.select("id")
        e = (self.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
        return Graph(kept, e.select(*self.edges.columns))


def edge_weight(papers: Column, citations: Column, factor: float = 0.5) -> Column:
    """papers + factor * citations; NULL when either is NULL."""
    return papers + F.lit(factor) * citations


def bind(vertices: DataFrame, edges: DataFrame, weight: bool = True) -> Graph:
    """Bind vertex and edge tables: edges with an endpoint that is not a vertex are set aside.

    ``vertices`` needs ``id``; ``edges`` needs ``src``, ``dst`` and, when ``weight`` is set,
    ``papers`` and ``citations``.
    """
    ids = vertices.select("id")
    flagged = (edges
               .join(ids.select(F.col("id").alias("src"), F.lit(True).alias("_s")), "src", "left")
               .join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("_d")), "dst", "left"))
    ok = F.col("_s").isNotNull() & F.col("_d").isNotNull()
    known = flagged.filter(ok).select(*edges.columns)
    unknown = flagged.filter(~ok).select(*edges.columns)
    if weight:
        known = known.withColumn("weight", edge_weight(F.col("papers"), F.col("citations")))
    return Graph(vertices, known, unknown)


def symmetrize(g: Graph) -> Graph:
    """Edges together with their reverses (a self-loop appears twice)."""
    rev = g.edges.select(*[F.col("dst").alias("src") if c == "src"
                           else F.col("src").alias("dst") if c == "dst" else F.col(c)
                           for c in g.edges.columns])
    return Graph(g.vertices, g.edges.unionByName(rev))


def simple_edges(g: Graph) -> DataFrame:
    """The simple undirected graph: one row per unordered pair ``lo < hi``, loops dropped.

    ``dirs`` counts the stored directions between the two (1 or 2), which the stored-
    direction clustering coefficient needs.
    """
    e = g.edges.filter(F.col("src") != F.col("dst"))
    return (e.select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"),
                     (F.col("src") < F.col("dst")).alias("_fwd"))
            .groupBy("lo", "hi")
            .agg((F.max(F.col("_fwd").cast("int")) + F.max((~F.col("_fwd")).cast("int")))
                 .alias("dirs")))


def adjacency(simple: DataFrame) -> DataFrame:
    """Both directions of a simple edge list: ``(id, nbr)``."""
    return (simple.select(F.col("lo").alias("id"), F.col("hi").alias("nbr"))
            .unionByName(simple.select(F.col("hi").alias("id"), F.col("lo").alias("nbr"))))


def neighbors(g: Graph) -> DataFrame:
    """Each vertex's neighbours in either direction, itself excluded, with edge counts."""
    e = g.edges.filter(F.col("src") != F.col("dst"))
    both = e.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("neighbor")),
                                      F.struct(F.col("dst").alias("id"), F.col("src").alias("neighbor"))))
                    .alias("p")).select("p.*")
    return both.groupBy("id", "neighbor").agg(F.count("*").alias("multiplicity"))


def merge_undirected(g: Graph) -> DataFrame:
    """One edge per unordered pair: copies, summed papers and citations, and weight."""
    e = g.edges.filter(F.col("src") != F.col("dst"))
    merged = (e.groupBy(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
              .agg(F.count("*").alias("copies"), F.sum("papers").alias("papers"),
                   F.sum("citations").alias("citations")))
    return merged.withColumn("weight", edge_weight(F.col("papers"), F.col("citations")))


def drop_isolated(g: Graph) -> Graph:
    """Remove vertices without an edge (self-loops count as edges)."""
    ends = g.edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return Graph(g.vertices.join(ends, "id", "left_semi"), g.edges)


def with_defaults(vertices: DataFrame, metric: DataFrame, defaults: dict) -> DataFrame:
    """Left-join a per-vertex result to all vertices and fill the missing values."""
    out = vertices.select("id").join(metric, "id", "left")
    return out.fillna(defaults)
