"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .iterate import materialize


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every end of the undirected edges in the first two columns.

    A component is named by its smallest vertex.  Each round links every vertex to the least
    vertex it has seen, so the number of rounds grows with the logarithm of the longest chain.
    Edges with a null end are left out; a self-loop yields its vertex alone.
    """
    edges = edges.toDF("a", "b").dropna()
    loops = edges.where("a = b")
    current, before = edges.where("a <> b").distinct(), None
    while True:
        both = current.union(current.select("b", "a"))
        large = (both.join(_nearest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct())
        least = _nearest(large)
        small = (large.join(least, "a").where("b <> least").select("b", "least")
                 .union(least.select("a", "least")).toDF("a", "b").distinct())
        current = materialize(small)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    ends = current.union(current.select("b", "b")).union(loops).distinct()
    return ends.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "vertex")
