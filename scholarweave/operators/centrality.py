"""Degree and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import Graph
from .iterate import RoundKeeper, loop_settings, materialize


def degrees(g: Graph) -> DataFrame:
    """``id, in_degree, out_degree, degree`` for every vertex; edge rows each count."""
    ends = g.edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e")
    ).select("e.*")
    counts = ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"),
                                    F.sum("o").cast("long").alias("out_degree"))
    out = g.vertices.select("id").join(counts, "id", "left").fillna(0, ["in_degree", "out_degree"])
    return out.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def pagerank(g: Graph, reset: float = 0.15, tol: float = 1e-4, max_rounds: int = 500,
             rounds: int | None = None, partitions: int | None = None,
             check_every: int = 2) -> DataFrame:
    """PageRank over edge rows as directed links, scaled so ranks sum to the vertex count.

    r(v) = reset + (1 - reset) * sum over links u->v of r(u) / outdeg(u), from r = 1.
    With ``rounds`` set it runs exactly that many rounds; otherwise it stops once no rank
    moves by more than ``tol`` in a round and raises if ``max_rounds`` pass first.

    Links are hash-partitioned by source once and reused; each round is one join with the
    ranks and one aggregation by destination.  Rounds are cached lazily and checkpointed
    every ``check_every`` rounds, where the largest move of the last round is read, so a
    check costs one job rather than one job per round.
    """
    spark = g.vertices.sparkSession
    with loop_settings(spark):
        return _pagerank(g, reset, tol, max_rounds, rounds, partitions, check_every)


def _pagerank(g: Graph, reset: float, tol: float, max_rounds: int, rounds: int | None,
              partitions: int | None, check_every: int) -> DataFrame:
    spark = g.vertices.sparkSession
    links_keeper = RoundKeeper(spark, checkpoint_every=1, hold_all=True)
    outdeg = g.edges.groupBy("src").agg(F.count("*").alias("_out"))
    shares = (g.edges.select("src", "dst").join(outdeg, "src")
              .select("src", "dst", (F.lit(1.0) / F.col("_out")).alias("_share")))
    ids = g.vertices.select("id")
    # Without an explicit count, adaptive execution sizes the partitions.
    if partitions:
        shares, ids = shares.repartition(partitions, "src"), ids.repartition(partitions, "id")
    else:
        shares, ids = shares.repartition("src"), ids.repartition("id")
    links = links_keeper.keep(shares)
    keeper = RoundKeeper(spark, checkpoint_every=check_every)
    ranks = links_keeper.keep(ids.withColumn("rank", F.lit(1.0))
                              .withColumn("_moved", F.lit(None).cast("double")))
    damping = 1.0 - reset
    done = 0
    while True:
        contrib = (links.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("rank") * F.col("_share")).alias("_in")))
        fresh = F.lit(reset) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))
        ranks = (ranks.select("id", F.col("rank").alias("_old")).join(contrib, "id", "left")
                 .select("id", fresh.alias("rank"), F.abs(fresh - F.col("_old")).alias("_moved")))
        done += 1
        ranks = keeper.keep(ranks)
        last = rounds is not None and done >= rounds
        if last:
            break
        if keeper.rounds % check_every == 0 or done >= max_rounds:
            moved = ranks.agg(F.max("_moved")).first()[0]
            if rounds is None and (moved is None or moved <= tol):
                break
            if done >= max_rounds:
                raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    total = ranks.agg(F.sum("rank"), F.count("*")).first()
    scale = (total[1] / total[0]) if total[0] else 1.0
    out = materialize(ranks.select("id", (F.col("rank") * F.lit(scale)).alias("rank")))
    keeper.close()
    links_keeper.close()
    return out
