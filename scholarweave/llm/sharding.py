"""Extendible hashing: shards that split on one more hash bit only while they are too large.

A directory maps hash prefixes to shards.  Sizes are summed for the next eight bits of every
open shard at once, and each cell takes the shortest prefix whose texts fit the limit; what is
still too large after eight bits goes on to the next eight.

Rows that are equal in id and text have one hash and stay together, as does a single text above
the limit; such shards are the only ones that may exceed it.  Null texts weigh nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarweave.llm.text import whole
from scholarweave.operators.iterate import materialize

SHARD_BYTES = 16 << 20
STEP = 8


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, shard, shard_bytes)`` per row; ``shard`` is its hash prefix in bits."""
    text = whole(F.col("text"))
    rows = materialize(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                                   F.lpad(F.bin(F.xxhash64("doc_id", text)), 64, "0").alias("bits")))
    cells = rows.groupBy("bits").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n")).withColumn(
        "open", F.lit(""))
    directory, depth = None, 0
    while True:
        prefix = F.left("bits", F.lit(depth + STEP))
        fine = cells.groupBy("open", prefix.alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("keys"))
        levels = fine.withColumn("level", F.explode(F.sequence(F.lit(depth), F.lit(depth + STEP))))
        levels = levels.withColumn("shard", F.left("cell", F.col("level")))
        whole_shard = Window.partitionBy("shard")
        levels = (levels.withColumn("shard_bytes", F.sum("n_bytes").over(whole_shard))
                  .withColumn("shard_keys", F.sum("keys").over(whole_shard)))
        fits = (F.col("shard_bytes") <= limit) | (F.col("shard_keys") == 1)
        found = materialize(levels.groupBy("cell").agg(
            F.min_by(F.struct("shard", "shard_bytes"), F.when(fits, F.col("level"))).alias("leaf")))
        settled = found.where("leaf is not null").select("cell", "leaf.*")
        directory = settled if directory is None else directory.union(settled)
        depth += STEP
        still = found.where("leaf is null").select("cell")
        if depth == 64 or still.isEmpty():
            break
        cells = (cells.withColumn("cell", F.left("bits", F.lit(depth))).join(still, "cell")
                 .select("bits", "n_bytes", "n", F.col("cell").alias("open")))
    depths = [d for d in range(STEP, depth + 1, STEP)]
    keyed = rows.withColumn("cell", F.explode(F.array(*(F.left("bits", F.lit(d)) for d in depths))))
    return keyed.join(directory, "cell").select("doc_id", "n_bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write the texts with one folder per shard, named by its hash prefix."""
    shards = assign_shards(docs, limit).select("doc_id", "shard").distinct()
    (docs.join(shards, "doc_id").repartition("shard").sortWithinPartitions("shard", "doc_id")
     .write.partitionBy("shard").parquet(path))
