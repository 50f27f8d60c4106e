"""Training order on disk: a keyed permutation gives every sequence its slot in fixed-size shards.

Texts are encoded and cut into sequences of token ids (4 little-endian bytes each).  Sequences are numbered in
storage order; a four-round Feistel network, walked until it lands inside the range, permutes
the numbers, so the order is random, needs no stored table and is the same for the same key.
Shard k holds the slots from k * n on, every record takes the same number of bytes, and a reader
that stopped at a slot goes on at a known place of a known file.

The sequences are stored once with their row numbers, and counts, shards and the returned table
all read that copy, so they agree however later scans are split.  Null and empty texts have no
sequences.  The last record of a text is padded with 0xFF bytes, which are no token's id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarweave.llm.hashing import mix
from scholarweave.operators.iterate import materialize

SEQUENCE = 512    # tokens
ID_BYTES = 4
SHARD_SLOTS = 1 << 15
ROW_BITS = 33    # monotonically_increasing_id keeps the row number in these bits


def permute(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. total - 1."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while walking.size:
        left, right = out[walking] >> np.uint64(half), out[walking] & low
        for turn in range(4):
            secret = np.uint64((key * 4 + turn) % (1 << 63))
            left, right = right, left ^ (mix(right ^ mix(np.full(1, secret))) & low)
        out[walking] = (left << np.uint64(half)) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def place_sequences(docs: DataFrame, encode: Callable[[Column], Column], key: int, sequence: int = SEQUENCE,
                    shard_slots: int = SHARD_SLOTS) -> tuple[DataFrame, int]:
    """One row per sequence with its slot, shard, place and token ids; and how many there are."""
    size = sequence * ID_BYTES
    count = F.ceil(F.octet_length("ids") / size).cast("int")
    cuts = F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1),
                                         lambda i: F.substring("ids", i * size + 1, F.lit(size))))
    coded = docs.select("doc_id", encode(F.col("text")).alias("ids"))
    rows = materialize(coded.select("doc_id", F.posexplode(cuts).alias("part", "tokens"))
                       .withColumn("row", F.monotonically_increasing_id()))
    held = dict(rows.groupBy(F.shiftright("row", ROW_BITS).cast("int")).count().collect())
    starts, total = [], 0
    for part in range(max(held, default=-1) + 1):
        starts.append(total)
        total += held.get(part, 0)
    begins = np.array(starts or [0])

    @F.pandas_udf("long")
    def slot(row: pd.Series) -> pd.Series:
        number = begins[row.to_numpy() >> ROW_BITS] + (row.to_numpy() & ((1 << ROW_BITS) - 1))
        return pd.Series(permute(number, total, key))

    rows = rows.withColumn("slot", slot("row")).drop("row")
    return rows.withColumns({
        "shard": F.floor(F.col("slot") / shard_slots).cast("int"),
        "offset": F.col("slot") % shard_slots * (size + 1),
        "n_tokens": (F.octet_length("tokens") / ID_BYTES).cast("int")}), total


def write_training_order(docs: DataFrame, encode: Callable[[Column], Column], path: str, key: int,
                         sequence: int = SEQUENCE, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """Write the shards and return where each sequence is: shard, offset in bytes, and slot.

    ``encode`` turns a text column into binary token ids.  A record is ``sequence`` ids and a line feed.  Spark's own writer commits whole files, so
    a lost executor leaves no partial shard.
    """
    placed, total = place_sequences(docs, encode, key, sequence, shard_slots)
    record = F.rpad("tokens", sequence * ID_BYTES, F.lit(b"\xff")).cast("string")
    (placed.select("shard", "slot", record.alias("value"))
     .repartitionById(max(1, -(-total // shard_slots)), F.col("shard"))
     .sortWithinPartitions("slot").select("value").write.text(path))
    return placed.drop("tokens")


def read_slots(spark: SparkSession, path: str, first: int, last: int, sequence: int = SEQUENCE,
               shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """``(slot, tokens)`` for the slots from ``first`` up to but not including ``last``."""
    size = sequence * ID_BYTES
    shard = F.regexp_extract("path", r"part-(\d+)", 1).cast("long")
    files = spark.read.format("binaryFile").load(path).where(
        shard.between(first // shard_slots, (last - 1) // shard_slots))
    start = shard * shard_slots
    low = F.greatest(F.lit(first), start)
    high = F.least(F.lit(last), start + F.floor(F.col("length") / (size + 1)))
    slots = F.when(high > low, F.sequence(low, high - 1))
    at: Column = ((F.col("slot") - F.col("start")) * (size + 1) + 1).cast("int")
    return (files.select("content", start.alias("start"), F.explode(slots).alias("slot"))
            .select("slot", F.substring("content", at, F.lit(size)).alias("tokens")))
