"""Driver-side loops over DataFrames with bounded lineage.

Each round's result is persisted; every few rounds it is checkpointed to the shared
checkpoint folder, which cuts the lineage so that plans stay small and a lost executor
recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from ..session import checkpoint_root


class RoundKeeper:
    """Holds the frames of a loop and releases them once a checkpoint supersedes them.

    Every frame is persisted (lazily); every ``checkpoint_every``-th is written to the
    checkpoint folder and read back, which computes it and cuts its lineage.  Frames kept since the previous checkpoint stay
    cached until then, because a round usually reads the previous round more than once
    and an uncached frame would be recomputed for each read.
    """

    def __init__(self, spark, checkpoint_every: int = 4, hold_all: bool = False):
        checkpoint_root(spark)
        self.every = max(1, checkpoint_every)
        self.hold_all = hold_all
        self._held: list[DataFrame] = []
        self.rounds = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` for the next round; checkpoint it every few rounds."""
        self.rounds += 1
        if self.rounds % self.every == 0:
            kept = write_back(df, "loop")
            if not self.hold_all:
                self.close()
        else:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(kept)
        return kept

    def close(self) -> None:
        while self._held:
            self._held.pop(0).unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder: a stable, lineage-free copy."""
    return write_back(df, "materialized")


def write_back(df: DataFrame, name: str = "round") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Unlike ``checkpoint`` the result carries no plan history at all, which keeps the
    optimizer's work per round constant in long loops.
    """
    from ..session import scratch_path

    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class loop_settings:
    """Session settings for driver-side loops, restored on exit.

    Loops chain many joins over the same columns; the optimizer's constraint propagation
    only re-derives filters the loop states explicitly, so it is turned off while a loop
    runs to keep planning time per round flat.
    """

    SETTINGS = {"spark.sql.constraintPropagation.enabled": "false"}

    def __init__(self, spark):
        self.spark = spark
        self.saved = {}

    def __enter__(self):
        for key, value in self.SETTINGS.items():
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, value)
        return self

    def __exit__(self, *exc):
        for key, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False
