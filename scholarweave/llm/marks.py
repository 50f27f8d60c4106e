"""A bit table of fixed size over hashed keys, to leave out rows that cannot matter before a shuffle.

A key whose bit is not set is surely not marked; one whose bit is set may share it with another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK_BITS = 24


def bit_table(slots: DataFrame) -> np.ndarray:
    """``2**MARK_BITS`` bits, set for every value of the column ``slot``."""
    bits = (slots.groupBy(F.shiftright("slot", 6).alias("cell"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toPandas())
    table = np.zeros(1 << (MARK_BITS - 6), np.int64)
    table[bits["cell"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def is_marked(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    slots = slots.astype(np.uint64)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0


def slot_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(1 << MARK_BITS))


def only_marked(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in the first column of ``ids``."""
    table = bit_table(ids.select(slot_of(F.col(ids.columns[0])).alias("slot")))
    test = F.arrow_udf(lambda slots: pa.array(is_marked(table, slots.to_numpy())), "boolean")
    return rows.where(test(slot_of(F.col(key))))
