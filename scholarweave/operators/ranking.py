"""Top-k reports and dense ranks that do not funnel whole tables into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ranks 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition; the rank window then runs over those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def dense_rank_desc(df: DataFrame, value: str, rank_col: str) -> DataFrame:
    """Dense rank of ``value`` from the largest (1) downwards; equal values share a rank.

    Only the distinct values are ranked in one window; counts that sum to T have at most
    sqrt(2T) distinct values, so that window stays small, and the ranks join back.
    """
    values = df.select(value).distinct()
    ranked = values.select(value, F.row_number().over(Window.orderBy(F.col(value).desc()))
                           .cast("int").alias(rank_col))
    return df.join(ranked, value, "left")
