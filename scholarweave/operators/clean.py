"""Cleaning and profiling operators for raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_left(df: DataFrame, source: str, rules: dict[str, Column]) -> DataFrame:
    """Rows that pass each rule and all before it, counted in one pass over the table.

    One row per stage, the first being 'raw' for the table as it is.  A rule that gives NULL
    is not passed.  Columns with a leading underscore only serve the rules and are not counted.
    """
    passed, counts = F.lit(True), [F.count("*").alias("raw")]
    for name, rule in rules.items():
        passed = passed & F.coalesce(rule, F.lit(False))
        counts.append(F.count_if(passed).alias(name))
    stages = ["raw", *rules]
    width = sum(not c.startswith("_") for c in df.columns)
    rows = [F.struct(F.lit(source).alias("source"), F.lit(name).alias("stage"), F.lit(step).alias("step"),
                     F.col(name).alias("rows"), (F.col(stages[max(step - 1, 0)]) - F.col(name)).alias("dropped"),
                     F.lit(width).alias("columns"))
            for step, name in enumerate(stages)]
    return df.agg(*counts).select(F.inline(F.array(*rows)))


def null_profile(df: DataFrame) -> DataFrame:
    """``column, nulls, rows``: NULL count per column, from one pass over the table."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    counted = df.agg(F.count("*").alias("__rows"), *aggs)
    stacked = counted.unpivot("__rows", df.columns, "column", "nulls")
    return stacked.select("column", F.col("nulls").cast("long"),
                          F.col("__rows").cast("long").alias("rows"))


def duplicate_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: ``rows``, ``distinct_keys`` and whether rows outnumber keys (NULL is a key)."""
    per_key = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    return per_key.agg(F.sum("_n").alias("rows"), F.count("*").alias("distinct_keys")).withColumn(
        "has_duplicates", F.col("rows") > F.col("distinct_keys"))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column, value, rows`` for several columns in one aggregation; NULL is a value."""
    tagged = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("t")).select("t.*")
    return tagged.groupBy("column", "value").agg(F.count("*").alias("rows"))
