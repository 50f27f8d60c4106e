"""Mixing sources to target weights along a time-varying curriculum.

A source's target says how many words the whole training run takes from it; its schedule says
when.  The schedule is a weight curve over training time, given at evenly spaced knots and
linear between them.  Its integral is the source's cumulative demand, and a document is due at
the moment when the demand reaches the words that stand before it in the source's own order.

Documents are put in order by a hash of their id, so reruns agree.  A source that is wanted more
than once over starts again from its first document.  Rows that repeat a doc_id within a source
share their moments.  Null ids and null sources count as values of their own; a null text has no
words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarweave.llm.text import let, words
from scholarweave.operators.iterate import materialize

WEIGHTS = [5.0, 2.0, 1.0]
CURVES = [[1.0, 1.0, 1.0], [0.5, 1.0, 1.5], [1.5, 1.0, 0.5]]
SHARE, MOST = 1.5, 2.0
BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: list[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """``(source, source_size, target, curve)``: words to take per source.

    Sources in code-point order, null last, take the weights in turn.  Together they want
    ``share`` times all words; none wants more than ``most`` times its own, and what a full
    source leaves is shared among the others by weight.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(every) - 1).cast("int")
    found = (found.withColumn("turn", turn)
             .withColumn("weight", F.get(F.lit(weights), F.col("turn") % len(weights)))
             .withColumn("curve", F.get(F.array(*map(F.lit, CURVES)), F.col("turn") % len(CURVES)))
             .withColumn("cap", most * F.col("source_size")))
    # The sources that fill up first come first; ``level`` is words per weight if all before are full.
    ranked = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    earlier, later = ranked.rowsBetween(Window.unboundedPreceding, -1), ranked.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = share * F.sum("source_size").over(everything)
    level = (wanted - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    found = found.withColumn("level", level)
    settled = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    found = found.withColumn("settled", F.max(settled).over(everything))
    target = F.least("cap", F.coalesce(F.col("settled") * F.col("weight"), "cap"))
    return found.select("source", "source_size", target.alias("target"), "curve")


def moment(curve: Column, part: Column) -> Column:
    """The training time, 0 to 1, at which ``part`` (0 to 1) of the curve's integral is reached."""
    steps = F.size(curve) - 1
    areas = F.transform(F.sequence(F.lit(0), steps), lambda k: F.aggregate(
        F.slice(curve, 1, k), F.lit(0.0), lambda total, x: total + x)
        + (F.get(curve, k) - F.get(curve, F.lit(0))) / 2)

    def solve(sums: Column) -> Column:
        due = part * F.get(sums, steps)
        at = F.least(F.size(F.filter(sums, lambda x: x <= due)) - 1, steps - 1)
        rest, low = due - F.get(sums, at), F.get(curve, at)
        slope = F.get(curve, at + 1) - low
        # Where low * x + slope * x^2 / 2 = rest; this form also holds for a slope of zero.
        root = F.sqrt(F.greatest(low * low + 2 * slope * rest, F.lit(0.0)))
        return (at + F.when(rest > 0, 2 * rest / (low + root)).otherwise(0.0)) / steps

    return let(areas, solve)


def plan_mixture(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its words, its source's words and target, and the moments it is due."""
    sizes = materialize(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")))
    targets = source_targets(sizes)
    units = (sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("unit"))
             .withColumn("order", F.xxhash64("doc_id"))
             .withColumn("bucket", F.shiftrightunsigned("order", 64 - BUCKETS.bit_length() + 1)))
    # Running totals in two steps, so that no source has to pass through one task.
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (units.groupBy("source", "bucket").agg(F.sum("unit").alias("held"))
              .withColumn("start", F.coalesce(F.sum("held").over(before), F.lit(0))).drop("held"))
    inside = (Window.partitionBy("source", "bucket").orderBy("order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    units = units.withColumn("ahead", F.coalesce(F.sum("unit").over(inside), F.lit(0)))
    starts = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    same = units["source"].eqNullSafe(starts["source"]) & (units["bucket"] == starts["bucket"])
    placed = (units.join(starts, same).drop(starts["source"], starts["bucket"])
              .withColumn("ahead", F.col("start") + F.col("ahead")))
    # A pass over the source takes a document if at least half of it still fits the target.
    passes = F.floor((F.col("target") - F.col("ahead") - F.col("unit") / 2) / F.col("source_size")).cast("int") + 1
    passes = F.when(F.col("source_size") > 0, F.greatest(passes, F.lit(0))).otherwise(1)
    part = lambda k: F.least((k * F.col("source_size") + F.col("ahead")) / F.greatest("target", F.lit(1.0)), F.lit(1.0))
    due = F.when(passes > 0, F.transform(F.sequence(F.lit(0), passes - 1), lambda k: moment(F.col("curve"), part(k))))
    placed = placed.select("doc_id", "source", "source_size", "target",
                           F.coalesce(due, F.array().cast("array<double>")).alias("moments"))
    same = sizes["doc_id"].eqNullSafe(placed["doc_id"]) & sizes["source"].eqNullSafe(placed["source"])
    return sizes.join(placed, same).drop(placed["doc_id"], placed["source"])


def by_moment(rows: DataFrame, column: str = "moment") -> DataFrame:
    """Rows in training order: range partitions, each sorted; ties go by id."""
    return rows.repartitionByRange(column, "doc_id").sortWithinPartitions(column, "doc_id")


def mix(docs: DataFrame) -> DataFrame:
    """The training sequence: rows of ``docs``, each as often as it is taken, in training order."""
    plan = materialize(plan_mixture(docs).select("doc_id", "source", "moments").distinct())
    plan = plan.select(F.col("doc_id").alias("planned"), F.col("source").alias("from"),
                       F.explode("moments").alias("moment"))
    same = docs["doc_id"].eqNullSafe(plan["planned"]) & docs["source"].eqNullSafe(plan["from"])
    return by_moment(docs.join(plan, same).drop("planned", "from")).select(*docs.columns)
