"""Winnowing fingerprints: the least word-run hash of every window, with its position.

Runs of three words are hashed; of every four neighbouring runs the least hash is kept, the
rightmost one if several are equal.  Texts that share six words in a row therefore share a
fingerprint entry.  An entry packs the hash into its upper half and the position, counted down
so that the rightmost is least, into its lower half.

A text shorter than a run is hashed as one run; null and blank texts have no entries, and two
texts without entries count as alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarweave.llm.text import let, whole, words

LAST = (1 << 32) - 1


def fingerprint(text: Column) -> Column:
    """The entries of a text, in order of position."""

    def entries(tokens: Column) -> Column:
        starts = F.when(F.size(tokens) > 0, F.sequence(F.lit(0), F.greatest(F.size(tokens) - 3, F.lit(0))))
        runs = F.transform(starts, lambda i: F.shiftleft(
            F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2))
            .bitwiseAND(F.lit(0x7FFFFFFF)), 32) + (F.lit(LAST) - i))
        two = let(runs, lambda x: F.zip_with(x, F.slice(x, 2, F.size(x)), lambda a, b: F.least(a, b)))
        four = let(two, lambda x: F.zip_with(x, F.slice(x, 3, F.size(x)), lambda a, b: F.least(a, b)))
        return let(four, lambda x: F.slice(x, 1, F.greatest(F.size(x) - 3, F.lit(1))))

    least = F.array_distinct(let(words(text), entries))
    return F.coalesce(least, F.array().cast("array<bigint>"))


def positions(entries: Column) -> Column:
    """The word position of every entry."""
    return F.transform(entries, lambda x: (F.lit(LAST) - x.bitwiseAND(F.lit(LAST))).cast("int"))


def hashes(entries: Column) -> Column:
    return F.array_distinct(F.transform(entries, lambda x: F.shiftright(x, 32)))


def likeness(left: Column, right: Column) -> Column:
    """Shared share of two texts' distinct hashes, 0 to 1."""
    shared = F.size(F.array_intersect(left, right))
    total = F.size(left) + F.size(right) - shared
    return F.when(total == 0, 1.0).otherwise(shared / total)


def with_next(docs: DataFrame, parts: int | None = None) -> tuple[DataFrame, Window]:
    """``docs`` in ranges of ascending doc_id, and the window that reaches the next row.

    The first row of each range is repeated, with ``extra`` true, at the end of the range before
    it, and the very first row at the end of the last; so every row finds its next one without a
    single task seeing all rows.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(parts)], 100 * parts),
                    F.min("doc_id")).first()
    borders = sorted({*(cuts[0] or []), cuts[1]} - {None})
    table = F.lit(borders) if borders else F.array().cast("array<bigint>")
    part = F.greatest(F.size(F.filter(table, lambda b: b <= F.col("doc_id"))), F.lit(1))
    opens = F.array_contains(table, F.col("doc_id"))
    before = F.when(part > 1, part - 1).otherwise(max(1, len(borders)))
    places = F.when(opens, F.array(F.struct(part.alias("part"), F.lit(False).alias("extra")),
                                   F.struct(before.alias("part"), F.lit(True).alias("extra")))
                    ).otherwise(F.array(F.struct(part.alias("part"), F.lit(False).alias("extra"))))
    rows = docs.withColumn("place", F.explode(places)).select("*", "place.part", "place.extra").drop("place")
    return rows, Window.partitionBy("part").orderBy("extra", "doc_id")


def edited_texts(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Every text with its last quarter replaced by the start of the next document."""
    rows, order = with_next(docs.select("doc_id", whole(F.col("text")).alias("text")))
    size = F.char_length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.left("text", size - cut), F.left(F.coalesce("next_text", F.lit("")), cut))
    return rows.withColumn("next_text", F.lead("text").over(order)).withColumn("edited", edited).drop("next_text"), order


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and its edited form, with their likeness and the next text's."""
    rows, order = edited_texts(docs)
    rows = rows.select("doc_id", "part", "extra", F.char_length("text").cast("long").alias("n_chars"),
                       F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       fingerprint(F.col("text")).alias("entries"), fingerprint(F.col("edited")).alias("edited_entries"))
    rows = rows.withColumn("next_entries", F.lead("entries").over(order)).where(~F.col("extra"))
    own = hashes(F.col("entries"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", "entries", "edited_entries",
        let(own, lambda x: likeness(x, hashes(F.col("edited_entries")))).alias("near_edited"),
        let(own, lambda x: likeness(x, hashes(F.coalesce("next_entries", "entries")))).alias("near_next"))
