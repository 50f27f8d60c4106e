"""Finding names inside texts, and the looser match that also accepts reordered and shortened names."""

from __future__ import annotations

from functools import cached_property, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import name_ratio
from .fuzzy import fuzzy_pairs
from .iterate import materialize

NAMES_PER_PASS = 100_000


class NameFinder:
    """Finds all of its names in one pass over a text, however many names there are."""

    def __init__(self, names: list[str]) -> None:
        self.names = names

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for name in self.names:
            found.add_word(name, name)
        found.make_automaton()
        return found

    def search(self, texts: pa.Array) -> pa.Array:
        """The names that occur anywhere in each text, even inside longer words."""
        return pa.array([sorted({name for _, name in self.automaton.iter(text)}) if text else []
                         for text in texts.to_pylist()], pa.list_(pa.string()))


def names_in_texts(texts: DataFrame, text: str, names: DataFrame, name: str) -> DataFrame:
    """``texts`` with a column ``found_name``, one row per text and distinct name inside it.

    Empty and null names occur nowhere.  Names are searched in passes of ``NAMES_PER_PASS``.
    """
    known = materialize(names.select(F.col(name).alias("found_name")).where(F.length(name) > 0).distinct())
    passes = -(-known.count() // NAMES_PER_PASS)
    parts = []
    for part in range(passes):
        own = known.where(F.pmod(F.xxhash64("found_name"), F.lit(passes)) == part).toPandas()["found_name"].tolist()
        if own:
            search = F.arrow_udf(NameFinder(own).search, "array<string>")
            parts.append(texts.select("*", F.explode(search(F.col(text))).alias("found_name")))
    return reduce(DataFrame.union, parts, texts.withColumn("found_name", F.lit("")).limit(0))


def name_form(name):
    """A name for the looser match: lower case, with only letters, digits and ``_``; the rest are spaces."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}_]", " "))


def words_of(form):
    return F.split(form, " +")


def matching_forms(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(a, b, ratio)``: the forms of ``left.a`` and ``right.b`` that may be one person's name.

    They match if their ratio is 90 or more.  If their lengths are within a factor of 1.5, it is
    enough that their sorted words have a ratio of 95 or that all words of one occur in the other;
    between 1.5 and 8, that the longer contains the shorter.
    """
    a, b = (rows.select(c).where(F.length(c) > 0).distinct() for rows, c in ((left, "a"), (right, "b")))
    a, b = materialize(a), materialize(b)
    longer = F.greatest(F.length("a"), F.length("b")) / F.least(F.length("a"), F.length("b"))
    in_order = fuzzy_pairs(a, "a", b, "b", 90).select("a", "b")

    def sort_words(rows: DataFrame, form: str) -> DataFrame:
        return rows.withColumn(f"{form}_sorted", F.array_join(F.array_sort(words_of(F.col(form))), " "))

    reordered = fuzzy_pairs(sort_words(a, "a"), "a_sorted", sort_words(b, "b"), "b_sorted", 95).where(longer < 1.5).select("a", "b")

    # A name whose words all occur in another is met through the rarest of them.
    words = [rows.select(c, F.explode(F.array_distinct(words_of(F.col(c)))).alias("word")) for rows, c in ((a, "a"), (b, "b"))]
    spread = reduce(DataFrame.union, (w.select("word") for w in words)).groupBy("word").agg(F.count("*").alias("n"))

    def held(inner: DataFrame, i: str, outer: DataFrame, o: str) -> DataFrame:
        rarest = inner.join(spread, "word").groupBy(i).agg(F.min_by("word", F.struct("n", "word")).alias("word"))
        every = F.size(F.array_except(words_of(F.col(i)), words_of(F.col(o)))) == 0
        return rarest.join(outer, "word").where((longer < 1.5) & every).select("a", "b")

    subsets = held(words[0], "a", words[1], "b").union(held(words[1], "b", words[0], "a"))

    part_of_left = names_in_texts(a, "a", b, "b").withColumnRenamed("found_name", "b").select("a", "b")
    size = F.length("b")
    pieces = (b.select("b", F.explode(F.sequence(F.lit(1), size)).alias("n")).where(size >= 1.5 * F.col("n"))
              .select("b", "n", F.explode(F.sequence(F.lit(1), size - F.col("n") + 1)).alias("at"))
              .select("b", F.substring("b", F.col("at"), F.col("n")).alias("a")).distinct())
    part_of_right = pieces.join(a, "a").select("a", "b")
    parts = part_of_left.union(part_of_right).where((longer >= 1.5) & (longer <= 8))

    pairs = in_order.union(reordered).union(subsets).union(parts).distinct()
    return pairs.withColumn("ratio", name_ratio(F.col("a"), F.col("b")))
