"""Quality rules: count-based limits, then a likelihood ratio of hashed word-ending n-grams.

Two multinomials over hashed n-grams are counted: one over the whole corpus, one over texts
that reviewers marked as good.  A text's score is the mean logarithm of how much likelier its
n-grams are under the second; a fixed threshold decides.  The last two characters of a word stand
for it, so a new word still finds known n-grams, and the table of weights has a fixed size
whatever the vocabulary.

Null and blank texts have no words and fail the length rule.  Repeated rows are judged alike.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarweave.llm.text import SPACE, let, whole, words

BUCKETS = 1 << 13
TRUSTED_TEXTS = 20_000
PRIOR = 1000.0
THRESHOLD = -1.0
MIN_WORDS = 50
SYMBOLS = "[#*$%&|<>]+"


def ngrams(tokens: Column) -> Column:
    """Bucket number of every pair of neighbouring word endings; the last word stands alone."""
    return F.zip_with(tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))),
                      lambda a, b: F.pmod(F.xxhash64(F.right(a, F.lit(2)), F.right(b, F.lit(2))),
                                          F.lit(BUCKETS)).cast("int"))


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_TEXTS) -> DataFrame:
    """Ids of at most ``limit`` texts labelled good, picked by hash so that reruns agree."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).withColumn("trusted", F.lit(1))


def ngram_weights(docs: DataFrame, trusted: DataFrame) -> Column:
    """A constant array of log ratios by bucket, over all texts; ``trusted`` has a bounded size."""
    rows = docs.select("doc_id", words(F.col("text")).alias("tokens"))
    rows = rows.join(F.broadcast(trusted), "doc_id", "left")
    counts = (rows.select("trusted", F.explode(ngrams(F.col("tokens"))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("good")))
    found = counts.collect()    # at most BUCKETS rows
    total, good = sum(r["n"] for r in found), sum(r["good"] for r in found)
    weights = [0.0] * BUCKETS
    for r in found:
        share = r["n"] / total
        weights[r["bucket"]] = round(math.log((r["good"] + PRIOR * share) / (good + PRIOR) / share), 3)
    return F.from_json(F.lit(json.dumps(weights)), "array<double>")


def repeated_words(grams: Column) -> Column:
    """Words inside windows of three that occur again in the text; ``grams`` hashes each window."""

    def repeats(ranked: Column) -> Column:
        return F.filter(ranked, lambda x, i: (x["gram"] == F.get(ranked, i - 1)["gram"])
                        | (x["gram"] == F.get(ranked, i + 1)["gram"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, i: F.least(F.lit(3), F.get(starts, i + 1) - p))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    ranked = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
    starts = F.sort_array(F.transform(let(ranked, repeats), lambda x: x["at"]))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(let(starts, covered))


def measure(docs: DataFrame, weights: Column) -> DataFrame:
    """Every row of ``docs`` as ``row``, with the counts the rules use and the n-gram score."""
    text, tokens = F.col("text"), F.col("tokens")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    windows = F.when(F.size(tokens) < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2))))
    rows = docs.select(F.struct("*").alias("row"), whole(text).alias("text"), words(text).alias("tokens"))
    rows = rows.select(
        "row",
        F.size(tokens).cast("long").alias("n_words"),
        F.char_length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        (F.octet_length(text) - F.octet_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"), ngrams(tokens).alias("grams"))
    total = F.aggregate("grams", F.lit(0.0), lambda s, g: s + F.get(weights, g))
    return rows.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        (total / F.greatest(F.size("grams"), F.lit(1))).alias("score"))


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every row of ``docs`` as ``row``, its measures, ``base_failed`` and the verdict ``kept``."""
    # The metric also keeps a filter on the verdict above it: pushed into the measures, it would
    # work them out once more for every word.
    found = measure(docs, ngram_weights(docs, trusted_ids(labels))).observe("judged", F.count("*").alias("texts"))
    short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    return (found.withColumn("base_failed", short | repetitive)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))
