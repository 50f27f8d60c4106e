"""Jobs over a dataset folder, each ``(spark, folder) -> DataFrame``, one row per document unless said."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarweave.llm import (benchmark_overlap, bpe, fingerprints, mixing, near_duplicates, personal_data, phrases,
                              quality_classifier, quality_rules, sharding, training_order)
from scholarweave.llm.text import whole
from scholarweave.session import scratch_path, table_path

VOCABULARY = "byte_bpe_50k.json"
ORDER_KEY = 20_260_101


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "labels"))


def vocabulary_path(folder: str | None = None) -> str:
    """The BPE vocabulary file in ``folder``, which defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each text holds personal data: counts by kind, and all spans as text."""
    kinds = personal_data.KINDS
    order = F.array(*(F.lit(k) for k in [*kinds, "secret"]))
    spans = documents(spark, folder).select("doc_id", personal_data.finder()(F.col("text")).alias("spans"))

    def joined(base_only: bool):
        chosen = F.filter("spans", lambda s: s["base"]) if base_only else F.col("spans")
        ranked = F.array_sort(F.transform(chosen, lambda s: F.struct(
            F.array_position(order, s["kind"]).alias("turn"), s["start"].alias("start"), s["end"].alias("end"),
            s["kind"].alias("kind"))))
        return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", *map(count, kinds), F.sha2(joined(True), 256).alias("base_sha256"), joined(False).alias("spans"))


def training_order_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all texts as shuffled fixed-size records; one row per record says where it is."""
    encode, _ = bpe.tokenizer(spark, vocabulary_path())
    path = scratch_path(spark, "training-order")
    return training_order.write_training_order(documents(spark, folder), encode, path, ORDER_KEY)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which texts pass the quality rules, with the measures behind the verdict."""
    judged = quality_rules.judge(documents(spark, folder).select("doc_id", "text"), labels(spark, folder))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-equal texts that each document belongs to."""
    return near_duplicates.duplicate_classes(documents(spark, folder))


def edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text before and after an edit, and how alike they stay."""
    found = fingerprints.compare_edits(documents(spark, folder))
    text = {name: F.array_join(F.transform(column, F.hex), " ")
            for name, column in (("fingerprint", "entries"), ("edited_fingerprint", "edited_entries"))}
    return found.select("doc_id", "n_chars", "edited_sha256", *(c.alias(n) for n, c in text.items()),
                        "near_edited", "near_next")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, none above the byte limit unless one text is."""
    return sharding.assign_shards(documents(spark, folder))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's token ids and of what they decode to."""
    encode, decode = bpe.tokenizer(spark, vocabulary_path())
    coded = documents(spark, folder).select("doc_id", encode(F.col("text")).alias("ids"))
    coded = coded.withColumn("decoded", decode("ids"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is of good quality; a quarter of the documents is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = quality_classifier.score_quality(documents(spark, folder), labels(spark, folder).where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mixture takes from each document, and when it is first due."""
    plan = mixing.plan_mixture(documents(spark, folder))
    rows = plan.select("doc_id", "size", "source_size", "target", (F.size("moments") * F.col("size")).alias("taken"),
                       F.get("moments", F.lit(0)).alias("moment"))
    return mixing.by_moment(rows)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each text repeats benchmark items, and a digest of which ones."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    found = benchmark_overlap.find_overlaps(documents(spark, folder).select("doc_id", "text"), items)
    n_hit = benchmark_overlap.hit_words(F.col("found"))
    return found.select("row.doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than chance."""
    return phrases.mine_phrases(documents(spark, folder))
