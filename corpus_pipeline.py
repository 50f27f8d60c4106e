"""From raw documents to token ids: filter, deduplicate, mask, mix and encode.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as Parquet and
read again as the next stage's ``docs``.  All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarweave.llm import bpe, mixing, near_duplicates, personal_data, quality_rules
from scholarweave.llm.queries import documents, labels, vocabulary_path
from scholarweave.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the texts that the quality rules reject."""
    return quality_rules.judge(docs, labels(spark, folder)).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every class of near-duplicates; exact repeats of a row go too."""
    others = near_duplicates.duplicate_classes(docs).where("doc_id <> class_id").select("doc_id").distinct()
    rows = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    rows = rows.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("same"))
    return rows.dropDuplicates(["doc_id", "same"]).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text, null texts stay null."""
    found = docs.select(F.struct("*").alias("row"), personal_data.finder()(F.col("text")).alias("spans"))
    text = personal_data.masked(F.col("row.text"), F.col("spans"))
    changed = F.size("spans") > 0
    size = F.when(changed, F.char_length(text)).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    new = {"text": text, "n_chars": size}
    return found.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their targets, in training order."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, 4 bytes each, and whether they decode to the same text."""
    encode, decode = bpe.tokenizer(spark, vocabulary_path())
    coded = docs.select("doc_id", "source", "text", encode(F.col("text")).alias("ids"))
    exact = decode("ids") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                        exact.alias("exact"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
