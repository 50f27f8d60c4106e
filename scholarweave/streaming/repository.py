"""Repository records as a stream: a current table upserted by record id, and keyword
counts per deposit month that retract superseded versions.

The current version of a record is the row with the greatest ``deposited_on``; among equal
deposit times the later row in the stream wins.  The state store holds one current row
per record; each micro-batch emits the records it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_keywords, utc_trunc
from ..session import scratch_path
from ..sources.tables import SCHEMAS
from .upsert import latest_per_key, log_path, read_log, read_stream, run_to_log

RECORD_COLUMNS = [f.name for f in SCHEMAS["repository_records"].fields]


def current_stream(records: DataFrame) -> DataFrame:
    """Streaming aggregation: current row and version count per ``id_code``."""
    rec = F.struct(*[c for c in RECORD_COLUMNS if c != "id_code"])
    return (records.groupBy("id_code")
            .agg(F.max_by(rec, F.struct("deposited_on", "_seq")).alias("_r"),
                 F.count("*").alias("versions"))
            .select("id_code", "_r.*", "versions"))


def keyword_months(current: DataFrame) -> DataFrame:
    """(id_code, month, keyword) rows of current versions."""
    return (current.filter(F.col("keywords").isNotNull())
            .select("id_code", utc_trunc("month", "deposited_on").alias("month"),
                    F.explode(split_keywords("keywords")).alias("keyword")))


def upsert_table(spark: SparkSession, folder: str, out_dir: str, files_per_batch: int | None = None
                 ) -> DataFrame:
    """Run (or resume) the upsert stream and return the current table keyed by id_code."""
    run_to_log(current_stream(read_stream(spark, folder, "repository_records", files_per_batch)),
               out_dir, "records")
    return latest_per_key(read_log(spark, out_dir, "records"), ["id_code"]).select(
        *RECORD_COLUMNS, "versions")


def keyword_month_table(spark: SparkSession, folder: str, out_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run (or resume) the keyword-month counts and return the current counts.

    For each batch, the keyword-months of the previous current version of every changed
    record are retracted (-1) and those of its new current version added (+1); the deltas
    are logged per batch, and the counts are their sums.
    """
    records_log = log_path(out_dir, "records")
    deltas_log = log_path(out_dir, "keyword_deltas")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = keyword_months(batch).withColumn("delta", F.lit(1))
        try:
            before = spark.read.parquet(records_log).filter(F.col("batch") < batch_id)
            previous = latest_per_key(before.join(batch.select("id_code"), "id_code", "left_semi"),
                                      ["id_code"])
            old = keyword_months(previous).withColumn("delta", F.lit(-1))
            deltas = new.unionByName(old)
        except Exception as exc:  # no earlier batch: nothing to retract
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            deltas = new
        (deltas.groupBy("month", "keyword").agg(F.sum("delta").alias("delta"))
         .filter(F.col("delta") != 0)
         .write.mode("overwrite").parquet(f"{deltas_log}/batch={batch_id}"))

    run_to_log(current_stream(read_stream(spark, folder, "repository_records", files_per_batch)),
               out_dir, "records", on_batch=on_batch)
    deltas = spark.read.parquet(deltas_log)
    return (deltas.groupBy("month", "keyword").agg(F.sum("delta").alias("records"))
            .filter(F.col("records") > 0))


def repository_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Current repository table from the record stream."""
    return upsert_table(spark, folder, scratch_path(spark, "repository-stream"))


def keyword_monthly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Current-record counts per keyword and deposit month from the record stream."""
    return keyword_month_table(spark, folder, scratch_path(spark, "keyword-stream"))
