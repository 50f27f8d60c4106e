"""CSV and Parquet inputs and outputs.

CSV is read with a declared schema (never inferred), multi-line quoted fields and doubled
quotes, so records that span lines stay whole.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import SCHEMAS

WILDCARDS = re.compile(r"[\[\]{}*?\\]")


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Header CSV (files, a folder or a glob); all columns text unless a schema is given."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    # With a null marker that no file holds, only missing values are null and quoted empty text stays.
    reader = reader.option("nullValue", "\0")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    return reader.csv(path)


def read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table ``name`` stored as Parquet or CSV at ``path``, with its declared schema."""
    schema = SCHEMAS[name]
    if path.endswith(".csv") or path.endswith("/*.csv"):
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def stored_name(column: str) -> Column:
    """Undo one percent-encoding of a file name or path; text that is not encoded stays as it is."""
    # A plus is an ordinary character in file names, unlike in web forms.
    name = F.col(column)
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All header CSV files of a folder united by column name, with ``source_file``, the name of each row's file.

    Files may have different columns in any order.  Columns that a file lacks are null and those
    that ``schema`` does not declare are left out.  One light pass reads the first line of every
    file; files with the same header are then scanned together.
    """
    lines = spark.read.text(folder).select(F.col("_metadata.file_path").alias("path"),
                                           F.col("_metadata.file_block_start").alias("block"), "value")
    headers = (lines.where("block = 0").withColumn("line", F.monotonically_increasing_id())
               .groupBy("path").agg(F.min_by("value", "line").alias("header"))
               .groupBy("header").agg(F.collect_list(F.struct("path", stored_name("path").alias("stored"))).alias("files")))
    kinds = {f.name: f.dataType for f in schema}
    united = spark.createDataFrame([], schema).withColumn("source_file", F.lit(""))
    for header, files in headers.orderBy("header").toLocalIterator():
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        own = T.StructType([T.StructField(n, kinds.get(n, T.StringType())) for n in names])
        kept = [n for n in names if n in kinds]
        # Spark reads some characters of a path as wildcards; such a file is picked out by its exact path.
        plain = [f.stored for f in files if not WILDCARDS.search(f.stored)]
        scans = [read_csv(spark, plain, own)] if plain else []
        scans += [read_csv(spark, WILDCARDS.sub("?", f.stored), own).where(F.col("_metadata.file_path") == f.path)
                  for f in files if WILDCARDS.search(f.stored)]
        for scan in scans:
            rows = scan.select(*kept, F.col("_metadata.file_name").alias("source_file"))
            united = united.unionByName(rows.withColumn("source_file", stored_name("source_file")), allowMissingColumns=True)
    return united


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` as Parquet, or as header CSV with quotes escaped by doubling."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.parquet(path)
