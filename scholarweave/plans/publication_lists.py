"""Members' publication lists kept as one CSV file per researcher.

A file belongs to the roster member whose name, with spaces as underscores, is the file's name.
Files can have different columns; they are united by column name into one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import strip
from ..operators.iterate import materialize
from ..sources.files import read_csv_folder, stored_name
from ..sources.tables import SCHEMAS

LIST_SCHEMA = T.StructType([f for f in SCHEMAS["profile_papers"] if f.name != "source_file"])


def list_files(roster: DataFrame) -> DataFrame:
    """``(roster_pos, researcher, list_file)``: the name of the file that each member's list would have."""
    name = F.concat(F.translate(strip("researcher"), " ", "_"), F.lit(".csv"))
    return roster.select("roster_pos", "researcher", name.alias("list_file"))


def load_lists(spark: SparkSession, lists_folder: str, roster: DataFrame, out: str) -> None:
    """Write the united lists and what did not match under ``out``.

    ``publications`` holds the rows of matched files with the member's ``roster_pos``, exact
    repeats kept; ``files_without_member`` and ``members_without_file`` report the rest.
    """
    rows = materialize(read_csv_folder(spark, lists_folder, LIST_SCHEMA))
    members = list_files(roster)
    files = rows.groupBy("source_file").agg(F.count("*").alias("rows")).withColumn("list_file", stored_name("source_file"))
    known = members.join(files, "list_file").select("source_file", "roster_pos")
    columns = ["roster_pos", "source_file", *LIST_SCHEMA.names]
    rows.join(known, "source_file").select(*columns).write.parquet(f"{out}/publications")
    files.join(members, "list_file", "left_anti").select("source_file", "rows").write.parquet(f"{out}/files_without_member")
    members.join(files, "list_file", "left_anti").write.parquet(f"{out}/members_without_file")
