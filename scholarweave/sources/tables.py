"""Declared schemas of the input tables and readers that apply them.

Every scan names its schema instead of inferring it, so a malformed file fails loudly and
Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import table_path

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "faculty_roster": _schema(("roster_pos", L), ("researcher", S), ("scholar_url", S),
                              ("repository_url", S), ("orcid", S), ("job_title", S)),
    "scholar_whitelist": _schema(("row_pos", L), ("researcher", S), ("position", S)),
    "name_aliases": _schema(("row_pos", L), ("alias", S), ("author", S)),
    "profile_papers": _schema(("owner", S), ("source_file", S), ("row_pos", L), ("title", S),
                              ("author_list", S), ("venue", S), ("citations", L), ("year", I)),
    "scraped_articles": _schema(("title", S), ("authors", S), ("citation", S), ("conference", S),
                                ("publisher", S), ("journal", S), ("date", S), ("owner_name", S)),
    "repository_records": _schema(
        ("research_name", S), ("title", S), ("author_list", S), ("full_names", S), ("year", S),
        ("isbn", S), ("issn", S), ("item_type", S), ("event_type", S), ("refereed", S),
        ("keywords", S), ("subject", S), ("faculties", S), ("use_license", S), ("id_code", L),
        ("deposited_on", TS), ("published_in", S), ("publisher", S), ("official_url", S),
        ("funders", S), ("additional_info", S), ("tweets", S), ("mendeley_readers", S)),
    "profile_pages": _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S)),
    "author_vertices": _schema(("id", L), ("unique_author", S), ("job_title", S)),
    "coauthor_edges": _schema(("name1", L), ("name2", L), ("total_paper_count", L),
                              ("total_citations_achieved", L)),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``folder/name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one dataset folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
