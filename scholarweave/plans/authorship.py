"""Author lists: splitting, normalisation, alias resolution and co-author pairs.

Publication lists repeat a paper line exactly now and then (same ``row_pos``), so every
job here first keeps one row per ``row_pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lists import join_in_order, unordered_pairs
from ..functions.names import fix_mc, normalize_name, split_authors, title_name
from ..functions.text import strip
from ..sources.tables import read_table


def distinct_lines(papers: DataFrame) -> DataFrame:
    """One row per paper line; rows equal in ``row_pos`` are copies of each other."""
    return papers.dropDuplicates(["row_pos"])


def authorships(papers: DataFrame) -> DataFrame:
    """One row per author occurrence: ``row_pos, owner, author_pos, author, citations``.

    The list is split on ', ', each piece stripped; empty pieces are dropped and the rest
    keep their position.
    """
    return listed_authors(distinct_lines(papers).select("row_pos", "owner", "citations", "author_list")).select(
        "row_pos", "owner", "author_pos", "author", "citations")


def listed_authors(lines: DataFrame) -> DataFrame:
    """``lines`` with ``author_pos`` and ``author`` in place of ``author_list``, one row per author."""
    pieces = lines.select("*", F.posexplode(split_authors("author_list")).alias("author_pos", "piece"))
    return pieces.withColumn("author", strip("piece")).filter(F.length("author") > 0).drop("author_list", "piece")


def normalized_names(auth: DataFrame) -> DataFrame:
    """Each distinct author spelling with its full normalisation."""
    return auth.select("author").distinct().withColumn("normalized", normalize_name("author"))


def alias_table(aliases: DataFrame) -> DataFrame:
    """Trimmed alias to trimmed author; for a repeated alias the greatest ``row_pos`` wins."""
    trimmed = aliases.select(strip("alias").alias("alias"), strip("author").alias("author"),
                             "row_pos")
    return (trimmed.groupBy("alias")
            .agg(F.max_by(F.struct("author", "row_pos"), F.col("row_pos")).alias("w"))
            .select("alias", F.col("w.author").alias("author"), F.col("w.row_pos").alias("row_pos")))


def resolve_names(spellings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical name of each spelling: title-case, one alias hop, then the "Mc" fix."""
    table = alias_table(aliases).select(F.col("alias").alias("_alias"),
                                        F.col("author").alias("_target"))
    titled = spellings.select("author").distinct().withColumn("_titled", title_name("author"))
    joined = titled.join(table, titled["_titled"] == table["_alias"], "left")
    return joined.select(
        "author",
        fix_mc(F.coalesce(F.col("_target"), F.col("_titled"))).alias("canonical"),
        F.col("_target").isNotNull().alias("aliased"))


def canonical_authorships(papers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Authorships with the canonical name of each occurrence."""
    return with_canonical(authorships(papers), aliases)


def with_canonical(auth: DataFrame, aliases: DataFrame) -> DataFrame:
    """``auth`` with the canonical name of each ``author``."""
    return auth.join(resolve_names(auth, aliases).select("author", "canonical"), "author")


def canonical_lists(papers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each line's author string rebuilt from canonical names, in list order."""
    auth = canonical_authorships(papers, aliases)
    rebuilt = auth.groupBy("row_pos").agg(
        F.collect_list(F.struct("author_pos", "canonical")).alias("_items"))
    lines = distinct_lines(papers).select("row_pos", "owner")
    return (lines.join(rebuilt, "row_pos", "left")
            .select("row_pos", "owner",
                    F.coalesce(join_in_order(F.col("_items"), "author_pos", "canonical"),
                               F.lit("")).alias("authors"),
                    F.coalesce(F.size("_items"), F.lit(0)).cast("int").alias("author_count")))


def line_authors(auth: DataFrame) -> DataFrame:
    """Distinct authors of each line, equal-ignoring-case names merged to their first spelling."""
    return (auth.withColumn("_key", F.lower("canonical"))
            .groupBy("row_pos", "_key")
            .agg(F.min_by("canonical", "author_pos").alias("name"),
                 F.min("author_pos").alias("author_pos"),
                 F.first("citations").alias("citations")))


def pairs_per_line(names: DataFrame, extra: list[str]) -> DataFrame:
    """Unordered pairs of the distinct ``name`` values of each line, smaller name first."""
    grouped = names.groupBy("row_pos", *extra).agg(
        F.sort_array(F.collect_set("name")).alias("_names"))
    return (grouped.select("row_pos", *extra,
                           F.explode(unordered_pairs(F.col("_names"), "name_a", "name_b")).alias("_p"))
            .select("row_pos", *extra, "_p.name_a", "_p.name_b"))


def author_pairs(papers: DataFrame, aliases: DataFrame) -> DataFrame:
    """All unordered pairs of distinct co-authors on each line, with the line's citations."""
    names = line_authors(canonical_authorships(papers, aliases))
    return pairs_per_line(names, ["citations"]).select("row_pos", "name_a", "name_b", "citations")


# ---------------------------------------------------------------------------
# Jobs over a dataset folder
# ---------------------------------------------------------------------------

def split_author_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One row per author occurrence of each paper line, numbered from 0."""
    return authorships(read_table(spark, folder, "profile_papers"))


def normalize_author_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct author spelling with its normalised form."""
    return normalized_names(authorships(read_table(spark, folder, "profile_papers")))


def load_alias_table(spark: SparkSession, folder: str) -> DataFrame:
    """The alias lookup in force."""
    return alias_table(read_table(spark, folder, "name_aliases"))


def resolve_author_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct author spelling mapped to its canonical name."""
    auth = authorships(read_table(spark, folder, "profile_papers"))
    return resolve_names(auth, read_table(spark, folder, "name_aliases"))


def canonical_author_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each paper line's author string rebuilt from canonical names."""
    return canonical_lists(read_table(spark, folder, "profile_papers"),
                           read_table(spark, folder, "name_aliases"))


def paper_author_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """All unordered co-author pairs of each paper line."""
    return author_pairs(read_table(spark, folder, "profile_papers"),
                        read_table(spark, folder, "name_aliases"))
