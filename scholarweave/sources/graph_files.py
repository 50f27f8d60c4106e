"""Loading stored graphs: the id-keyed vertex/edge files and name-keyed edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_count
from ..operators.graph import Graph, bind, edge_weight
from ..operators.iterate import materialize
from .tables import read_table

EXTERNAL_TITLE = "Unkown"  # the vertex file's mark of a non-member, spelt as stored


class DuplicateVertexError(ValueError):
    """A vertex id (or a name, for name-keyed graphs) occurs more than once."""


def check_unique(df: DataFrame, key: str) -> None:
    """Raise ``DuplicateVertexError`` if ``key`` repeats in ``df``."""
    dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateVertexError(f"{key} {dup[0][key]!r} occurs {dup[0]['count']} times")


def author_graph(vertices: DataFrame, edges: DataFrame, check: bool = True) -> Graph:
    """Bind the vertex file (id, unique_author, job_title) and edge file (name1, name2, ...).

    Edges to unknown ids are set aside in ``Graph.rejected_edges``; direction, parallel
    edges, reversed pairs and self-loops are kept as stored.
    """
    if check:
        check_unique(vertices, "id")
    v = vertices.select("id", F.col("unique_author").alias("name"), "job_title",
                        (F.col("job_title") != F.lit(EXTERNAL_TITLE)).alias("is_member"))
    e = edges.select(F.col("name1").alias("src"), F.col("name2").alias("dst"),
                     F.col("total_paper_count").alias("papers"),
                     F.col("total_citations_achieved").alias("citations"))
    return bind(v, e.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()))


def load_author_graph(spark: SparkSession, folder: str, check: bool = True) -> Graph:
    """The stored co-authorship graph of a dataset folder."""
    return author_graph(read_table(spark, folder, "author_vertices"),
                        read_table(spark, folder, "coauthor_edges"), check)


def members_only(g: Graph) -> Graph:
    """The subgraph induced by roster members (title other than the external mark)."""
    return g.subgraph(F.col("is_member"))


def duplicate_names(vertices: DataFrame) -> DataFrame:
    """Names held by more than one vertex, exactly or ignoring case."""
    key = F.lower(F.col("name"))
    return (vertices.groupBy(key.alias("name_key"))
            .agg(F.count("*").alias("vertices"), F.countDistinct("name").alias("spellings"),
                 F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .filter(F.col("vertices") > 1))


def write_named_graph(vertices: DataFrame, edges: DataFrame, out: str) -> None:
    """Store a graph whose files name authors: ``edges``, and beside them what was odd.

    ``vertices`` has unique_author and job_title, ``edges`` has name1, name2, papers and
    citations as text, with words such as 'Unkown' for missing counts.  A name on several
    vertices is one author, with a member's title if it has one, and is listed in
    ``duplicate_names``; edges with an end that no vertex names go to ``rejected_edges``.
    """
    title = F.col("job_title")
    people = vertices.where("unique_author is not null").groupBy("unique_author").agg(
        F.coalesce(F.min(F.when(title != EXTERNAL_TITLE, title)), F.min(title)).alias("job_title"),
        F.count("*").alias("vertices"))
    people.drop("vertices").write.parquet(f"{out}/vertices")
    people.where("vertices > 1").write.parquet(f"{out}/duplicate_names")
    first, second = people.select(F.col("unique_author").alias("_1")), people.select(F.col("unique_author").alias("_2"))
    papers, citations = parse_count("papers"), parse_count("citations")
    checked = edges.join(first, F.col("name1") == F.col("_1"), "left").join(second, F.col("name2") == F.col("_2"), "left")
    checked = materialize(checked.select(
        "name1", "name2", papers.alias("papers"), citations.alias("citations"),
        edge_weight(papers, citations).alias("weight"), (F.col("_1").isNotNull() & F.col("_2").isNotNull()).alias("_known")))
    checked.where("_known").drop("_known").write.parquet(f"{out}/edges")
    checked.where("not _known").drop("_known").write.parquet(f"{out}/rejected_edges")
