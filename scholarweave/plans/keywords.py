"""The keyword co-occurrence graph of repository records and its communities.

A record is a distinct (title, keywords) pair, so a paper deposited twice counts once.
Keywords are split on ';' only, stripped, kept in their case and counted once per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.lists import unordered_pairs
from ..functions.text import split_keywords, strip
from ..operators.communities import label_propagation, modularity_frame
from ..operators.graph import Graph
from ..operators.ids import assign_dense_ids
from ..session import scratch_path
from ..sources.tables import read_table

LPA_STEPS = 10


def keyword_records(records: DataFrame) -> DataFrame:
    """Distinct (title, keywords) records with their sorted, distinct ``terms``."""
    recs = (records.filter(F.col("keywords").isNotNull())
            .select("title", "keywords").distinct())
    return recs.withColumn("terms", F.sort_array(split_keywords("keywords")))


def keyword_vertices(recs: DataFrame) -> DataFrame:
    """Distinct terms with dense ids in code-point order and their record counts."""
    terms = recs.select(F.explode("terms").alias("keyword"))
    counts = terms.groupBy("keyword").agg(F.count("*").alias("records"))
    return assign_dense_ids(counts, "keyword").select("id", "keyword", "records")


def keyword_edges(recs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Term pairs sharing a record, smaller id first, weighted by the shared record count.

    Pairs are counted on the terms themselves and encoded afterwards; ids follow term
    order, so the smaller term has the smaller id.
    """
    pairs = recs.select(F.explode(unordered_pairs(F.col("terms"), "a", "b")).alias("p"))
    counts = pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(
        F.count("*").cast("double").alias("weight"))
    ids = vertices.select("id", "keyword")
    return (counts.join(ids.select(F.col("keyword").alias("a"), F.col("id").alias("src")), "a")
            .join(ids.select(F.col("keyword").alias("b"), F.col("id").alias("dst")), "b")
            .select("src", "dst", "weight"))


def build_keyword_graph(records: DataFrame, out_dir: str | None = None) -> Graph:
    """Keyword vertices and edges; written to ``out_dir`` and read back when it is given."""
    recs = keyword_records(records)
    vertices = keyword_vertices(recs)
    edges = keyword_edges(recs, vertices)
    if out_dir:
        spark = records.sparkSession
        vertices.write.mode("overwrite").parquet(f"{out_dir}/vertices")
        edges.write.mode("overwrite").parquet(f"{out_dir}/edges")
        vertices = spark.read.parquet(f"{out_dir}/vertices")
        edges = spark.read.parquet(f"{out_dir}/edges")
    return Graph(vertices, edges)


def communities(g: Graph, steps: int = LPA_STEPS) -> DataFrame:
    """``id, keyword, community`` after label propagation."""
    labels = label_propagation(g, steps)
    return (g.vertices.select("id", "keyword").join(labels, "id")
            .select("id", "keyword", F.col("label").alias("community")))


def community_summary(g: Graph, comms: DataFrame, recs: DataFrame) -> DataFrame:
    """Size, record reach and inner weight of each label-propagation community."""
    sizes = comms.groupBy("community").agg(F.count("*").alias("keywords"))
    names = g.vertices.select(F.col("id").alias("community"), F.col("keyword").alias("label_keyword"))
    term_comm = comms.select("keyword", "community")
    reach = (recs.select("title", "keywords", F.explode("terms").alias("keyword"))
             .join(term_comm, "keyword")
             .select("community", "title", "keywords").distinct()
             .groupBy("community").agg(F.count("*").alias("records")))
    c = comms.select("id", "community")
    inner = (g.edges.join(c.withColumnRenamed("id", "src").withColumnRenamed("community", "_cs"), "src")
             .join(c.withColumnRenamed("id", "dst").withColumnRenamed("community", "_cd"), "dst")
             .filter(F.col("_cs") == F.col("_cd"))
             .groupBy(F.col("_cs").alias("community")).agg(F.sum("weight").alias("inner_weight")))
    return (sizes.join(names, "community", "left").join(reach, "community", "left")
            .join(inner, "community", "left")
            .select("community", "label_keyword", "keywords",
                    F.coalesce("records", F.lit(0)).alias("records"),
                    F.coalesce("inner_weight", F.lit(0.0)).alias("inner_weight")))


# ---------------------------------------------------------------------------
# Jobs over a dataset folder
# ---------------------------------------------------------------------------

def _graph(spark: SparkSession, folder: str, write: bool = False) -> Graph:
    out = scratch_path(spark, "keyword-graph") if write else None
    return build_keyword_graph(read_table(spark, folder, "repository_records"), out)


def keyword_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct repository keywords with dense ids (written, then read back)."""
    return _graph(spark, folder, write=True).vertices


def keyword_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword co-occurrence edges (written, then read back)."""
    return _graph(spark, folder, write=True).edges


def keyword_label_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword communities after ten rounds of label propagation."""
    return communities(_graph(spark, folder, write=True))


def keyword_partition_modularity(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted modularity of the label-propagation communities."""
    g = _graph(spark, folder, write=True)
    comms = communities(g).select("id", "community")
    return modularity_frame(g.edges, comms, "weight")


def keyword_community_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size and strength of each keyword community."""
    records = read_table(spark, folder, "repository_records")
    g = build_keyword_graph(records, scratch_path(spark, "keyword-graph"))
    return community_summary(g, communities(g), keyword_records(records))


def current_terms(records: DataFrame) -> DataFrame:
    """``id_code, research_name, year, keyword`` of each record's latest deposit."""
    arrived = F.struct("deposited_on", "_metadata.file_modification_time", "_metadata.file_name", "_metadata.row_index")
    current = records.groupBy("id_code").agg(
        F.max_by(F.struct("research_name", "year", "keywords"), arrived).alias("now"))
    year = strip("now.year")
    return current.select("id_code", "now.research_name",
                          F.when(year.rlike("^[0-9]{4}$"), year).try_cast("int").alias("year"),
                          F.explode(split_keywords("now.keywords")).alias("keyword"))


def keyword_trend(records: DataFrame) -> DataFrame:
    """Records per publication year and keyword; only each record's latest deposit counts."""
    return current_terms(records).groupBy("year", "keyword").agg(F.count("*").alias("records"))


def experts(records: DataFrame, roster: DataFrame) -> DataFrame:
    """Members per keyword, those with the most records first; ties go by roster position."""
    members = roster.select("roster_pos", strip("researcher").alias("researcher"))
    terms = current_terms(records).where("id_code is not null")
    found = (terms.join(members, strip("research_name") == F.col("researcher"))
             .groupBy("keyword", "roster_pos", "researcher")
             .agg(F.count("*").alias("records"), F.max("year").alias("last_year")))
    # A keyword has at most one row per member here.
    order = Window.partitionBy("keyword").orderBy(F.desc("records"), "roster_pos")
    return found.withColumn("rank", F.row_number().over(order))


def keyword_trend_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Which repository topics rise and fall from one publication year to the next."""
    return keyword_trend(read_table(spark, folder, "repository_records"))


def keyword_experts(spark: SparkSession, folder: str) -> DataFrame:
    """Who knows what: the members with records on each repository keyword, ranked."""
    return experts(read_table(spark, folder, "repository_records"), read_table(spark, folder, "faculty_roster"))
