"""Researcher metrics on the stored co-authorship graph.

Each job loads the vertex and edge files (``author_vertices``, ``coauthor_edges``) as a
``Graph`` and returns one result table.  The "as stored" variants follow the edge direction
of the file, in which a collaboration is stored once, smaller id first; the undirected
variants take every edge both ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.centrality import degrees, pagerank
from ..operators.communities import louvain
from ..operators.graph import Graph, drop_isolated, merge_undirected, neighbors, symmetrize
from ..operators.paths import betweenness, neighborhoods, two_hop_counts
from ..operators.paths import sampled_betweenness as estimate_betweenness
from ..operators.ranking import top_k
from ..operators.components import connected_components
from ..operators.iterate import materialize
from ..operators.triangles import clustering_table
from ..session import scratch_path
from ..sources.graph_files import duplicate_names, load_author_graph as _load, members_only
from ..sources.tables import read_table

PAGERANK_TOL = 1e-4  # the original stopping rule; within 1e-4 relative of the fixed point here


def title_codes(vertices: DataFrame) -> DataFrame:
    """0-based code per job title in order of first appearance (smallest id)."""
    from pyspark.sql import Window
    firsts = vertices.groupBy("job_title").agg(F.min("id").alias("first_id"),
                                               F.count("*").alias("vertices"))
    # One row per distinct title: a small table, ranked in one window.
    return firsts.select("job_title",
                         (F.row_number().over(Window.orderBy("first_id")) - 1).cast("int").alias("code"),
                         "first_id", "vertices")


def collaborator_counts(g: Graph) -> DataFrame:
    """Distinct collaborators and non-loop paper totals per vertex (0 when none)."""
    collab = neighbors(g).groupBy("id").agg(F.count("*").alias("collaborators"))
    e = g.edges.filter(F.col("src") != F.col("dst"))
    papers = (e.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("papers").alias("p")),
                                         F.struct(F.col("dst").alias("id"), F.col("papers").alias("p"))))
                       .alias("x")).select("x.*")
              .groupBy("id").agg(F.sum("p").alias("papers")))
    return (g.vertices.join(collab, "id", "left").join(papers, "id", "left")
            .fillna(0, ["collaborators", "papers"]))


def metrics_report(g: Graph) -> DataFrame:
    """Name, title, degree, PageRank, triangles and stored-direction clustering per vertex."""
    deg = degrees(g).select("id", "degree")
    rank = pagerank(g, tol=PAGERANK_TOL)
    clus = clustering_table(g).select("id", "triangles", F.col("as_stored").alias("clustering"))
    return (g.vertices.join(deg, "id", "left").join(rank, "id", "left").join(clus, "id", "left")
            .select("id", "name", "job_title", "is_member", "degree", "rank", "triangles",
                    "clustering"))


def triplets(g: Graph) -> DataFrame:
    """One row per edge with both ends' names, title codes and PageRank."""
    codes = title_codes(g.vertices).select("job_title", "code")
    rank = pagerank(g, tol=PAGERANK_TOL)
    attrs = g.vertices.join(codes, "job_title", "left").join(rank, "id", "left").select(
        "id", "name", "code", "rank")
    s = attrs.select(F.col("id").alias("src"), F.col("name").alias("src_name"),
                     F.col("code").alias("src_code"), F.col("rank").alias("src_rank"))
    d = attrs.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"),
                     F.col("code").alias("dst_code"), F.col("rank").alias("dst_rank"))
    return (g.edges.join(s, "src").join(d, "dst")
            .select("src", "dst", "weight", "src_name", "dst_name", "src_code", "dst_code",
                    "src_rank", "dst_rank"))


# ---------------------------------------------------------------------------
# Jobs over a dataset folder
# ---------------------------------------------------------------------------

def _graph(spark: SparkSession, folder: str) -> Graph:
    return _load(spark, folder)


def write_author_graph(g: Graph, out: str) -> None:
    """Store the edges, those set aside for an unknown end, and the names of several vertices."""
    g.edges.write.parquet(f"{out}/edges")
    g.rejected_edges.write.parquet(f"{out}/rejected_edges")
    duplicate_names(g.vertices).write.parquet(f"{out}/duplicate_names")


def load_author_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The kept edge rows of the stored graph, weighted; written with reports on what is odd."""
    out = scratch_path(spark, "author-graph")
    write_author_graph(_graph(spark, folder), out)
    return spark.read.parquet(f"{out}/edges")


def member_subgraph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges whose both ends are roster members, as stored."""
    return members_only(_graph(spark, folder)).edges


def job_title_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric code per job title, in order of first appearance."""
    return title_codes(read_table(spark, folder, "author_vertices"))


def degree_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """In, out and total degree of every vertex."""
    return degrees(_graph(spark, folder))


def member_degree_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Degree of every member inside the members-only graph."""
    return degrees(members_only(_graph(spark, folder)))


def most_connected_authors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty authors with the most distinct collaborators."""
    counts = collaborator_counts(_graph(spark, folder))
    top = top_k(counts, 20, [F.col("collaborators").desc(), F.col("id").asc()])
    return top.select("rank", "id", "name", "job_title", "collaborators", "papers")


def vertex_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered neighbour pairs with their edge multiplicity."""
    return neighbors(_graph(spark, folder))


def merged_undirected_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One edge per unordered pair, copies merged."""
    return merge_undirected(_graph(spark, folder))


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through each vertex."""
    return clustering_table(_graph(spark, folder)).select("id", "triangles")


def local_clustering_as_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Local clustering by the directed formula on edges as stored."""
    return clustering_table(_graph(spark, folder)).select(
        "id", F.col("as_stored").alias("coefficient"))


def local_clustering_undirected(spark: SparkSession, folder: str) -> DataFrame:
    """The usual undirected local clustering coefficient."""
    return clustering_table(_graph(spark, folder)).select(
        "id", F.col("undirected").alias("coefficient"))


def member_local_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles and both coefficients inside the members-only graph."""
    return clustering_table(members_only(_graph(spark, folder))).select(
        "id", "triangles", "as_stored", "undirected")


def average_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Mean local clustering of the full and the members-only graph."""
    g = _graph(spark, folder)
    rows = []
    for name, graph in (("full", g), ("members", members_only(g))):
        rows.append(clustering_table(graph).agg(
            F.lit(name).alias("graph"), F.count("*").alias("vertices"),
            F.avg("as_stored").alias("as_stored"), F.avg("undirected").alias("undirected")))
    return rows[0].unionByName(rows[1])


def pagerank_as_stored(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank with edges in their stored direction."""
    return pagerank(_graph(spark, folder), tol=PAGERANK_TOL)


def pagerank_undirected(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank with every edge also taken in reverse."""
    return pagerank(symmetrize(_graph(spark, folder)), tol=PAGERANK_TOL)


def member_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank inside the members-only graph, edges as stored."""
    return pagerank(members_only(_graph(spark, folder)), tol=PAGERANK_TOL)


def two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Authors reached within one and within two hops."""
    return two_hop_counts(_graph(spark, folder))


def exact_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Exact unweighted betweenness over ordered pairs."""
    return betweenness(_graph(spark, folder))


def k_betweenness_full(spark: SparkSession, folder: str) -> DataFrame:
    """Betweenness over pairs at most 200 hops apart."""
    return betweenness(_graph(spark, folder), k=200)


def k_betweenness_members(spark: SparkSession, folder: str) -> DataFrame:
    """Betweenness over member pairs at most 30 hops apart, inside the members-only graph."""
    return betweenness(members_only(_graph(spark, folder)), k=30)


def member_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Who is within 30 hops of each member in the members-only graph, and through whom."""
    return neighborhoods(members_only(_graph(spark, folder)), k=30)


def louvain_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Louvain communities of the unweighted graph, isolated vertices removed."""
    return louvain(drop_isolated(_graph(spark, folder)))


def weighted_louvain_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Louvain communities with papers + half the citations as weight."""
    return louvain(drop_isolated(_graph(spark, folder)), weight="weight")


def researcher_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-author report of degree, PageRank, triangles and clustering."""
    return materialize(metrics_report(_graph(spark, folder)))


def edge_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Edges with both ends' names, title codes and PageRank."""
    return triplets(_graph(spark, folder))


def top_collaboration_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty strongest merged collaborations by weight."""
    g = _graph(spark, folder)
    merged = merge_undirected(g).filter(F.col("weight").isNotNull())
    top = top_k(merged, 20, [F.col("weight").desc(), F.col("lo").asc(), F.col("hi").asc()])
    names = g.vertices.select("id", "name")
    return (top.join(names.select(F.col("id").alias("lo"), F.col("name").alias("lo_name")), "lo", "left")
            .join(names.select(F.col("id").alias("hi"), F.col("name").alias("hi_name")), "hi", "left")
            .select("rank", "lo", "hi", "lo_name", "hi_name", "papers", "citations", "weight"))


def approx_collaborator_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct collaborators per author."""
    g = _graph(spark, folder)
    e = g.edges.filter(F.col("src") != F.col("dst"))
    both = e.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("n")),
                                      F.struct(F.col("dst").alias("id"), F.col("src").alias("n"))))
                    .alias("x")).select("x.*")
    est = both.groupBy("id").agg(F.approx_count_distinct("n", rsd=0.01).alias("estimate"))
    return g.vertices.select("id").join(est, "id", "left").fillna(0, ["estimate"])


def sampled_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Betweenness estimated from a sample of source vertices."""
    return estimate_betweenness(_graph(spark, folder))


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """The island of collaborators each author belongs to, among all authors and among members."""
    g = _graph(spark, folder)

    def islands(graph: Graph, component: str, size: str) -> DataFrame:
        found = connected_components(graph.edges.select("src", "dst")).withColumnRenamed("vertex", "id")
        named = graph.vertices.select("id").join(found, "id", "left").select(
            "id", F.coalesce("component", "id").alias(component))
        return named.join(named.groupBy(component).agg(F.count("*").alias(size)), component)

    return (islands(g, "component", "size").join(islands(members_only(g), "member_component", "member_size"), "id", "left")
            .select("id", "component", "size", "member_component", "member_size"))
