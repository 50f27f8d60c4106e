"""Batch jobs for spark-submit: graph metrics on given vertex and edge files.

    spark-submit scholarweave/jobs.py degree --vertices V --edges E --out OUT
    spark-submit scholarweave/jobs.py pagerank --vertices V --edges E --out OUT
    spark-submit scholarweave/jobs.py clustering --vertices V --edges E --out OUT
    spark-submit scholarweave/jobs.py build-graph --data FOLDER --out OUT
    spark-submit scholarweave/jobs.py keyword-communities --data FOLDER --out OUT

Vertex and edge files (Parquet, or CSV ending in .csv) are read with declared schemas.
Every metric is written for the full graph and for the members-only graph, joined to the
vertices' names and titles.  The checkpoint folder comes from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import os
import shutil
import sys
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)    # spark-submit only adds the folder of this file

from scholarweave.operators.centrality import degrees, pagerank
from scholarweave.operators.triangles import clustering_table
from scholarweave.session import build_session
from scholarweave.sources.files import read_files, write_table
from scholarweave.sources.graph_files import author_graph, members_only


def _named(g, metric: DataFrame) -> DataFrame:
    return g.vertices.select("id", "name", "job_title").join(metric, "id")


def run_metric(spark: SparkSession, metric: str, vertices: str, edges: str, out: str) -> None:
    g = author_graph(read_files(spark, vertices, "author_vertices"),
                     read_files(spark, edges, "coauthor_edges"))
    compute = {
        "degree": degrees,
        "pagerank": lambda graph: pagerank(graph, tol=1e-4),
        "clustering": lambda graph: clustering_table(graph).select(
            "id", "triangles", F.col("as_stored").alias("clustering"),
            F.col("undirected").alias("clustering_undirected")),
    }[metric]
    for label, graph in (("full", g), ("members", members_only(g))):
        write_table(_named(graph, compute(graph)), f"{out}/{metric}/{label}")
    if metric == "clustering":
        for label, graph in (("full", g), ("members", members_only(g))):
            avg = clustering_table(graph).agg(F.avg("as_stored").alias("as_stored"),
                                              F.avg("undirected").alias("undirected"))
            write_table(avg, f"{out}/average_clustering/{label}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["degree", "pagerank", "clustering", "build-graph",
                                        "keyword-communities"])
    parser.add_argument("--vertices")
    parser.add_argument("--edges")
    parser.add_argument("--data", help="folder holding the input tables")
    parser.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = build_session()
    package = os.path.join(tempfile.mkdtemp(prefix="scholarweave-"), "scholarweave")
    spark.sparkContext.addPyFile(shutil.make_archive(package, "zip", ROOT, "scholarweave"))
    if args.job in ("degree", "pagerank", "clustering"):
        run_metric(spark, args.job, args.vertices, args.edges, args.out)
    elif args.job == "build-graph":
        from scholarweave.plans.collaboration import build_and_write_graph
        build_and_write_graph(spark, args.data, args.out)
    else:
        from scholarweave.plans import keywords
        from scholarweave.sources.tables import read_table
        g = keywords.build_keyword_graph(read_table(spark, args.data, "repository_records"),
                                         f"{args.out}/keyword_graph")
        write_table(keywords.communities(g), f"{args.out}/communities")
    spark.stop()


if __name__ == "__main__":
    main()
