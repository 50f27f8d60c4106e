"""Hand-worked cases for components, citation impact, keyword trends, stored reports and batch jobs.

All names and records are invented for the tests.
"""

import datetime as dt
import os
import subprocess
import sys

import pandas as pd
from scholarweave.operators.components import connected_components
from scholarweave.plans import graph_metrics, keywords
from scholarweave.sources.graph_files import author_graph
from scholarweave.sources.tables import SCHEMAS
from scholarweave.streaming import repository as repository_streams

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def write_graph(spark, folder):
    names = [(0, "Ada", "Lecturer"), (1, "Eve", "Unkown"), (2, "Cy", "Professor"), (3, "ada", "Unkown")]
    spark.createDataFrame(names, SCHEMAS["author_vertices"]).write.parquet(f"{folder}/author_vertices.parquet")
    edges = [(0, 1, 2, 4), (1, 2, 1, None), (0, 9, 1, 1)]
    spark.createDataFrame(edges, SCHEMAS["coauthor_edges"]).write.parquet(f"{folder}/coauthor_edges.parquet")


def test_components_of_a_chain_and_an_island(spark, tmp_path):
    write_graph(spark, tmp_path)
    rows = graph_metrics.collaboration_components(spark, str(tmp_path)).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(0, 0, 3, 0, 1), (1, 0, 3, None, None), (2, 0, 3, 2, 1), (3, 3, 1, None, None)]
    chain = spark.range(1, 60).selectExpr("id", "id - 1 as next").union(spark.sql("select 99L, 99L"))
    found = {r.vertex: r.component for r in connected_components(chain).collect()}
    assert found == {i: 0 for i in range(60)} | {99: 99}


def test_loading_a_graph_stores_what_was_odd(spark, tmp_path):
    write_graph(spark, tmp_path)
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    g = author_graph(read("author_vertices.parquet"), read("coauthor_edges.parquet"))
    graph_metrics.write_author_graph(g, f"{tmp_path}/out")
    assert read("out/edges").count() == 2 and read("out/rejected_edges").count() == 1
    assert [(r.first_id, r.last_id) for r in read("out/duplicate_names").collect()] == [(0, 3)]


def record(id_code, deposited, year, terms):
    row = {f.name: None for f in SCHEMAS["repository_records"].fields}
    row |= {"research_name": "R", "id_code": id_code, "deposited_on": deposited, "year": year, "keywords": terms}
    return tuple(row.values())


def test_keyword_trend_and_streams_read_folders_of_part_files(spark, tmp_path):
    day = dt.datetime
    rows = [record(1, day(2020, 1, 5), "2019", "a; b"), record(1, day(2020, 3, 1), " 2020", "b; b;c"),
            record(2, day(2020, 2, 1), "n.d.", "b"), record(3, day(2020, 2, 1), "2020", None)]
    stored = f"{tmp_path}/repository_records.parquet"
    spark.createDataFrame(rows, SCHEMAS["repository_records"]).repartition(3).write.parquet(stored)
    found = keywords.keyword_trend(spark.read.parquet(stored)).collect()
    assert {(r.year, r.keyword): r.records for r in found} == {(2020, "b"): 1, (2020, "c"): 1, (None, "b"): 1}
    current = repository_streams.upsert_table(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert {r.id_code: r.versions for r in current} == {1: 2, 2: 1, 3: 1}


def test_degree_job_runs_from_another_folder(tmp_path):
    pd.DataFrame({"id": [0, 1], "unique_author": ["Ada", "Cy"], "job_title": ["Lecturer", "Unkown"]}).to_parquet(
        tmp_path / "v.parquet")
    pd.DataFrame({"name1": [0], "name2": [1], "total_paper_count": [1], "total_citations_achieved": [2]}).to_parquet(
        tmp_path / "e.parquet")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {
        "PYSPARK_SUBMIT_ARGS": f"--master local[2] --conf spark.checkpoint.dir={tmp_path}/shared pyspark-shell"}
    job = [sys.executable, f"{ROOT}/scholarweave/jobs.py", "degree", "--vertices", "v.parquet", "--edges", "e.parquet",
           "--out", "out"]
    done = subprocess.run(job, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=170)
    assert done.returncode == 0, done.stderr[-2000:]
    assert sorted(pd.read_parquet(tmp_path / "out/degree/full")["degree"]) == [1, 1]
