"""CSV inputs: multi-line fields and doubled quotes survive a round trip (invented rows)."""

import os
import tempfile

from scholarweave.jobs import run_metric
from scholarweave.sources.files import read_csv, write_table
from scholarweave.sources.tables import SCHEMAS


def test_csv_round_trip_keeps_multiline_and_quotes(spark):
    rows = [(1, 'Line one\nline two', 'He said ""hi""'), (2, "plain", None)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    write_table(df, out, "csv")
    back = read_csv(spark, out, df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == rows


def test_metric_job_writes_named_results(spark):
    folder = tempfile.mkdtemp(prefix="job-")
    v = spark.createDataFrame([(0, "A", "Lecturer"), (1, "B", "Unkown"), (2, "C", "Professor")],
                              SCHEMAS["author_vertices"])
    e = spark.createDataFrame([(0, 1, 1, 2), (0, 2, 1, None), (2, 9, 1, 1)], SCHEMAS["coauthor_edges"])
    v.write.parquet(f"{folder}/v")
    e.write.parquet(f"{folder}/e")
    run_metric(spark, "degree", f"{folder}/v", f"{folder}/e", f"{folder}/out")
    full = {r.name: r.degree for r in spark.read.parquet(f"{folder}/out/degree/full").collect()}
    members = {r.name: r.degree for r in spark.read.parquet(f"{folder}/out/degree/members").collect()}
    assert full == {"A": 2, "B": 1, "C": 1}
    assert members == {"A": 1, "C": 1}
