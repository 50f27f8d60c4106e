"""Streaming jobs resume after a stop without loss or double counting.

The input arrives as two files; the job runs after the first and again after the second,
and the final tables equal a batch computation over all rows.
"""

import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from scholarweave.sources.tables import SCHEMAS
from scholarweave.streaming import repository as repo_streams


def record(id_code, deposited, keywords, title="t"):
    row = {f.name: None for f in SCHEMAS["repository_records"].fields}
    row.update(research_name="R", title=title, id_code=id_code, deposited_on=deposited,
               keywords=keywords)
    return tuple(row[f.name] for f in SCHEMAS["repository_records"].fields)


def write_part(spark, folder, name, rows, part):
    df = spark.createDataFrame(rows, SCHEMAS[name])
    path = os.path.join(folder, f"{name}-{part}")
    df.coalesce(1).write.parquet(path)
    # Stream sources pick files named like the table.
    src = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    os.rename(os.path.join(path, src), os.path.join(folder, f"{name}{part}.parquet"))


def test_repository_upsert_and_keyword_months_resume(spark):
    inbox = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    d = dt.datetime
    first = [record(1, d(2020, 1, 5), "graphs; spark"), record(2, d(2020, 2, 1), "graphs"),
             record(1, d(2020, 3, 1), "spark; ranking")]
    second = [record(1, d(2020, 2, 1), "late; ignored"),  # late version: never wins
              record(2, d(2020, 2, 1), "graphs; tie", title="t2"),  # tie: later row wins
              record(3, d(2021, 6, 9), None)]
    write_part(spark, inbox, "repository_records", first, 1)
    repo_streams.keyword_month_table(spark, inbox, out)
    write_part(spark, inbox, "repository_records", second, 2)
    counts = repo_streams.keyword_month_table(spark, inbox, out)
    table = repo_streams.upsert_table(spark, inbox, out)
    cur = {r.id_code: (r.keywords, r.versions, r.title) for r in table.collect()}
    assert cur == {1: ("spark; ranking", 3, "t"), 2: ("graphs; tie", 2, "t2"), 3: (None, 1, "t")}
    got = {(r.month.month, r.keyword): r.records for r in counts.collect()}
    assert got == {(3, "spark"): 1, (3, "ranking"): 1, (2, "graphs"): 1, (2, "tie"): 1}
