"""Folders of CSV files with different headers; names and papers are made up."""

import tempfile

from scholarweave.plans.publication_lists import load_lists
from scholarweave.sources.tables import SCHEMAS

FILES = {
    "Ann_Lee.csv": 'title,owner,row_pos\n"Two\nlines, ""quoted""",ANN LEE,1\n" padded ",Ann,2\n',
    "Eve_O%27Hara.csv": 'row_pos,year,title,note\n3,2020,"",x\n3,2020,"",x\n4,,,\n',
    "Odd [1] {a}+b.csv": "title,row_pos\nlost,5\n",
    "Bo_Li.csv": "title,row_pos\n",
}


def test_files_are_united_by_column_name(spark):
    folder = tempfile.mkdtemp(prefix="lists-")
    for name, text in FILES.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    people = [(0, "Eve O'Hara "), (1, " Ann Lee"), (2, "Ann Lee"), (3, "No One")]
    roster = spark.createDataFrame([(*p, None, None, None, None) for p in people], SCHEMAS["faculty_roster"])
    out = tempfile.mkdtemp(prefix="lists-out-") + "/tables"
    load_lists(spark, folder, roster, out)
    rows = spark.read.parquet(f"{out}/publications")
    assert rows.columns == ["roster_pos", "source_file", "owner", "row_pos", "title", "author_list", "venue", "citations", "year"]
    found = sorted((r.roster_pos, r.row_pos, r.source_file, r.owner, r.title, r.year) for r in rows.collect())
    ann = [(1, "Ann_Lee.csv", "ANN LEE", 'Two\nlines, "quoted"', None), (2, "Ann_Lee.csv", "Ann", " padded ", None)]
    eve = [(0, 3, "Eve_O%27Hara.csv", None, "", 2020)] * 2 + [(0, 4, "Eve_O%27Hara.csv", None, None, None)]
    assert found == eve + [(1, *r) for r in ann] + [(2, *r) for r in ann]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/files_without_member").collect()] == [("Odd [1] {a}+b.csv", 1)]
    assert [r.roster_pos for r in spark.read.parquet(f"{out}/members_without_file").collect()] == [3]
