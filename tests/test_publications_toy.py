"""Name handling and the co-authorship graph build on a hand-worked toy roster.

All names are invented for the tests.
"""

import pytest
from pyspark.sql import functions as F

from scholarweave.functions.names import normalize_name, ratio_of
from scholarweave.plans import authorship, keywords
from scholarweave.sources.tables import SCHEMAS


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


@pytest.fixture(scope="module")
def toy(spark):
    roster = table(spark, "faculty_roster", [
        (0, "Ada Quill", "u0", None, None, "Professor"),
        (1, "Ben McRae ", "u1", None, None, "Lecturer"),
        (2, "Cy Dunne", "u2", None, None, "Lecturer"),
    ])
    aliases = table(spark, "name_aliases", [(0, "A Quill", "Ada Quill")])
    papers = table(spark, "profile_papers", [
        ("Ada Quill", "Ada_Quill.csv", 0, "P1", "ADA QUILL, Ben Mcrae, Eve O'Hara", None, 10, 2020),
        ("Ada Quill", "Ada_Quill.csv", 1, "P2", "A Quill, eve o’hara, Finn Lo-Wu", None, 4, 2021),
        ("Ben McRae", "Ben_McRae.csv", 2, "P1", "Ada Quill, Ben McRae, Eve O’Hara", None, 10, 2020),
        ("Ben McRae", "Ben_McRae.csv", 3, "P3", "Ben McRae, Finn Lo-Wu, Eve O’Hara, Finn Lo-Wu",
         None, 1, 2019),
        # An exact repeat of a line, as the lists sometimes hold.
        ("Ben McRae", "Ben_McRae.csv", 3, "P3", "Ben McRae, Finn Lo-Wu, Eve O’Hara, Finn Lo-Wu",
         None, 1, 2019),
    ])
    return roster, aliases, papers


def test_normalize_examples(spark):
    df = spark.createDataFrame([("eve o’hara",), ("Ben Mcrae",), ("ADA QUILL",), (" jean-luc d'arc\n",),
                                ("Mc",), ("x.y",)], "a string")
    got = [r[0] for r in df.select(normalize_name("a")).collect()]
    assert got == ["Eve O’Hara", "Ben McRae", "Ada Quill", "Jean-Luc D’Arc", "Mc", "X.Y"]
    again = df.select(normalize_name(normalize_name("a"))).collect()
    assert [r[0] for r in again] == got


def test_ratio_examples():
    assert ratio_of("ann oneil", "anne oneil") == 95
    assert ratio_of("maria lopez", "mario lopez") == 91
    assert ratio_of("jo li", "jo lu") == 80


def test_split_keeps_positions_and_drops_empty(spark):
    papers = table(spark, "profile_papers", [
        ("O", "O.csv", 7, "T", " A B , , C\n, A B", None, None, None)])
    rows = authorship.authorships(papers).orderBy("author_pos").collect()
    assert [(r.author_pos, r.author) for r in rows] == [(0, "A B"), (2, "C"), (3, "A B")]


def test_alias_table_latest_row_wins(spark):
    aliases = table(spark, "name_aliases", [(0, " J Roe ", "Jan Roe"), (1, "J Roe", "Jo Roe "),
                                            (2, "Kim Ng", "Kim Ng")])
    got = {r.alias: (r.author, r.row_pos) for r in authorship.alias_table(aliases).collect()}
    assert got == {"J Roe": ("Jo Roe", 1), "Kim Ng": ("Kim Ng", 2)}


def test_keyword_graph(spark):
    records = spark.createDataFrame(
        [("a", "graphs; spark;"), ("b", "spark;graphs; ranking"), ("c", None), ("a", "graphs; spark;")],
        "title string, keywords string")
    g = keywords.build_keyword_graph(records)
    assert {(r.id, r.keyword, r.records) for r in g.vertices.collect()} == {
        (0, "graphs", 2), (1, "ranking", 1), (2, "spark", 2)}
    assert {(r.src, r.dst, r.weight) for r in g.edges.collect()} == {
        (0, 1, 1.0), (0, 2, 2.0), (1, 2, 1.0)}
