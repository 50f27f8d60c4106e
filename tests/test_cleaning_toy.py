"""Hand-worked cases for cleaning counts, owner repair, the paper catalogue, experts and named graphs.

All names and records are invented for the tests.
"""

import pytest

from scholarweave.plans import keywords, reports
from scholarweave.sources.graph_files import write_named_graph
from scholarweave.sources.tables import SCHEMAS


@pytest.fixture
def table(spark):
    """Rows of a stored table from the given fields; all other columns are NULL."""
    def make(name, *rows):
        columns = SCHEMAS[name].names
        return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], SCHEMAS[name])
    return make


def roster(table, *names):
    return table("faculty_roster", *({"roster_pos": i, "researcher": n} for i, n in enumerate(names)))


def test_every_cleaning_rule_reports_what_it_leaves(table):
    good = {"owner_name": "Ada Quill", "date": "2020", "citation": "4", "publisher": "P"}
    articles = table("scraped_articles", good, good, good | {"owner_name": None}, good | {"date": "2031"},
                     good | {"citation": "x"}, good | {"publisher": None})
    records = table("repository_records", {"title": "T", "research_name": "Ada"}, {"research_name": "Ada"}, {"title": "T"})
    people = roster(table, "Ada Quill ", "Ada Quill")
    found = reports.cleaning_shapes(articles, people, records, table("scholar_whitelist", {"researcher": "Ada"}))
    assert [tuple(r) for r in found.orderBy("source", "step").collect()] == [
        ("repository_records", "raw", 0, 3, 0, 23), ("repository_records", "title", 1, 2, 1, 23),
        ("repository_records", "researcher", 2, 1, 1, 23), ("scraped_articles", "raw", 0, 6, 0, 8),
        ("scraped_articles", "owner", 1, 5, 1, 8), ("scraped_articles", "date", 2, 4, 1, 8),
        ("scraped_articles", "citation", 3, 3, 1, 8), ("scraped_articles", "publisher", 4, 2, 1, 8)]
    assert reports.clean_scrape(articles, people).count() == 2


def test_an_author_list_becomes_its_only_member(table):
    owners = ["Cy Roe, Ada Quill, Di Fenn", "Ada Quill, Eve Moss", "Ada Quill ", None, "junk", "Ada Quill, Ada Quill"]
    articles = table("scraped_articles", *({"owner_name": o} for o in owners))
    people = roster(table, " Ada Quill", "Eve Moss")
    found = reports.repair_owners(articles, people)
    assert {r.old_owner: (r.owner_name, r.replaced) for r in found.collect()} == {
        owners[0]: ("Ada Quill", True), owners[5]: ("Ada Quill", True)} | {o: (o, False) for o in owners[1:5]}
    assert reports.repair_owners(found.select(*articles.columns), people).where("replaced").count() == 0


def test_a_paper_on_two_lists_is_one_record(table):
    ada = {"source_file": "ada", "row_pos": 1, "title": "Graph Study ", "author_list": "Ada Quill", "citations": 4, "year": 2021}
    ben = {"source_file": "ben", "row_pos": 2, "title": "GRAPH STUDY", "author_list": "", "citations": 7, "year": 2020, "venue": "V"}
    papers = table("profile_papers", ada, ada, ben, {"row_pos": 3, "title": "Alone", "year": 1900})
    found = reports.paper_records(papers, table("name_aliases"), table("repository_records", {"title": "graph study"}))
    assert [tuple(r) for r in found.orderBy("paper").collect()] == [
        ("alone", "Alone", "", 0, None, None, None, False),
        ("graph study", "Graph Study", "Ada Quill", 2, 7, 2020, "V", True)]


def test_experts_are_ranked_by_records(spark, table, tmp_path):
    record = {"research_name": "Ada", "keywords": "graphs; joins", "year": "2020"}
    table("repository_records", record | {"id_code": 1}, record | {"id_code": 2, "keywords": "graphs", "year": None},
          record | {"id_code": 3, "research_name": "Ben "}, record | {"id_code": 4, "research_name": "junk"}
          ).write.parquet(f"{tmp_path}/records")
    found = keywords.experts(spark.read.parquet(f"{tmp_path}/records"), roster(table, "Ben", "Ada"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("graphs", 0, "Ben", 1, 2020, 2), ("graphs", 1, "Ada", 2, 2020, 1),
        ("joins", 0, "Ben", 1, 2020, 1), ("joins", 1, "Ada", 1, 2020, 2)]


def test_a_name_on_two_vertices_does_not_multiply_edges(spark, tmp_path):
    vertices = spark.createDataFrame([("Ada", "Unkown"), ("Ada", "Professor"), ("Eve", "Unkown")], "unique_author string, job_title string")
    edges = spark.createDataFrame([("Ada", "Eve", "2", "4"), ("Ada", "Ada", "1", "Unkown"), ("Ada", "eve", "1", "1")],
                                  "name1 string, name2 string, papers string, citations string")
    write_named_graph(vertices, edges, f"{tmp_path}/out")
    rows = lambda name: sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/{name}").collect())
    assert rows("edges") == [("Ada", "Ada", 1, None, None), ("Ada", "Eve", 2, 4, 4.0)]
    assert rows("vertices") == [("Ada", "Professor"), ("Eve", "Unkown")]
    assert rows("duplicate_names") == [("Ada", "Professor", 2)] and len(rows("rejected_edges")) == 1
