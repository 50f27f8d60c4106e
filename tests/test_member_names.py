"""Looser name matches and names inside author lists against plain Python; all names are made up."""

import os
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from scholarweave.functions.names import ratio_of
from scholarweave.operators import name_search
from scholarweave.plans.member_names import unlisted_member_papers


def plain_match(a: str, b: str) -> bool:
    if not a or not b:
        return False
    short, long = sorted((a, b), key=len)
    q, words = len(long) / len(short), [x.split() for x in (a, b)]
    if ratio_of(a, b) >= 90:
        return True
    if q < 1.5:
        return (ratio_of(*(" ".join(sorted(w)) for w in words)) >= 95
                or set(words[0]) <= set(words[1]) or set(words[1]) <= set(words[0]))
    return q <= 8 and short in long


def test_matches_equal_the_plain_rule(spark, monkeypatch):
    monkeypatch.setattr(name_search, "NAMES_PER_PASS", 40)
    draw = random.Random(8)
    parts = ["ada", "quill", "quil", "li", "lin", "o", "neill", "maria", "marie", "de", "lopez", "x"]
    left, right = ({" ".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(140)} | {""} for _ in range(2))
    found = name_search.matching_forms(spark.createDataFrame([(x,) for x in left], "a string"),
                                       spark.createDataFrame([(x,) for x in right], "b string")).collect()
    assert len({(r.a, r.b) for r in found}) == len(found)
    assert {(r.a, r.b): r.ratio for r in found} == {(a, b): ratio_of(a, b) for a in left for b in right if plain_match(a, b)}
    assert plain_match("quill ada", "ada quill") and not plain_match("a quill", "ada quill")


def test_names_are_found_anywhere_in_a_text(spark):
    draw = random.Random(1)
    names = ["".join(draw.choices("ab ’", k=draw.randint(0, 4))) for _ in range(60)] + [None]
    texts = ["".join(draw.choices("ab ’c", k=draw.randint(0, 40))) for _ in range(80)] + [None]
    found = name_search.names_in_texts(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string"), "t",
                                       spark.createDataFrame([(n,) for n in names], "n string"), "n")
    assert sorted((r.id, r.found_name) for r in found.collect()) == sorted(
        (i, n) for i, t in enumerate(texts) for n in set(names) if n and t and n in t)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_unlisted_papers_equal_plain_python(spark, data_root, size):
    folder = os.path.join(data_root, size)
    rows, roster = (pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("profile_papers", "faculty_roster"))
    same = lambda text: text.lower().replace("'", "’")
    lines = {r["row_pos"]: r for r in rows}.values()
    own = {(same(r["owner"].strip()), r["title"].strip().lower()) for r in lines}
    expected = defaultdict(lambda: [0, None, False])
    for m in roster:
        name = same(m["researcher"].strip())
        for r in lines:
            paper = r["title"].strip().lower()
            if name and name in same(r["author_list"]) and (name, paper) not in own:
                e = expected[m["roster_pos"], m["researcher"].strip(), paper]
                e[0] += 1
                e[1] = max((c for c in (e[1], r["citations"]) if c is not None), default=None)
                e[2] |= name in [p.strip() for p in re.split(", ", same(r["author_list"]))]
    found = {tuple(r)[:3]: list(r)[3:] for r in unlisted_member_papers(spark, folder).collect()}
    assert found == dict(expected)
