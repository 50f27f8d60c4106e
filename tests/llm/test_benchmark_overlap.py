"""Benchmark passages in texts against plain Python; all texts are made up."""

import random
import re

import pytest

from scholarweave.llm import benchmark_overlap

SCHEMA = "doc_id long, text string, found string, row int"


def plain_words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text))


def plain_hits(text, items, window):
    words, hit, owners = [m[0] for m in plain_words(text)], set(), set()
    for name, item in items:
        item = [m[0] for m in plain_words(item)]
        size = min(window, len(item))
        for at in range(len(item) - size + 1 if size else 0):
            for start in range(len(words) - size + 1):
                if words[start:start + size] == item[at:at + size]:
                    hit |= set(range(start, start + size))
                    owners.add(name)
    return len(words), hit, sorted(owners - {None})


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    items = [(str(i), " ".join(draw.choices("ab", k=draw.randint(1, 14)))) for i in range(4, 30)]
    items = [i for i in items if len(i[1]) > 7]
    items += [("7", "Straße, été!  C d"), (None, "q r s t u v w"), ("blank", " -- "), ("none", None), ("7", "x y z x y z x y")]
    texts = [" ".join(draw.choices("abbc", k=draw.randint(0, 60))) for _ in range(150)]
    texts += ["die STRASSE straße ÉTÉ été c, D", "Q r-s t\nu v w", None, "", " ?! ", "x y z " * 500, "x y z " * 500]
    return items, texts


@pytest.mark.parametrize("part_words", [200_000, 12])
def test_hits_equal_plain_search(spark, rows, monkeypatch, part_words):
    items, texts = rows
    monkeypatch.setattr(benchmark_overlap, "PART_WORDS", part_words)
    docs = spark.createDataFrame([(i, t, "f", 1) for i, t in enumerate(texts)], SCHEMA)
    found = benchmark_overlap.find_overlaps(docs, spark.createDataFrame(items, "item_id string, text string"), 6)
    for r in found.collect():
        text, f = texts[r.row.doc_id], r.found
        n, hit, owners = plain_hits(text, items, 6)
        assert (f.n_words, f["items"]) == (n, owners)
        assert {w for s in f.spans for w in range(s.first, s.last)} == hit
        words = plain_words(text)
        assert [(s.start, s.end) for s in f.spans] == [(words[s.first].start(), words[s.last - 1].end()) for s in f.spans]


def test_passages_are_cut_out(spark, rows):
    clean = "nothing of this is known"
    texts = [clean, f"{clean} so far. Q r s t u v w! {clean}", "q r s t u v w x", None]
    docs = spark.createDataFrame([(i, t, "f", 1) for i, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(1, "q r s t u v w")], "item_id long, text string")
    kept = benchmark_overlap.decontaminate(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: clean, 1: f"{clean} so far. ! {clean}", 3: None}
    assert benchmark_overlap.decontaminate(docs, items.limit(0)).count() == 4
    assert benchmark_overlap.decontaminate(docs.limit(0), items).count() == 0
