"""Phrase mining against plain counting; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from scholarweave.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase int, n int"


def plain_phrases(rows, longest, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(zip(*(words[i:] for i in range(size))))
    out = []
    for lang, found in counts.items():
        chosen = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in chosen.items():
            inside = any(100 * b >= 50 * a for q, b in chosen.items() if len(q) > len(p)
                         and any(q[i:i + len(p)] == p for i in range(len(q))))
            cut = min((1000000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            if not inside:
                l, r = found[p[:cut[1]]], found[p[cut[1]:]]
                ranked.append((-cut[0], -a, " ".join(p).encode(), l, r))
        for rank, (score, a, text, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, text.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest,shard_words", [(3, 2_000_000), (5, 40)])
def test_phrases_equal_plain_counting(spark, monkeypatch, longest, shard_words):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    draw = random.Random(9)
    letters = ["a", "B", "b", "c", "é", "d-e", " ", "  ", "\t", ". ", ",", "\n", "x y z", "\x00"]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choices(letters, k=draw.randint(0, 90)))) for _ in range(200)]
    rows += [("en", None), ("fr", ""), ("", "one two " * 30), (None, "w" * 5000 + " end"), ("en", "of the " * 4000)]
    docs = spark.createDataFrame([(i, lang, text, 1, 1) for i, (lang, text) in enumerate(rows)], SCHEMA).repartition(3)
    found = phrases.mine_phrases(docs, longest=longest, least=4, top=60).collect()
    assert sorted(map(tuple, found)) == plain_phrases(rows, longest, 4, 60)


def test_words_that_equal_a_language_code_stay_apart(spark):
    rows = [("de", "es ist es war es de " * 9), ("es", "de la de es casa de " * 7), (None, "und es und de " * 5)]
    docs = spark.createDataFrame([(i, lang, text, 1, 1) for i, (lang, text) in enumerate(rows)], SCHEMA).coalesce(1)
    found = phrases.mine_phrases(docs, least=4, top=60).collect()
    assert sorted(map(tuple, found)) == plain_phrases(rows, 3, 4, 60)


def test_no_texts(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_intervals_hold_all_places_of_a_phrase():
    symbols = np.random.default_rng(2).integers(0, 5, 3000)
    symbols[[0, -1]] = 0
    index = phrases.Index(symbols, 5)
    found = index.words()
    for right in (True, True, False):
        found = index.extended(found, right)
    seen = Counter(tuple(symbols[i:i + 4]) for i in range(len(symbols) - 3))
    assert {tuple(symbols[s:s + 4]): n for s, n in zip(found.starts, found.counts)} == {p: n for p, n in seen.items() if 0 not in p}
    for start, count, at in zip(found.starts, found.counts, found.intervals[0]):
        places = index.following.places[at:at + count]
        assert {tuple(symbols[p:p + 4]) for p in places} == {tuple(symbols[start:start + 4])}
