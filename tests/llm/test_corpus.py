"""The text-corpus operators against plain Python on small rows made up for the tests."""

import json
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scholarweave.llm import (bpe, fingerprints, mixing, near_duplicates, personal_data, preferences,
                              quality_classifier, quality_rules, sharding, training_order)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n)]


def table(spark, texts, **more):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, blank, repeated, clashing and long texts."""
    long = " ".join(prose(1, 30_000))
    texts = [None, "", " \n\t", "one", "one", long, long + " end", "a b c d e f", "x" * 5000]
    return table(spark, texts).withColumn("tokens", F.lit(1)).withColumn("row", F.lit("r"))


def test_encoding_equals_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(5)
    letters = "aabcdeé ñ 0123  \n\t'sS’漢字🙂'll<|endoftext|>_-.!$ "
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(2000)]
    texts += ["", "<|endoftext|>", "a <|endoftext|> b", "a" * 2000, " " * 99, None, " x", "x ", " ", "a \u00a0b \u2003c \u3000d"]
    texts += ["ab" * 200_000, " " * 300_000 + "x", "é" * 100_000]
    encode, decode = bpe.tokenizer(spark, path)
    rows = table(spark, texts).select("doc_id", encode(F.col("text")).alias("ids")).withColumn("back", decode("ids"))
    library = tokenizers.Tokenizer.from_file(path)
    for row in rows.collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.back == text


def test_repeated_words_and_verdicts(spark, odd):
    texts = ["the cat sat on the cat sat by the cat", " ".join(prose(2, 80)), "a b c " * 40, "x\ny\nx\n\n \nx # $"]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    found = {r.row.doc_id: r for r in quality_rules.judge(docs, labels).collect()}
    assert [found[i].n_repeat_words for i in range(4)] == [6, 0, 120, 0]
    assert (found[3].n_words, found[3].n_dup_lines, found[3].n_symbols, found[3].word_chars) == (6, 1, 2, 6)
    assert [found[i].kept for i in range(4)] == [False, True, False, False]
    assert quality_rules.judge(odd, labels).where("kept").select("row.*").columns == odd.columns
    assert quality_rules.judge(docs.limit(0), labels.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    words = prose(3, 300)
    left, right = pa.array([" ".join(words)]), pa.array([" ".join(words[60:] + words[60:120])])
    real = near_duplicates.overlap(left, right).to_pylist()[0]
    marks = []
    for text in (left, right):
        data, borders = next(near_duplicates.text_blocks(text))
        runs = near_duplicates.counted(*near_duplicates.shingles(*near_duplicates.word_hashes(data, borders), 5))
        marks.append(near_duplicates.signatures(*runs, 1, 4096)[0])
    assert abs((marks[0] == marks[1]).mean() - real) < 4 * math.sqrt(real * (1 - real) / 4096)


def test_classes_equal_brute_force(spark, odd):
    draw, texts = random.Random(7), [None, "", "short", "short"]
    for group in range(12):
        base = prose(100 + group, 120)
        for copy in range(6):
            words = list(base)
            for _ in range(copy):
                words[draw.randrange(120)] = "changed"
            texts.append(" ".join(words))

    def runs(text):
        words = (text or "").split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    bags, parent = [runs(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in range(len(texts)):
        for b in range(a):
            union = (bags[a] | bags[b]).total()
            if (texts[a] or "") == (texts[b] or "") or union and (bags[a] & bags[b]).total() / union >= 0.8:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(table(spark, texts)).collect()}
    assert found == {i: root(i) for i in range(len(texts))}
    assert near_duplicates.duplicate_classes(odd).count() == odd.count()
    assert near_duplicates.duplicate_classes(odd.limit(0)).count() == 0


def test_copies_inside_a_large_template_group(spark):
    """A thousand texts just under the threshold to each other, some with a closer partner."""
    template, texts = prose(11, 120), []
    for i in range(1000):
        own = prose(1000 + (i // 2 if i < 200 else i), 20)
        # Partners of a pair share most of their own ending.
        texts.append(" ".join(template + own[:-1] + [f"end{i}"] + prose(5000 + i, 3)))
    bags = [Counter(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    names = {run: n for n, run in enumerate(sorted(set().union(*bags)))}
    grid = np.zeros((len(texts), len(names)), np.float32)
    for i, bag in enumerate(bags):
        assert max(bag.values()) == 1
        grid[i, [names[run] for run in bag]] = 1
    shared, sizes = grid @ grid.T, grid.sum(1)
    alike = shared / (sizes[:, None] + sizes - shared) >= 0.8
    expected = {i: int(np.flatnonzero(alike[i])[0]) for i in range(len(texts))}
    assert alike.sum() == 1000 + 200 and 0.7 < (shared / (sizes[:, None] + sizes - shared))[500, 501] < 0.8
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(table(spark, texts)).collect()}
    assert found == expected


def test_patterns_and_model_find_personal_data(spark):
    # All addresses, numbers and keys are made up.
    key = "4be1d1f0c3a95d0c6b7e8f9a0b1c2d3e4f5a6b7c"
    texts = [f'ask jo@post.example.org or +1 (202) 555-0143, token = "{key}" now', None, "in 1998 we had 5,300",
             "host 192.0.2.44 paid 4111 1111 1111 1111"]
    rows = (table(spark, texts).select("doc_id", "text", personal_data.finder()(F.col("text")).alias("spans"))
            .select("*", personal_data.masked(F.col("text"), F.col("spans")).alias("masked")).orderBy("doc_id").collect())
    assert rows[0].masked == 'ask <email> or <phone>, token = "<secret>" now'
    assert [(s.kind, s.base) for s in rows[0].spans] == [("email", True), ("phone", True), ("secret", False)]
    assert rows[1].masked is None and rows[2].spans == []
    assert rows[3].masked == "host <ip> paid <card>"


def test_fingerprints_keep_the_rightmost_least_hash(spark, odd):
    words = prose(9, 60)
    docs = table(spark, [" ".join(words), " ".join(words[20:40]), "a a a a a a a a a", "", None])
    rows = docs.select(fingerprints.fingerprint(F.col("text")).alias("e")).withColumn(
        "at", fingerprints.positions(F.col("e"))).collect()
    assert {e >> 32 for e in rows[1].e} <= {e >> 32 for e in rows[0].e}
    assert all(b - a <= 4 for a, b in zip(rows[0].at, rows[0].at[1:]))
    assert rows[2].at == [3, 4, 5, 6] and rows[3].e == rows[4].e == []
    edited = {r.doc_id: r for r in fingerprints.compare_edits(odd).collect()}
    assert len(edited) == odd.count() and edited[3].entries == edited[4].entries and edited[3].near_next == 1.0


def test_shards_split_only_when_too_large(spark, odd):
    rows = sharding.assign_shards(table(spark, ["x" * 100] * 400 + ["y" * 5000]), limit=2000).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.n_bytes
    assert len(rows) == 401 and all(sizes[r.shard] == r.shard_bytes for r in rows)
    assert sorted(s for s in sizes.values() if s > 2000) == [5000]
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(odd).count() == odd.count()


@pytest.fixture(scope="module")
def small_vocabulary(spark, tmp_path_factory):
    """Encoder and decoder of a made-up vocabulary: every byte, and one merge."""
    names = [*bpe.byte_letters(), "ab"]
    path = tmp_path_factory.mktemp("vocabulary") / "small.json"
    path.write_text(json.dumps({"model": {"vocab": {t: i for i, t in enumerate(names)}, "merges": ["a b"]}}))
    return bpe.tokenizer(spark, str(path))


def test_records_are_read_back_from_their_slots(spark, odd, tmp_path, small_vocabulary):
    for n in (1, 2, 3, 100, 1025):
        assert sorted(training_order.permute(np.arange(n), n, 5)) == list(range(n))
    odd.write.parquet(str(tmp_path / "docs"))
    docs, out = spark.read.parquet(str(tmp_path / "docs")), str(tmp_path / "out")
    placed = training_order.write_training_order(docs, small_vocabulary[0], out, 3, 64, 100).collect()
    ids = {r.doc_id: bytes(r.ids) for r in docs.select("doc_id", small_vocabulary[0](F.col("text")).alias("ids")).collect()}
    read = {r.slot: bytes(r.tokens) for r in training_order.read_slots(spark, out, 150, 320, 64, 100).collect()}
    assert sorted(read) == list(range(150, 320)) and sorted(r.slot for r in placed) == list(range(len(placed)))
    for r in placed:
        if r.slot in read:
            record = ids[r.doc_id][r.part * 256:(r.part + 1) * 256]
            assert read[r.slot] == record.ljust(256, b"\xff") and r.n_tokens == len(record) / 4


def test_slots_hold_when_scans_are_split_anew(spark, tmp_path, small_vocabulary):
    table(spark, [f"{i:04}" * 40 for i in range(400)]).repartition(8).write.parquet(str(tmp_path / "docs"))
    docs, out = spark.read.parquet(str(tmp_path / "docs")), str(tmp_path / "out")
    placed = training_order.write_training_order(docs, small_vocabulary[0], out, 3, 64, 100)
    settings = {"spark.sql.files.maxPartitionBytes": "4k", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        slots = {r.slot: r for r in placed.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    read = {r.slot: r.text for r in training_order.read_slots(spark, out, 0, 1200, 64, 100)
            .join(placed.select("slot", "n_tokens"), "slot")
            .select("slot", small_vocabulary[1](F.expr("substring(tokens, 1, 4 * n_tokens)")).alias("text")).collect()}
    assert sorted(slots) == sorted(read) == list(range(1200))
    for slot, r in slots.items():
        assert read[slot] == (f"{r.doc_id:04}" * 40)[r.part * 64:(r.part + 1) * 64]


def test_mixture_meets_targets(spark, odd):
    docs = table(spark, [" ".join(prose(i, 20 + i % 30)) for i in range(600)])
    plan = mixing.plan_mixture(docs).toPandas()
    plan["taken"] = plan["size"] * plan["moments"].map(len)
    by_source = plan.groupby("source").agg({"size": "sum", "target": "first", "taken": "sum"})
    assert by_source["target"].sum() == pytest.approx(1.5 * by_source["size"].sum())
    assert (by_source["taken"] - by_source["target"]).abs().max() <= 50
    assert plan["moments"].map(len).max() <= 2 and plan.explode("moments")["moments"].dropna().between(0, 1).all()
    assert mixing.mix(docs).count() == plan["moments"].map(len).sum()
    assert mixing.mix(odd).columns == odd.columns and mixing.plan_mixture(odd).count() == odd.count()
    assert mixing.plan_mixture(docs.limit(0)).count() == 0


def test_classifier_on_held_out_rows(spark, odd):
    texts = [" ".join(prose(i, 60)) if i % 2 else " ".join(w + "###" for w in prose(i, 60)) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scores = quality_classifier.score_quality(table(spark, texts), labels).where("doc_id >= 200").collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scores)
    assert quality_classifier.score_quality(odd, labels.limit(0)).count() == odd.count()


def test_preferences_share_one_prompt(spark):
    # The conversations are made up.
    turns = "conv_id long, turn int, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 1, "assistant", "hello"), (2, 0, None, None)]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (2, 0, None, None)]
    rows = preferences.format_preferences(spark.createDataFrame(chosen, turns), spark.createDataFrame(rejected, turns))
    assert sorted((r.conv_id, r.part, r.text, r.learn) for r in rows.collect()) == [
        (1, "chosen", "<|assistant|>\nhello\n", True), (1, "prompt", "<|user|>\nhi\n", False),
        (1, "rejected", "<|assistant|>\nno\n", True), (2, "prompt", "<||>\n\n", False)]


def test_different_messages_of_one_turn_are_kept(spark):
    # The conversations are made up.
    rows = [(1, 0, "user", "hi"), (1, 0, "system", "be kind"), (1, 0, "user", "hi"), (1, 1, "assistant", "hello"),
            (1, None, "user", "one"), (1, None, "user", "two")]
    chosen = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    rejected = chosen.withColumn("text", F.when(F.col("role") == "assistant", "no").otherwise(F.col("text")))
    found = preferences.format_preferences(chosen, rejected).orderBy("turn", "place", "part").collect()
    assert [(r.part, r.turn, r.place, r.text) for r in found] == [
        ("prompt", -1, 0, "<|user|>\none\n"), ("prompt", -1, 1, "<|user|>\ntwo\n"),
        ("prompt", 0, 0, "<|system|>\nbe kind\n"), ("prompt", 0, 1, "<|user|>\nhi\n"),
        ("chosen", 1, 0, "<|assistant|>\nhello\n"), ("rejected", 1, 0, "<|assistant|>\nno\n")]
