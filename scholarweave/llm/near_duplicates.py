"""Near-duplicate texts by BagMinHash signatures, banding and an exact multiset check.

A text is the multiset of its runs of five words.  Each run owns Poisson processes of random
points over (time, weight); a run that occurs w times sees the points below weight w.  The
earliest point in each of the signature's places is kept, so two texts agree in a place with
the probability of their weighted Jaccard similarity.  Weights are cut at 1, 2, 4, ... and a
process is only started for the part of that hierarchy that a run's count reaches.

Texts that share a band of places are compared as multisets, and links at or above the
threshold are closed to classes.  First the most central text of a bucket (the one whose bands are
the most common) meets the others, which settles groups of close copies.  Then every text outside
its bucket's largest class meets all texts of other classes there, block against block, so no two
texts of one bucket stay apart without having been compared.

Equal texts share a class, blank and null ones too (null reads as empty).  Rows that repeat a
doc_id count as one document.  Rows without an id get no class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarweave.llm.hashing import BASE, counted, mix, shingles, text_blocks, word_hashes
from scholarweave.llm.marks import only_marked
from scholarweave.llm.text import whole
from scholarweave.operators.components import connected_components
from scholarweave.operators.iterate import materialize

SHINGLE = 5
SIMILARITY = 0.8
BANDS, PLACES = 24, 5
BLOCK_TEXTS, BLOCK_MARKS = 256, 1_000_000
COLUMNS = 4096


def draw_points(hashes: np.ndarray, weights: np.ndarray, until: np.ndarray, width: int):
    """Points up to time ``until``: (index of the run, place, time, random mark of the point)."""
    below, size, level = 0, 1, 0
    while (active := np.flatnonzero(weights > below)).size:
        state = mix(hashes[active] ^ mix(np.full(1, level + 1, np.uint64)))
        time = np.zeros(len(active))
        while active.size:
            # The fewer runs are left, the more points of each are drawn at once.
            steps = np.arange(1, 1 + min(64, 1 + 8192 // active.size), dtype=np.uint64)
            states = state[:, None] + steps * np.uint64(BASE)
            first, second = mix(states), mix(states ^ np.uint64(0x5851F42D4C957F2D))
            gaps = np.log(((first >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / (width * size)
            times = time[:, None] - np.cumsum(gaps, axis=1)
            height = below + (second & np.uint64(0xFFFFFFFF)).astype(float) * (2.0**-32 * size)
            run, at = np.nonzero((times <= until[active][:, None]) & (height < weights[active][:, None]))
            place = ((second[run, at] >> np.uint64(32)) * np.uint64(width)) >> np.uint64(32)
            yield active[run], place.astype(np.int64), times[run, at], second[run, at]
            on = times[:, -1] <= until[active]
            active, state, time = active[on], states[on, -1], times[on, -1]
        below, size, level = below + size, below + size, level + 1


def signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_rows: int, width: int) -> np.ndarray:
    """One signature of ``width`` places per row; rows without runs stay zero."""
    found = np.zeros((n_rows, width), np.uint64)
    total = np.bincount(rows, weights, n_rows)
    until = (np.log(width) + 6) / np.maximum(total, 1)
    open_rows = total > 0
    while open_rows.any():
        at = open_rows[rows]
        part, marks = np.flatnonzero(at), np.zeros(n_rows * width, np.uint64)
        points = [np.concatenate(x) for x in zip(*draw_points(hashes[part], weights[part], until[rows[part]], width))]
        slot = rows[part[points[0]]] * width + points[1]
        earliest = np.full(n_rows * width, np.inf)
        np.minimum.at(earliest, slot, points[2])
        first = points[2] == earliest[slot]
        marks[slot[first]] = points[3][first]
        full = np.isfinite(earliest).reshape(n_rows, width).all(1) & open_rows
        found[full] = marks.reshape(n_rows, width)[full]
        open_rows &= ~full
        until = until * 2
    return found


def band_keys(texts: pa.Array) -> pa.Array:
    """A 64-bit key per band of each text's signature; no keys for texts without words."""
    lists, lengths, bands, places = [], [], BANDS, PLACES
    for data, borders in text_blocks(texts):
        rows, runs = shingles(*word_hashes(data, borders), SHINGLE)
        rows, runs, weights = counted(rows, runs)
        n = len(borders) - 1
        marks = signatures(rows, runs, weights, n, bands * places).reshape(n, bands, places)
        keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands))
        for place in range(places):
            keys = mix(keys * np.uint64(BASE) + marks[:, :, place])
        filled = np.bincount(rows, minlength=n) > 0
        lists.append(keys[filled].ravel().view(np.int64))
        lengths.append(filled * bands)
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths or [[]]))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(lists or [np.zeros(0, np.int64)]))


def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of the five-word runs of two texts in each row."""
    out = []
    for at in range(0, len(left), 64):
        sides = []
        for texts in (left.slice(at, 64), right.slice(at, 64)):
            parts, base = [], 0
            for data, borders in text_blocks(texts):
                rows, runs, weights = counted(*shingles(*word_hashes(data, borders), SHINGLE))
                parts.append((rows + base, runs, weights))
                base += len(borders) - 1
            sides.append([np.concatenate(x) for x in zip(*parts)])
        n = min(64, len(left) - at)
        rows, runs, weights = (np.concatenate(x) for x in zip(*sides))
        order = np.lexsort((runs, rows))
        rows, runs, weights = rows[order], runs[order], weights[order]
        twin = np.flatnonzero((rows[1:] == rows[:-1]) & (runs[1:] == runs[:-1]))
        shared = np.bincount(rows[twin], np.minimum(weights[twin], weights[twin + 1]), n)
        out.append(shared / np.maximum(np.bincount(rows, weights, n) - shared, 1))
    return pa.array(np.concatenate(out or [np.zeros(0)]))


def compared(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (doc, hub) whose texts are at least ``similarity`` alike."""
    likeness = F.arrow_udf(overlap, "double")
    return (pairs.join(texts.toDF("doc", "doc_text"), "doc").join(texts.toDF("hub", "hub_text"), "hub")
            .withColumn("likeness", likeness("doc_text", "hub_text"))
            .where(F.col("likeness") >= similarity).select("doc", "hub"))


def run_marks(texts: pa.Array) -> pa.Array:
    """One hash per five-word run and repeat, so that shared hashes count like multisets."""
    lists, lengths = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for data, borders in text_blocks(texts):
        rows, runs, weights = counted(*shingles(*word_hashes(data, borders), SHINGLE))
        repeat = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
        lists.append(mix(np.repeat(runs, weights) + repeat.astype(np.uint64) * np.uint64(BASE)).view(np.int64))
        lengths.append(np.bincount(rows, weights, len(borders) - 1).astype(np.int64))
    return pa.ListArray.from_arrays(np.cumsum(np.concatenate(lengths)).astype(np.int32), np.concatenate(lists))


def shared_marks(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """How many marks each text on the left shares with each on the right."""
    sides = [(np.repeat(np.arange(len(x)), x.value_lengths().to_numpy()), x.flatten().to_numpy()) for x in (left, right)]
    both = np.intersect1d(sides[0][1], sides[1][1])
    total = np.zeros((len(left), len(right)))
    for at in range(0, len(both), COLUMNS):
        part, grids = both[at:at + COLUMNS], []
        for (rows, marks), n in zip(sides, total.shape):
            column = np.minimum(np.searchsorted(part, marks), len(part) - 1)
            held = part[column] == marks
            grid = np.zeros((n, len(part)), np.float32)
            grid[rows[held], column[held]] = 1
            grids.append(grid)
        total += grids[0] @ grids[1].T
    return total


def two_sides(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tuple(block.filter(x).combine_chunks() for x in (block["outside"], pc.invert(block["outside"])))


def open_pairs(left: pa.Table, right: pa.Table, similarity: float) -> np.ndarray:
    """Which pairs of the two sides are to be compared in this bucket.

    Left out are texts of one class, those whose sizes alone rule out the similarity, and pairs
    that share an earlier band, since they meet in that band's bucket.
    """
    keys = [np.stack(side["keys"].to_numpy()) for side in (left, right)]
    sizes = [side["size"].to_numpy() for side in (left, right)]
    pairs = left["class"].to_numpy()[:, None] != right["class"].to_numpy()
    pairs &= np.minimum(sizes[0][:, None], sizes[1]) >= similarity * np.maximum(sizes[0][:, None], sizes[1])
    for band in range(int(np.flatnonzero(keys[0][0] == left["key"][0].as_py())[0])):
        pairs &= keys[0][:, band][:, None] != keys[1][:, band]
    return pairs


def open_texts(block: pa.Table, similarity: float) -> pa.Table:
    """The rows of a block whose texts are to be compared with any on the other side."""
    left, right = two_sides(block)
    if not (len(left) and len(right)):
        return block.slice(0, 0).drop_columns(["keys", "size"])
    pairs = open_pairs(left, right, similarity)
    kept = [side.filter(pa.array(pairs.any(axis))) for side, axis in ((left, 1), (right, 0))]
    return pa.concat_tables(kept).drop_columns(["keys", "size"])


def block_links(block: pa.Table, similarity: float) -> pa.Table:
    """Links between the two sides of a block, as few as keep the same texts connected."""
    left, right = two_sides(block)
    docs, found = [x["doc"].to_numpy() for x in (left, right)], np.zeros((0, 2), np.int64)
    if len(left) and len(right):
        shared = shared_marks(*(x["marks"].combine_chunks() for x in (left, right)))
        sizes = [x["size"].to_numpy() for x in (left, right)]
        alike = shared / np.maximum(sizes[0][:, None] + sizes[1] - shared, 1) >= similarity
        alike &= open_pairs(left, right, similarity)
        none, name, before = len(left), np.arange(len(left)), None
        while before is None or (name != before).any():
            before, other = name, np.where(alike, name[:, None], none).min(0)
            name = np.minimum(name, np.where(alike, other, none).min(1))
        met = other < none
        found = np.concatenate([np.stack([docs[0], docs[0][name]], 1)[name != np.arange(none)],
                                np.stack([docs[1][met], docs[0][other[met]]], 1)])
    return pa.table({"doc": found[:, 0], "hub": found[:, 1]})


def remaining_links(members: DataFrame, texts: DataFrame, bands: DataFrame, similarity: float) -> DataFrame:
    """Links ``(doc, hub)`` between texts of different classes in each bucket of ``(key, doc, class)``.

    Texts outside the largest class of a bucket meet all its texts, but each pair only in the first
    bucket that it shares.  Both sides are dealt into blocks, so a large bucket is spread over many
    tasks.  ``bands`` has the keys of every ``doc``; the texts' marks, which are large, are only sent
    to the blocks that compare them.
    """
    mixed = members.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    rows = materialize(members.join(mixed.select("key"), "key"))
    marks = F.arrow_udf(run_marks, "array<bigint>")
    marked = materialize(texts.toDF("doc", "text").join(rows.select("doc").distinct(), "doc", "left_semi")
                         .groupBy("doc").agg(F.first("text").alias("text")).select("doc", marks("text").alias("marks"))
                         .withColumn("size", F.size("marks")).join(bands, "doc"))
    light = marked.select("doc", "keys", "size")
    classes = rows.join(light.select("doc", "size"), "doc").groupBy("key", "class").agg(F.count("*").alias("n"), F.sum("size").alias("size"))

    def count(n: str, size: str):
        return F.ceil(F.greatest(F.expr(n) / BLOCK_TEXTS, F.expr(size) / BLOCK_MARKS))

    buckets = (classes.groupBy("key").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), F.max(F.struct("n", "class", "size")).alias("most"))
               .select("key", F.col("most.class").alias("largest"), count("n", "size").alias("blocks"),
                       count("n - most.n", "size - most.size").alias("outside_blocks")))
    placed = rows.join(buckets, "key")

    def dealt(own: str, others: str, outside: bool) -> DataFrame:
        own_block = F.pmod(F.xxhash64("doc"), own).alias("own")
        found = placed.select("key", "doc", "class", "largest", own_block,
                              F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias("other"))
        place = ("own", "other") if outside else ("other", "own")
        return found.select("key", F.col(place[0]).alias("i"), F.col(place[1]).alias("j"), "doc", "class", "largest",
                            F.lit(outside).alias("outside"))

    blocks = dealt("outside_blocks", "blocks", True).where("class <> largest").union(dealt("blocks", "outside_blocks", False)).drop("largest")
    needed = (blocks.join(light, "doc").groupBy("key", "i", "j")
              .applyInArrow(lambda block: open_texts(block, similarity), "doc long, key long, i long, j long, class long, outside boolean"))
    return (materialize(needed).join(marked, "doc").groupBy("key", "i", "j")
            .applyInArrow(lambda block: block_links(block, similarity), "doc long, hub long").distinct())


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id)`` per row of ``docs``; a class is named by its smallest doc_id."""
    keys = F.arrow_udf(band_keys, "array<bigint>")
    text = whole(F.col("text"))
    sketches = materialize(docs.select("doc_id", F.unhex(F.md5(text)).alias("same"), keys(text).alias("keys")))
    distinct = sketches.groupBy("same").agg(F.min("doc_id").alias("doc"), F.first("keys").alias("keys"))
    banded = distinct.select("doc", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = banded.join(shared, "key")
    weight = met.groupBy("doc").agg(F.sum("n").alias("weight"))
    open_rows = materialize(met.select("key", "doc").join(weight, "doc"))
    # Most texts share no band with another and need not travel.
    texts = only_marked(docs.select("doc_id", text), "doc_id", open_rows.select("doc").distinct())
    central = Window.partitionBy("key").orderBy(F.desc("weight"), "doc")
    leaders = open_rows.withColumn("rank", F.row_number().over(central)).where("rank = 1").select("key", F.col("doc").alias("hub"))
    pairs = open_rows.join(leaders, "key").where("doc <> hub").select("doc", "hub").distinct()
    links = materialize(compared(pairs, texts, similarity))
    docs_met = open_rows.select("doc").distinct()

    def classes_by(links: DataFrame) -> DataFrame:
        named = connected_components(links).toDF("doc", "class")
        return materialize(docs_met.join(named, "doc", "left").select("doc", F.coalesce("class", "doc").alias("class")))

    labels = classes_by(links)
    rest = open_rows.join(leaders.withColumnRenamed("hub", "doc"), ["key", "doc"], "left_anti").select("key", "doc")
    more = materialize(remaining_links(rest.join(labels, "doc"), texts, distinct.select("doc", "keys"), similarity))
    if not more.isEmpty():
        labels = classes_by(links.union(more))
    named = distinct.select("same", "doc").join(labels, "doc", "left")
    return (sketches.select("doc_id", "same").join(named, "same")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc")).alias("class_id")))
