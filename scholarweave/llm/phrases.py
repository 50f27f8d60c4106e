"""Phrases whose words stand together more often than chance, counted in word indexes per shard.

Texts are lower-cased (A to Z), split into pieces at punctuation and line ends and into words at
spaces and tabs.  A shard is some millions of consecutive words, with a border after every piece.
Its index sorts all places by the words that follow and by the words that precede, as deep as the
longest phrase, and keeps the word on the other side of each place (a Burrows-Wheeler transform in
both directions).  All occurrences of a phrase are one interval of either order, and adding a word
on one side narrows both intervals, so one pass over an interval yields all its longer phrases
with their counts.

Counts are summed over shards length by length.  A phrase can only be frequent if both parts that
lack one end word are, so each pass extends only phrases marked as frequent.  The marks are a bit
table of fixed size: a clash of two phrases costs a needless row, never a wrong count.

Null texts are empty, a null language is ``und``; every row counts, repeated ones too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarweave.llm.hashing import BASE, byte_runs, mix, run_hashes, text_blocks
from scholarweave.llm.marks import MARK_BITS, bit_table, is_marked
from scholarweave.llm.text import whole
from scholarweave.operators.iterate import materialize

LONGEST, LEAST, TOP = 3, 10, 2000
SHARD_WORDS = 500_000
ROWS = 50_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
IN_WORD = ~BREAKS
IN_WORD[[9, 32]] = False
COUNTS = "lang string, phrase string, n long"


class Words:
    """The words of consecutive texts: hashes with the language in them, pieces, and their bytes."""

    def __init__(self, langs: pa.Array, texts: pa.Array) -> None:
        names = np.concatenate([run_hashes(data, at[:-1], at[1:]) for data, at in text_blocks(langs)] or [np.zeros(0, np.uint64)])
        parts, row = [], 0
        # With a line end after every text, each word is followed by a byte that is none of a word's.
        for data, borders in text_blocks(pc.binary_join_element_wise(texts, "", "\n")):
            data = LOWER[data]
            in_word = IN_WORD[data]
            starts, ends = byte_runs(in_word, borders)
            rows = np.searchsorted(borders, starts, "right") - 1 + row
            opens = np.zeros(len(starts) + 1, bool)
            opens[np.searchsorted(starts, np.flatnonzero(BREAKS[data]))] = True
            opens[0] = True
            in_word[ends], data[ends] = True, 32
            # The language counts in another way than the word, or "es" in a "de" text would equal "de" in an "es" text.
            parts.append((mix(run_hashes(data, starts, ends) + names[rows] * np.uint64(BASE)), rows, opens[:-1], ends - starts, data[in_word]))
            row += len(borders) - 1
        self.langs = langs
        self.hashes, self.rows, self.opens, self.sizes, self.clean = (np.concatenate(x) for x in zip(*parts))

    def __len__(self) -> int:
        return len(self.hashes)

    def phrase_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        total = np.zeros(len(starts), np.uint64)
        for step in range(length):
            total = total * np.uint64(BASE) + self.hashes[starts + step]
        return mix(total) >> np.uint64(64 - MARK_BITS)

    def phrases(self, starts: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words that start at the given words, as text."""
        edges = np.append(0, np.cumsum(self.sizes + 1))
        first, size = edges[starts], edges[starts + length] - edges[starts] - 1
        offsets = np.append(0, np.cumsum(size))
        at = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], size)
        return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.clean[at]))


def places_by(keys: np.ndarray) -> np.ndarray:
    """Places in the order of their keys, equal keys in place order."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits < 64:
        # Sorting plain numbers that end in their place is several times faster than argsort.
        return np.sort((keys << bits) | np.arange(len(keys))) & ((1 << bits) - 1)
    return np.argsort(keys, kind="stable")


class Side:
    """One direction of the index: places sorted by the words on one side, and the word on the other."""

    def __init__(self, symbols: np.ndarray, depth: int, step: int) -> None:
        keys = symbols
        for known in range(1, depth):
            inner = symbols
            if known > 1:
                order = places_by(keys)
                inner = np.empty(len(keys), np.int64)
                inner[order] = np.cumsum(np.append(0, np.diff(keys[order]) > 0))
            keys = symbols * (int(inner.max()) + 1) + np.roll(inner, -step)
        self.places = places_by(keys)
        self.beyond = np.roll(symbols, step)[self.places]

    @cached_property
    def moved(self) -> np.ndarray:
        """Where each place's neighbour on the other side stands in this order."""
        moved = np.empty(len(self.beyond), np.int64)
        moved[places_by(self.beyond)] = np.arange(len(moved))
        return moved


@dataclass
class Phrases:
    """Phrases of one length: where one stands, how often, and their intervals in both orders."""

    length: int
    starts: np.ndarray
    counts: np.ndarray
    intervals: list[np.ndarray]

    def where(self, keep: np.ndarray) -> Phrases:
        return Phrases(self.length, self.starts[keep], self.counts[keep], [i[keep] for i in self.intervals])


class Index:
    """Both directions of a shard given as word numbers, with a border (0) at both ends and between pieces.

    ``depth`` is the length of the longest phrases whose intervals are right, and so one less
    than that of the longest phrases that can be counted.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.symbols, self.depth = symbols, depth
        self.top = int(symbols.max()) + 1

    @cached_property
    def following(self) -> Side:
        return Side(self.symbols, self.depth, 1)

    @cached_property
    def preceding(self) -> Side:
        return Side(self.symbols, self.depth, -1)

    def words(self) -> Phrases:
        counts = np.bincount(self.symbols)
        first = np.cumsum(counts) - counts
        known = np.flatnonzero(counts[1:]) + 1
        return Phrases(1, self.preceding.places[first[known]], counts[known], [first[known], first[known]])

    def extended(self, phrases: Phrases, right: bool) -> Phrases:
        """All phrases with one more word on the right or left."""
        side, counts = self.preceding if right else self.following, phrases.counts
        own, other = phrases.intervals[right], phrases.intervals[not right]
        offsets = np.cumsum(counts) - counts
        parent = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(parent)) + np.repeat(own - offsets, counts)
        keys = parent * self.top + side.beyond[at]
        order = places_by(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=-1))
        sizes, leader = np.diff(first, append=len(keys)), order[first]
        inner = side.beyond[at[leader]] > 0
        first, sizes, leader = first[inner], sizes[inner], leader[inner]
        starts = side.places[at[leader]] - (phrases.length - 1 if right else 1)
        intervals = [other[parent[leader]] + first - offsets[parent[leader]]] * 2
        if phrases.length < self.depth:
            intervals[right] = side.moved[at[leader]]
        return Phrases(phrases.length + 1, starts, sizes, intervals)


def count_shard(words: Words, length: int, marks: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of the shard's phrases of ``length`` words whose parts are all marked."""

    def marked(starts: np.ndarray, size: int) -> np.ndarray:
        return is_marked(marks, words.phrase_hashes(starts, size))

    # Sorted by the leading half of the hash only: a word may get several numbers, never two words one.
    order = places_by((words.hashes >> np.uint64(24)).astype(np.int64))
    ordered = words.hashes[order]
    ids = np.empty(len(words), np.int64)
    ids[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
    if marks is not None:
        ids[~marked(np.arange(len(words)), 1)] = 0
    places = np.arange(len(words)) + np.cumsum(words.opens)
    symbols = np.zeros(places[-1] + 2, np.int64)
    symbols[places] = ids
    word_at = np.zeros(len(symbols), np.int64)
    word_at[places] = np.arange(len(words))
    index = Index(symbols, max(1, length - 1))
    found = index.words()
    while found.length < length:
        found = index.extended(found, right=found.length % 2 == 1)
        first, size = word_at[found.starts], found.length - 1
        if size > 1:
            found = found.where(marked(first, size) & marked(first + 1, size))
    for at in range(0, len(found.starts), ROWS):
        first = word_at[found.starts[at:at + ROWS]]
        yield pa.record_batch([words.langs.take(pa.array(words.rows[first])), words.phrases(first, length),
                               pa.array(found.counts[at:at + ROWS])], ["lang", "phrase", "n"])


def count_phrases(docs: DataFrame, length: int, marks: np.ndarray | None) -> DataFrame:
    """``(lang, phrase, n)`` over all texts, for phrases of ``length`` words whose parts are all marked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                held.append(batch.slice(at, 500))
                size += held[-1]["text"].nbytes
                if size >= 6 * SHARD_WORDS:
                    yield from shard(held)
                    held, size = [], 0
                    # What a shard took is given back, or idle workers would hold it.
                    pa.default_memory_pool().release_unused()
        if size:
            yield from shard(held)

    def shard(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        words = Words(*(pa.concat_arrays(table[c].chunks) for c in ("lang", "text")))
        if len(words):
            yield from count_shard(words, length, marks)

    return docs.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def mark_table(frequent: list[DataFrame]) -> np.ndarray:
    """A bit for every frequent phrase, by hash: ``2**MARK_BITS`` bits however many there are."""

    def slots(langs: pa.Array, phrases: pa.Array) -> pa.Array:
        words = Words(langs, phrases)
        found = np.zeros(len(phrases), np.uint64)
        starts = np.searchsorted(words.rows, np.arange(len(phrases)))
        sizes = np.bincount(words.rows, minlength=len(phrases))
        for size in np.unique(sizes).tolist():
            found[sizes == size] = words.phrase_hashes(starts[sizes == size], size)
        return pa.array(found.astype(np.int64))

    rows = reduce(DataFrame.union, frequent).select(F.arrow_udf(slots, "long")("lang", "phrase").alias("slot"))
    return bit_table(rows)


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, absorbed: int = 50, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than chance.

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut in two where
    ``1000000 * a * a / (l * r)`` is lowest, ``l`` and ``r`` being the counts of the two parts; that
    is its ``score``.  Phrases of which a longer one covers ``absorbed`` per cent or more are left
    out.  Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole(F.col("text")).alias("text"))
    singles = materialize(count_phrases(texts, 1, None))
    frequent = [singles.where(F.col("n") >= least)]
    for length in range(2, longest + 1):
        found = count_phrases(texts, length, mark_table(frequent))
        frequent.append(materialize(found.where(F.col("n") >= least)))
    counts = reduce(DataFrame.union, frequent)
    phrases = reduce(DataFrame.union, frequent[1:]).select("lang", "phrase", F.col("n").alias("a"),
                                                           F.split("phrase", " ").alias("words"))

    def run(start, size):
        return F.array_join(F.slice("words", start, size), " ")

    size = F.size("words")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", run(F.lit(1), F.col("cut")).alias("left"),
                       run(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right"))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})")
    scored = (cuts.select("lang", "phrase", "a", F.struct(score.alias("score"), "cut", "l", "r").alias("best"))
              .groupBy("lang", "phrase", "a").agg(F.min("best").alias("best")))
    inner = phrases.select("lang", "a", "words", F.explode(F.when(size > 2, F.sequence(F.lit(2), size - 1))).alias("size"))
    inner = inner.select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    covered = (inner.select("lang", run(F.col("at"), F.col("size")).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(F.expr(f"around is null or 100 * around < {absorbed} * a"))
    ranks = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)
    sizes = singles.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                             "best.l", "best.r", "n", "best.score")
