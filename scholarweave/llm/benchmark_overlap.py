"""Passages of benchmark items inside training texts, found with a suffix automaton and cut out.

Texts are compared as lower-case words of digits, ASCII letters and all characters beyond ASCII.
A window is a run of ``WINDOW`` words of one item; an item with fewer words is one window.  The
suffix automaton of all items reads a text word by word and always knows the longest run of
words, ending here, that some item holds; where that run covers a window, its words are hit.

Only a run of words in which every neighbouring pair occurs in an item can cover a window, so
numpy finds these runs first and the automaton reads nothing else.  Items are taken in parts of
at most ``PART_WORDS`` words, one automaton and one pass over the texts each.

Null texts and items have no words.  Items sharing an ``item_id`` count once and those without
one hit words but are not listed.  Every row of the texts gives one row, repeated ids too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarweave.llm.hashing import byte_runs, run_hashes, text_blocks
from scholarweave.operators.iterate import materialize

WINDOW = 10
PART_WORDS = 200_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
SPAN = pa.struct([(name, pa.int32()) for name in ("start", "end", "first", "last")])
FOUND = "struct<n_words: long, spans: array<struct<start: int, end: int, first: int, last: int>>, items: array<string>>"


class SuffixAutomaton:
    """All runs of words of the items, each state a set of runs that end at the same places."""

    def __init__(self, items: list[list[int]]) -> None:
        self.next, self.link, self.length = [{}], [-1], [0]
        for item in items:
            last = 0
            for word in item:
                last = self.add(last, word)

    def state(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def add(self, last: int, word: int) -> int:
        """The state of the run ``last`` with ``word`` after it, made if it is new."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self.state(self.length[last] + 1, {}, 0)
        at = last
        while new is not None and at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            return new
        target = self.next[at][word]
        if self.length[target] != self.length[at] + 1:
            # The shorter runs of the target now end at more places than the longer ones.
            split = self.state(self.length[at] + 1, dict(self.next[target]), self.link[target])
            self.link[target] = split
            while at >= 0 and self.next[at].get(word) == target:
                self.next[at][word] = split
                at = self.link[at]
            target = split
        if new is None:
            return target
        self.link[new] = target
        return new

    def read(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest run known to the items that ends with ``word``."""
        while state > 0 and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        return (self.next[state][word], length + 1) if word in self.next[state] else (0, 0)


class Windows:
    """The windows of a set of items, ready to be looked for in texts."""

    def __init__(self, names: list[str | None], texts: list[str | None], window: int) -> None:
        self.window, self.names = window, names
        rows, words, _, _ = split_words(pa.array(texts, pa.string()))
        self.words, ids = np.unique(words, return_inverse=True)
        items = [part.tolist() for part in np.split(ids, np.searchsorted(rows, np.arange(1, len(texts))))]
        pairs = ids[:-1] * len(self.words) + ids[1:]
        self.pairs = np.unique(pairs[rows[1:] == rows[:-1]])
        self.shortest = min([window, *(len(i) for i in items if i)])
        self.automaton = SuffixAutomaton(items)
        self.owners: dict[int, list[tuple[int, int]]] = {}
        self.known: dict[tuple[int, int], tuple[int, frozenset]] = {}
        for number, item in enumerate(items):
            size, state, length = min(window, len(item)), 0, 0
            for at, word in enumerate(item):
                state, length = self.automaton.read(state, length, word)
                if at + 1 >= size:
                    # The state that holds the window itself, not a longer run around it.
                    holder = state
                    while self.automaton.length[self.automaton.link[holder]] >= size:
                        holder = self.automaton.link[holder]
                    self.owners.setdefault(holder, []).append((size, number))

    def ending(self, state: int, length: int) -> tuple[int, frozenset]:
        """Size of the longest window that ends here, and the items of all windows that do."""
        key = state, min(length, self.window)
        if key not in self.known:
            longest, items = 0, set()
            while state > 0:
                for size, number in self.owners.get(state, ()):
                    if size <= length:
                        longest = max(longest, size)
                        items.add(number)
                state = self.automaton.link[state]
            self.known[key] = longest, frozenset(items)
        return self.known[key]

    def runs(self, rows: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item word of every word (-1: none), and borders of the runs that may hold a window."""
        if not len(self.words) or not len(words):
            return words.astype(np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        ids = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        ids = np.where(self.words[ids] == words, ids, -1)
        both = np.flatnonzero((ids[1:] >= 0) & (ids[:-1] >= 0) & (rows[1:] == rows[:-1]))
        pairs = ids[both] * len(self.words) + ids[both + 1]
        joined = np.zeros(len(ids) + 1, bool)
        if len(self.pairs):
            place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            joined[both[self.pairs[place] == pairs] + 1] = True
        starts = np.flatnonzero((ids >= 0) & ~joined[:-1])
        ends = np.flatnonzero((ids >= 0) & ~joined[1:]) + 1
        long = ends - starts >= self.shortest
        return ids, starts[long], ends[long]

    def search(self, texts: pa.Array, before: pa.Array) -> pa.Array:
        """What each text shares with the items, joined to what ``before`` holds from other items."""
        rows, words, starts, ends = split_words(texts)
        first_word = np.searchsorted(rows, np.arange(len(texts) + 1))
        found: dict[int, tuple[list, set]] = {}
        for row in np.flatnonzero(before.is_valid().to_numpy(zero_copy_only=False)).tolist():
            if (old := before[row].as_py())["spans"]:
                found[row] = [(s["first"], s["last"]) for s in old["spans"]], set(old["items"])
        ids, opens, closes = self.runs(rows, words)
        read, ending = self.automaton.read, self.ending
        for start, end in zip(opens.tolist(), closes.tolist()):
            row, state, length = int(rows[start]), 0, 0
            offset = int(first_word[row])
            for at, word in enumerate(ids[start:end].tolist(), start + 1 - offset):
                state, length = read(state, length, word)
                size, owners = ending(state, length)
                if size:
                    spans, items = found.setdefault(row, ([], set()))
                    spans.append((at - size, at))
                    items.update(self.names[i] for i in owners)
        out = [{"n_words": n, "spans": [], "items": []} for n in np.diff(first_word).tolist()]
        for row, (spans, items) in found.items():
            text, at, chars, offset = texts[row].as_py().encode(), 0, 0, int(first_word[row])
            for first, last in merged(spans):
                start, end = int(starts[offset + first]), int(ends[offset + last - 1])
                chars += len(text[at:start].decode())
                size, at = len(text[start:end].decode()), end
                out[row]["spans"].append({"start": chars, "end": chars + size, "first": first, "last": last})
                chars += size
            out[row]["items"] = sorted(items - {None})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(SPAN)), ("items", pa.list_(pa.string()))]))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches covered by the spans, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, first byte, last byte + 1) of every word; bytes are counted within the text."""
    parts, base = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    for data, borders in text_blocks(texts):
        data = LOWER[data]
        starts, ends = byte_runs(IN_WORD[data], borders)
        rows = np.searchsorted(borders, starts, "right") - 1
        parts.append((rows + base, run_hashes(data, starts, ends), starts - borders[rows], ends - borders[rows]))
        base += len(borders) - 1
    return tuple(np.concatenate(x) for x in zip(*parts))


def item_parts(items: DataFrame, window: int) -> Iterator[Windows]:
    """The items in parts of about ``PART_WORDS`` words, loaded one at a time."""
    rows = items.select(F.col("item_id").cast("string").alias("name"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (6 * PART_WORDS)
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toPandas()
        yield Windows(own["name"].tolist(), own["text"].tolist(), window)


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(row, found)`` per row of ``docs``: ``row`` holds its columns, ``found`` what it shares with the items.

    ``found`` has ``n_words``, ``spans`` (``start`` and ``end`` in characters, ``first`` and ``last`` in
    words, ends exclusive) and ``items``, the ids of the items with a window in the text.
    """
    rows = docs.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found"))
    for number, part in enumerate(item_parts(items, window)):
        search = F.arrow_udf(part.search, FOUND)
        rows = (materialize(rows) if number else rows).select("row", search("row.text", "found").alias("found"))
    return rows


def hit_words(found: Column) -> Column:
    """How many words of a text lie in windows of the items."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def without_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """The texts without the characters of their spans."""
    out = []
    for text, spans in zip(texts.to_pylist(), found.to_pylist()):
        at, kept = 0, []
        for span in spans or []:
            kept.append(text[at:span["start"]])
            at = span["end"]
        out.append(text if not at else "".join([*kept, text[at:]]))
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW, most: float = 0.5) -> DataFrame:
    """``docs`` with the passages of items cut out, without texts of which more than ``most`` is hit.

    The columns stay as they are; ``n_chars``, if there, follows the new text.
    """
    found = find_overlaps(docs, items, window)
    kept = found.where(hit_words(F.col("found")) <= most * F.col("found.n_words"))
    cut, rest = F.size("found.spans") > 0, F.arrow_udf(without_spans, "string")
    kept = kept.withColumn("text", F.when(cut, rest("row.text", "found.spans")).otherwise(F.col("row.text")))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        size = F.when(cut, F.char_length("text")).otherwise(F.col("row.n_chars"))
        new["n_chars"] = size.cast(docs.schema["n_chars"].dataType)
    return kept.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
