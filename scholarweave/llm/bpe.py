"""Byte-level BPE encoding and decoding with shared prefixes encoded once.

The encoding of a word's prefix is fixed by its last token and the encoding of what stands
before that token.  A batch's distinct words, sorted, are the leaves of a trie in depth-first
order, so the last token of every prefix stays on a stack and is worked out once for all
words that share the prefix.

Null texts encode like empty ones: no tokens.  Text equal to an added token of the vocabulary
file becomes that token, as the tokenizers library does by default.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from scholarweave.llm.hashing import BLOCK, run_hashes, text_blocks

WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
PAIRS = 200_000
TABLE_BYTES = 64 << 20
EMPTY = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
# 0 beyond ASCII, 1 letters, 2 digits, 3 other visible characters, 4 space, 5 other white space.
KINDS = np.full(256, 3, np.uint8)
KINDS[128:] = 0
KINDS[[*range(65, 91), *range(97, 123)]] = 1
KINDS[48:58] = 2
KINDS[32], KINDS[9:14] = 4, 5
# A word ends where a letter, digit or mark is followed by another kind, white space included.
ENDS = np.array([[0 < a < 4 and 0 < b != a for b in range(6)] for a in range(6)])
# Bytes that surely open a visible character; white space beyond ASCII opens with one of the four left out.
VISIBLE = KINDS < 4
VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE file, with the encodings found so far."""

    def __init__(self, text: str) -> None:
        spec, letters = json.loads(text), byte_letters()
        raw = {t: bytes(letters[c] for c in t) for t in spec["model"]["vocab"]}
        self.codes = {raw[t]: i for t, i in spec["model"]["vocab"].items()}
        self.longest = max(map(len, self.codes))
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(raw[a], raw[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        shown = {i: t for t, i in self.codes.items()} | {i: t.encode() for t, i in self.added.items()}
        parts = [shown.get(i, b"") for i in range(max(shown) + 1)]
        self.token_sizes = np.array([len(p) for p in parts], np.int64)
        self.token_firsts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_data = np.frombuffer(b"".join(parts), np.uint8)
        self.edges: dict[bytes, tuple[list, list] | None] = {}
        self.stable: dict[tuple[bytes, bytes], bool] = {}
        # Pieces encoded so far: sorted hashes, and where their ids stand in one long array.
        self.keys, self.firsts, self.sizes, self.ids = EMPTY

    def last_merge(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The final pair that plain BPE joins to make the token; None if it never makes it."""
        parts, pair = [token[i:i + 1] for i in range(len(token))], None
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, NEVER), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return None
            pair = (parts[at], parts[at + 1])
            parts[at:at + 2] = [pair[0] + pair[1]]
        return pair

    def edge_parts(self, token: bytes) -> tuple[list, list] | None:
        """What stands at the token's left and right edge while BPE builds it.

        Each entry is (part, rank that made it, rank that absorbed it); ranks only rise while
        BPE runs, so they serve as its clock.
        """
        if token not in self.edges:
            if len(token) == 1:
                self.edges[token] = ([(token, -1, NEVER)],) * 2
            elif (pair := self.last_merge(token)) is None:
                self.edges[token] = None
            else:
                rank = self.ranks[pair]
                sides = (self.edge_parts(pair[0])[0], self.edge_parts(pair[1])[1])
                self.edges[token] = tuple([*side[:-1], (*side[-1][:2], rank), (token, rank, NEVER)]
                                          for side in sides)
        return self.edges[token]

    def stays(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves these neighbouring tokens apart, each built as a whole."""
        own, other = self.edge_parts(right), self.edge_parts(left) if left else ([], [])
        if own is None or other is None:
            return False
        for a, made_a, gone_a in other[1]:
            for b, made_b, gone_b in own[0]:
                rank = self.ranks.get((a, b))
                # Of equal merges the leftmost goes first, hence one strict and one loose bound.
                if rank is not None and made_a < rank < gone_a and made_b < rank <= gone_b:
                    return False
        return True

    def encode_words(self, words: set[str]) -> dict[str, tuple[int, ...]]:
        """Encode distinct words in trie order, each shared prefix once."""
        found, before = {}, b""
        last, begins = [b""], [0]    # by depth: the last token of the prefix and where it begins
        tokens, stable = self.codes, self.stable
        for data, word in sorted([(w.encode(), w) for w in words]):
            shared = 0
            for a, b in zip(before, data):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], begins[shared + 1:]
            for end in range(shared + 1, len(data) + 1):
                for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                    if (token := data[start:end]) in tokens:
                        key = (last[start], token)
                        if key not in stable:
                            stable[key] = self.stays(*key)
                        if stable[key]:
                            break
                last.append(token)
                begins.append(start)
            ids, at = [], len(data)
            while at:
                ids.append(tokens[last[at]])
                at = begins[at]
            found[word] = tuple(ids[::-1])
            before = data
        return found

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, each split into added tokens and words first, and how many each has."""
        split = []
        for piece in pieces:
            parts = [piece] if self.split_added is None else self.split_added.split(piece)
            split.append(tuple(w for p in parts for w in ((p,) if p in self.added else WORDS.findall(p))))
        found = self.encode_words(set(chain.from_iterable(split)) - self.added.keys())
        found |= {w: (i,) for w, i in self.added.items()}
        if len(self.stable) > PAIRS:
            self.stable.clear()
        ids = np.fromiter(chain.from_iterable(found[w] for words in split for w in words), np.uint32)
        return ids, np.fromiter((sum(len(found[w]) for w in words) for words in split), np.int64, len(split))

    def learn(self, hashes: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Add encoded pieces to the table; where their ids begin and how many each has."""
        ids, sizes = self.encode_pieces(pieces)
        firsts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.keys, hashes)
        self.keys, self.firsts, self.sizes = (np.insert(old, at, x) for old, x in (
            (self.keys, hashes), (self.firsts, firsts), (self.sizes, sizes)))
        return firsts, sizes

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each piece begin, how many there are, and whether the piece is known."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return self.firsts[at], self.sizes[at], self.keys[at] == hashes

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Whether a word surely begins at each byte, whatever else the text holds."""
        opens = np.zeros(len(data) + 1, bool)
        raw = data.tobytes()
        if len(data) > 2 and not any(t.encode() in raw for t in self.added):
            kinds = KINDS[data]
            # An apostrophe may begin a word like 's, so what follows it stays with it.
            opens[1:-1] = ENDS[kinds[:-1], kinds[1:]] & (data[:-1] != 39)
            # A space goes with the visible character after it; a single line end or tab stands alone.
            opens[1:-2] |= (kinds[1:-1] == 4) & VISIBLE[data[2:]]
            opens[2:-1] |= (kinds[1:-1] == 5) & ENDS[kinds[:-2], 5] & (kinds[2:] > 0) & (kinds[2:] < 4)
        return opens

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text as little-endian 32-bit integers.

        Texts are cut where a word surely begins; every distinct piece is encoded once and then
        copied from the table.
        """
        out, counts = [], []
        for data, borders in text_blocks(texts):
            if self.ids.nbytes + 24 * len(self.keys) > TABLE_BYTES:
                self.keys, self.firsts, self.sizes, self.ids = EMPTY
            opens = self.word_starts(data)
            opens[borders[1:] - 1] = False
            opens[borders] = True
            starts = np.flatnonzero(opens[:-1])
            ends = np.append(starts[1:], len(data))[:len(starts)]
            hashes = run_hashes(data, starts, ends)
            firsts, sizes, known = self.look_up(hashes)
            if not known.all():
                unknown = np.flatnonzero(~known)
                new, first, which = np.unique(hashes[unknown], return_index=True, return_inverse=True)
                learnt = self.learn(new, [data[starts[i]:ends[i]].tobytes().decode() for i in unknown[first]])
                firsts[unknown], sizes[unknown] = learnt[0][which], learnt[1][which]
            out.append(gathered(self.ids, firsts, sizes))
            rows = np.searchsorted(borders, starts, "right") - 1
            counts.append(np.bincount(rows, sizes, len(borders) - 1).astype(np.int64))
        return binary_array(out, [4 * c for c in counts])

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts that token ids stand for; bytes that are no UTF-8 become replacement marks."""
        ids = ids.fill_null(b"").cast(pa.large_binary())
        _, where, data = ids.buffers()
        borders = np.frombuffer(where, np.int64)[ids.offset:ids.offset + len(ids) + 1]
        codes = np.frombuffer(data, np.uint32, (borders[-1] - borders[0]) // 4, borders[0]) if data else np.zeros(0, np.uint32)
        borders, out, counts = (borders - borders[0]) // 4, [], []
        at = 0
        while at < len(ids):
            to = max(at + 1, int(np.searchsorted(borders, borders[at] + BLOCK // 4, "right")) - 1)
            own = codes[borders[at]:borders[to]]
            sizes = self.token_sizes[own]
            out.append(gathered(self.token_data, self.token_firsts[own], sizes))
            ahead = np.append(0, np.cumsum(sizes))[borders[at:to + 1] - borders[at]]
            counts.append(np.diff(ahead))
            at = to
        found = binary_array(out, counts)
        try:
            return found.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in found.to_pylist()], pa.large_string())


def gathered(values: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``sizes`` values from ``firsts`` on, one after the other."""
    ahead = np.cumsum(sizes)
    return values[np.arange(ahead[-1] if len(ahead) else 0) + np.repeat(firsts - ahead + sizes, sizes)]


def binary_array(parts: list[np.ndarray], sizes: list[np.ndarray]) -> pa.Array:
    """Consecutive values of the given sizes in bytes."""
    offsets = np.append(0, np.cumsum(np.concatenate(sizes or [np.zeros(0, np.int64)]))).astype(np.int64)
    data = np.concatenate(parts or [np.zeros(0, np.uint8)])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


@lru_cache(maxsize=2)
def vocabulary(name: str) -> Vocabulary:
    """One vocabulary per Python worker, read from the files Spark sent to the executor."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Vocabulary(file.read())


def tokenizer(spark: SparkSession, path: str) -> tuple:
    """Column functions (encode, decode) for a byte-level BPE vocabulary file.

    ``encode`` turns text into binary token ids, 4 little-endian bytes each; ``decode`` turns
    them back into text.  The file is sent to every executor once.
    """
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return vocabulary(name).encode(texts).cast(pa.binary())

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary(name).decode(ids).cast(pa.string())

    encode = F.arrow_udf(encode_batch, "binary")
    return lambda text: encode(F.coalesce(text, F.lit(""))), F.arrow_udf(decode_batch, "string")
