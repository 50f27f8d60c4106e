"""Word and shingle hashes of Arrow text columns, worked out byte-wise in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 21
KINDS = np.full(256, 2, np.uint8)    # 0 white space, 1 letters and digits, 2 punctuation
KINDS[[9, 10, 11, 12, 13, 32]] = 0
KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def first_powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; those for blocks of usual size are kept."""
    return first_powers(base, BLOCK + 1)[:n] if n <= BLOCK + 1 else first_powers.__wrapped__(base, n)


def text_blocks(texts: pa.Array, size: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, row borders) of consecutive texts, about ``size`` bytes together; null is empty."""
    texts = pa.array(texts) if not isinstance(texts, pa.Array) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    _, where, data = texts.buffers()
    borders = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(borders, borders[at] + size, "right")) - 1)
        yield data[borders[at]:borders[to]], borders[at:to + 1] - borders[at]
        at = to


def word_hashes(data: np.ndarray, borders: np.ndarray,
                split_punctuation: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word between ASCII white space, in order.

    With ``split_punctuation`` a run of punctuation inside or after a word is a word of its own.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    kinds = KINDS[data] if split_punctuation else KINDS[data] > 0
    starts, ends = byte_runs(kinds, borders)
    return np.searchsorted(borders, starts, "right") - 1, run_hashes(data, starts, ends)


def byte_runs(kinds: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of every run of bytes of one kind above 0, none across a border of rows."""
    edge = np.ones(len(kinds) + 1, bool)
    edge[1:-1] = kinds[1:] != kinds[:-1]
    edge[borders] = True
    solid = kinds > 0
    return np.flatnonzero(solid & edge[:-1]), np.flatnonzero(solid & edge[1:]) + 1


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])


def shingles(rows: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words; a shorter text is one shingle."""
    n, total = len(words), np.zeros(len(words), np.uint64)
    whole = np.ones(n, bool)
    for step in range(size):
        inside = np.zeros(n, bool)
        inside[:n - step] = rows[step:] == rows[:n - step] if step else True
        ahead = np.zeros(n, np.uint64)
        ahead[:n - step] = words[step:] if step else words
        total = np.where(inside, total * np.uint64(BASE) + ahead, total)
        whole = inside
    opens = np.ones(n, bool)
    opens[1:] = rows[1:] != rows[:-1]
    keep = whole | opens
    return rows[keep], mix(total[keep])


def counted(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, hash) pairs in order, with how often each occurs."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return rows[at], hashes[at], np.diff(np.append(at, len(rows)))
