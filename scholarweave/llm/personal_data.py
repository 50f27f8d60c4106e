"""Personal data in whole texts: fixed patterns, then a conditional random field for the rest.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  A
linear-chain conditional random field over word shapes, trained from a small labelled table,
adds what they miss, such as access keys and phone numbers without a country code.  Only words
with a digit or an @ can be personal data to the model, so a text falls into short chains
between plain words; the chains of a batch are decoded together by Viterbi.

Offsets count code points and ends are exclusive.  Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarweave.llm.pii_examples import EXAMPLES
from scholarweave.llm.text import whole

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["plain", *KINDS, "secret"]
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
WORD = re.compile(r"[^ \t-\r]+")
MARKED = re.compile("[0-9@]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Matches of the fixed patterns, by kind and then by start."""
    found, free = [], 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end(), True))
            free = match.end()
    for match in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in match.group().split(".")]
        if all(len(p) < 4 and int(p) < 256 for p in parts):
            found.append(("ip", *match.span(), True))
    for match in CARD.finditer(text):
        digits = digits_of(match.group())
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span(), True))
    for match in PHONE.finditer(text):
        if 8 <= len(digits_of(match.group())) <= 15:
            found.append(("phone", *match.span(), True))
    return found


def shape(word: str) -> str:
    """The word with letters as a, digits as 9 and runs cut short; mixed runs become x."""
    short = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]+", "9", word.strip("\"'<>,;!?#*$%&|")))
    return re.sub("(a9){2,}a?|(9a){2,}9?", "x", short)[:24]


def features(words: list[str], at: int) -> list[str]:
    """What the model sees of a word: its shape and size, and what stands around it."""
    word, digits = words[at], digits_of(words[at])
    before = words[at - 1] if at else ""
    lead = words[at - 2] if at > 1 else ""
    cue = re.sub(r"[\W_]+", "", before.lower()) or re.sub(r"[\W_]+", "", lead.lower())
    return [f"shape {shape(word)}", f"digits {min(len(digits), 20)}", f"size {min(len(word) // 4, 10)}",
            f"cue {cue if not MARKED.search(cue) else '9'}", f"before {shape(before)[:6]}",
            f"after {shape(words[at + 1])[:6] if at + 1 < len(words) else ''}",
            f"check {luhn(digits) if len(digits) > 11 else '-'}", f"at {'@' in word}", "any"]


def chains(words: list[str]) -> list[list[int]]:
    """Runs of neighbouring words that hold a digit or an @."""
    runs: list[list[int]] = []
    for at, word in enumerate(words):
        if MARKED.search(word):
            if runs and runs[-1][-1] == at - 1:
                runs[-1].append(at)
            else:
                runs.append([at])
    return runs


class WordField:
    """A linear-chain conditional random field; plain words bound every chain."""

    def __init__(self, names: dict[str, int]) -> None:
        self.names = names
        self.weights = np.zeros((len(names) + 1, len(LABELS)))    # the last row serves unseen features
        self.steps = np.zeros((len(LABELS), len(LABELS)))

    def rows(self, words: list[str], chain: list[int]) -> np.ndarray:
        return np.array([[self.names.get(f, -1) for f in features(words, at)] for at in chain])

    def decode(self, found: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of every chain, all chains advancing one word at a time."""
        if not found:
            return []
        sizes = np.array([len(x) for x in found])
        order = np.argsort(-sizes, kind="stable")
        starts = np.cumsum(sizes) - sizes
        scores = self.weights[np.concatenate(found)].sum(1)
        best = np.zeros((len(scores), len(LABELS)), np.int64)
        state = scores[starts] + self.steps[0]
        for step in range(1, sizes.max()):
            on = order[:np.searchsorted(-sizes[order], -step, "left")]
            through = state[on][:, :, None] + self.steps
            best[starts[on] + step] = through.argmax(1)
            state[on] = through.max(1) + scores[starts[on] + step]
        labels = np.zeros(len(scores), np.int64)
        last = (state + self.steps[:, 0]).argmax(1)
        for step in range(sizes.max() - 1, -1, -1):
            on = order[:np.searchsorted(-sizes[order], -step, "left")]
            labels[starts[on] + step] = last[on]
            last[on] = best[starts[on] + step, last[on]]
        return np.split(labels, starts[1:])

    def fit(self, data: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150, keep: float = 0.02) -> None:
        """Full-batch ascent on the penalised log-likelihood by forward and backward sums."""
        size_w, size_s = np.full_like(self.weights, 1e-8), np.full_like(self.steps, 1e-8)
        for _ in range(rounds):
            grad_w, grad_s = -keep * self.weights, -keep * self.steps
            for rows, labels in data:
                scores = self.weights[rows].sum(1)
                ahead, back = [scores[0] + self.steps[0]], [self.steps[:, 0]]
                for score in scores[1:]:
                    ahead.append(score + np.logaddexp.reduce(ahead[-1][:, None] + self.steps, 0))
                for score in scores[:0:-1]:
                    back.append(np.logaddexp.reduce(self.steps + score + back[-1], 1))
                back.reverse()
                total = np.logaddexp.reduce(ahead[-1] + back[-1])
                wanted = np.eye(len(LABELS))[labels] - np.exp(np.array(ahead) + np.array(back) - total)
                for row, gap in zip(rows, wanted):
                    np.add.at(grad_w, row, gap)
                grad_s[0] += wanted[0]
                grad_s[:, 0] += wanted[-1]
                for at in range(1, len(rows)):
                    joint = ahead[at - 1][:, None] + self.steps + scores[at] + back[at] - total
                    grad_s -= np.exp(joint)
                    grad_s[labels[at - 1], labels[at]] += 1
            grad_w[-1] = 0
            size_w += grad_w**2
            size_s += grad_s**2
            self.weights += 0.5 * grad_w / np.sqrt(size_w)
            self.steps += 0.5 * grad_s / np.sqrt(size_s)


def labelled_words(line: str) -> tuple[list[str], list[int]]:
    """Words of a marked sentence and the label number of each."""
    words, labels = [], []
    for kind, inside, outside in re.findall(r"\[(\w+)\|([^\]]*)\]|([^\[]+)", line):
        # Punctuation right after a marked stretch belongs to its last word.
        if outside and words and not outside[0].isspace():
            tail, _, outside = outside.partition(" ")
            words[-1] += tail
        more = WORD.findall(inside or outside)
        words += more
        labels += [LABELS.index(kind) if kind else 0] * len(more)
    return words, labels


def train(examples: str = EXAMPLES) -> WordField:
    """Fit the model to marked sentences, one per line."""
    table = [labelled_words(line) for line in examples.strip().splitlines()]
    runs = [(words, np.array(labels), chain) for words, labels in table for chain in chains(words)]
    names = sorted({f for words, _, chain in runs for at in chain for f in features(words, at)})
    field = WordField({name: i for i, name in enumerate(names)})
    field.fit([(field.rows(words, chain), labels[chain]) for words, labels, chain in runs])
    return field


def find_spans(texts: list[str], field: WordField) -> list[list[tuple[str, int, int, bool]]]:
    """Spans of each text: those of the patterns first, then what the model adds, by start."""
    spans = [pattern_spans(t) if MARKED.search(t) else [] for t in texts]
    held = []
    for at, text in enumerate(texts):
        if MARKED.search(text):
            words = list(WORD.finditer(text))
            plain = [w.group() for w in words]
            held += [(at, [words[i] for i in chain], field.rows(plain, chain)) for chain in chains(plain)]
    for (at, words, _), labels in zip(held, field.decode([rows for _, _, rows in held])):
        edges = [0, *(np.flatnonzero(np.diff(labels)) + 1), len(labels)]
        for first, last in zip(edges, edges[1:]):
            start, end, text = words[first].start(), words[last - 1].end(), texts[at]
            while start < end and not (text[start].isalnum() or text[start] in "+("):
                start += 1
            while end > start and not (text[end - 1].isalnum()):
                end -= 1
            known = any(s < end and start < e for _, s, e, base in spans[at] if base)
            if labels[first] and start < end and not known:
                spans[at].append((LABELS[labels[first]], start, end, False))
    return spans


def finder(field: WordField | None = None):
    """A column function from text to its spans; trains the default model unless one is given."""
    field = field or train()

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for at in range(0, len(texts), 256):
                found += find_spans(texts.iloc[at:at + 256].tolist(), field)
            yield pd.Series([[dict(zip(("kind", "start", "end", "base"), s)) for s in x] for x in found], dtype=object)

    return lambda text: spans(whole(text))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans merge."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        piece = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.concat(done["out"], F.when(fresh, piece).otherwise("")).alias("out"),
                        F.greatest(done["at"], s["end"]).alias("at"))

    rest = F.aggregate(ordered, start, step,
                       lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
