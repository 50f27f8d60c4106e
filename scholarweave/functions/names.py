"""Author-name functions: splitting, title-casing, the "Mc" fix and name similarity.

All but the similarity ratio are native Column expressions.  The ratio needs the length of
a longest common subsequence, which Spark lacks; it runs as an Arrow-batched pandas UDF
with a bit-parallel algorithm, and callers first cut the candidate pairs down with
native length and Levenshtein bounds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import strip

STRAIGHT_APOSTROPHE = "'"
CURLY_APOSTROPHE = "’"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_authors(col: Column | str) -> Column:
    """Split an author list on the two-character separator ', '."""
    return F.split(_c(col), ", ")


def title_case(col: Column | str) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower the rest.

    Letters are Unicode letters, so capitals follow spaces, hyphens, full stops and
    apostrophes, as Python's ``str.title`` does.
    """
    runs = F.regexp_extract_all(_c(col), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    return F.array_join(cased, "")


def unify_apostrophes(col: Column | str) -> Column:
    """Turn every straight apostrophe into a curly one."""
    return F.translate(_c(col), STRAIGHT_APOSTROPHE, CURLY_APOSTROPHE)


def title_name(col: Column | str) -> Column:
    """Apostrophes unified, white space stripped, then title-cased (no "Mc" step)."""
    return title_case(strip(unify_apostrophes(_c(col))))


def fix_mc(col: Column | str) -> Column:
    """Upper-case the third letter of a last space-separated word that starts with 'Mc'."""
    c = _c(col)
    last = F.substring_index(c, " ", -1)
    prefix = F.substring(c, F.lit(1), F.length(c) - F.length(last))
    fixed = F.concat(prefix, F.lit("Mc"), F.upper(F.substring(last, 3, 1)),
                     F.substring(last, 4, 1 << 30))
    return F.when(last.startswith("Mc") & (F.length(last) >= 3), fixed).otherwise(c)


def normalize_name(col: Column | str) -> Column:
    """Full normalisation: apostrophes, strip, title case, then the "Mc" fix."""
    return fix_mc(title_name(col))


# ---------------------------------------------------------------------------
# Similarity ratio
# ---------------------------------------------------------------------------

def lcs_length(a: str, b: str) -> int:
    """Length of a longest common subsequence, by the bit-vector recurrence.

    Bit i of ``v`` stays set while position i of ``a`` is unmatched; each character of
    ``b`` advances the matches with one addition.
    """
    if len(a) < len(b):
        a, b = b, a
    if not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        m = masks.get(ch)
        if m:
            u = v & m
            v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio_of(a: str, b: str) -> int:
    """round-half-even(200 * LCS / (len(a) + len(b))); two empty strings give 100."""
    total = len(a) + len(b)
    if total == 0:
        return 100
    return round(200 * lcs_length(a, b) / total)


@F.pandas_udf(T.IntegerType())
def name_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    """Similarity of two names from 0 to 100 (NULL if either is NULL)."""
    out = [None if (x is None or y is None) else ratio_of(x, y) for x, y in zip(a, b)]
    return pd.Series(out, dtype="Int32")


def lengths_in_reach(length: Column, threshold: int) -> tuple[Column, Column]:
    """Lengths a partner name can have for the ratio to reach ``threshold``.

    The ratio is at most 200 * min(la, lb) / (la + lb), so la must lie in
    [lb * t / (1 - t), lb * (1 - t) / t] with t = (threshold - 0.5) / 200.
    """
    t = (threshold - 0.5) / 200.0
    lo = F.ceil(length * F.lit(t / (1 - t)) - F.lit(1e-9)).cast("int")
    hi = F.floor(length * F.lit((1 - t) / t) + F.lit(1e-9)).cast("int")
    return lo, hi


def edit_bound(threshold: int) -> float:
    """Levenshtein distance allowed per unit of total length for a ratio >= threshold.

    ratio >= threshold needs an insert/delete distance of at most (1 - 2t) * (la + lb),
    and the Levenshtein distance never exceeds the insert/delete distance.
    """
    t = (threshold - 0.5) / 200.0
    return 1 - 2 * t
