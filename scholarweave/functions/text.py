"""Text helpers as native Column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII controls, separators and the
# Unicode space characters.
_WS = r"[\s\p{Z}\x1c-\x1f\x85]"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space, newlines and Unicode spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def non_empty_terms(arr: Column) -> Column:
    """Strip every element of a string array and drop the empty ones."""
    return F.filter(F.transform(arr, lambda x: strip(x)), lambda x: F.length(x) > 0)


def split_keywords(col: Column | str) -> Column:
    """Keyword terms of a ';'-separated cell: split, strip each, drop empties, once each.

    A comma belongs to the term; case is kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.array_distinct(non_empty_terms(F.split(c, ";")))


# HTML entities decoded in text content; '&amp;' is decoded last so that an escaped
# entity such as '&amp;lt;' becomes the literal text '&lt;'.
HTML_ENTITIES = [
    ("&#39;", "'"), ("&#x27;", "'"), ("&apos;", "'"),
    ("&#8217;", "’"), ("&rsquo;", "’"), ("&#8216;", "‘"), ("&lsquo;", "‘"),
    ("&#8220;", "“"), ("&ldquo;", "“"), ("&#8221;", "”"), ("&rdquo;", "”"),
    ("&#8211;", "–"), ("&ndash;", "–"), ("&#8212;", "—"), ("&mdash;", "—"),
    ("&quot;", '"'), ("&#34;", '"'), ("&lt;", "<"), ("&#60;", "<"), ("&gt;", ">"), ("&#62;", ">"),
    ("&nbsp;", " "), ("&#160;", " "),
    ("&amp;", "&"), ("&#38;", "&"),
]


def decode_entities(col: Column) -> Column:
    """Decode the HTML entities listed in ``HTML_ENTITIES``."""
    out = col
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def html_text(col: Column) -> Column:
    """Text content of an HTML fragment: tags removed, entities decoded, trimmed."""
    return strip(decode_entities(F.regexp_replace(col, r"<[^>]*>", "")))


def publication_year(col: Column | str) -> Column:
    """First four characters of a date text such as '2019/5/3'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 4)


def cited_by(col: Column | str) -> Column:
    """Third white-space-separated token of 'Cited by N'; NULL when there are fewer."""
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.split(strip(c), r"\s+")
    return F.try_element_at(tokens, F.lit(3))


def parse_count(col: Column | str, dtype: str = "long") -> Column:
    """Text to a number; sentinels and malformed text give NULL instead of an error."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(dtype)


def utc_trunc(unit: str, moment: Column | str) -> Column:
    """Start of the UTC hour, day or month that holds ``moment``, in any session time zone."""
    zone = F.current_timezone()
    return F.from_utc_timestamp(F.date_trunc(unit, F.to_utc_timestamp(moment, zone)), zone)
