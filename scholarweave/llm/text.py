"""Column expressions over whole texts, shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"


def whole(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """What stands between ASCII white space, in order; an empty array for null or blank text."""
    trimmed = F.btrim(whole(text), F.lit(SPACE))
    return F.when(trimmed != "", F.split(trimmed, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)
