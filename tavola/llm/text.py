"""Small column helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_text(text: Column) -> Column:
    """The text itself, NULL read as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str) -> Column:
    """Non-empty words between runs of the separator characters (a regular-expression class)."""
    return F.array_remove(F.split(text, f"{separators}+"), "")


#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` worked out once a row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def count_of(condition: Column) -> Column:
    """How many rows meet the condition, as an aggregate."""
    return F.coalesce(F.sum(F.when(condition, 1).otherwise(0)), F.lit(0))
