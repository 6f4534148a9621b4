"""Cuisine text: validity, class and list items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tavola.schemas import INDIAN_KEYWORDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters a number parser ignores around a value (ASCII control and space).
_PAD = "".join(chr(i) for i in range(0x21))


def is_valid_cuisines(c: Column | str = "cuisines") -> Column:
    """True unless the cuisines text is NULL, empty, or reads as NaN (any case, padded).

    A lone space, 'Naan', 'Infinity' and numbers are valid. The NaN test compares
    the trimmed, lower-cased text with the spellings of NaN instead of casting,
    since a failed cast costs an exception per row.
    """
    text = _col(c)
    reads_nan = F.lower(F.trim(text, F.lit(_PAD))).isin("nan", "+nan", "-nan")
    return text.isNotNull() & (text != F.lit("")) & ~reads_nan


def cuisine_class(
    c: Column | str = "cuisines",
    keywords: list[str] | None = None,
    match: str = "Indian",
    other: str = "World Cuisines",
) -> Column:
    """`match` if any keyword is a literal, case-insensitive substring, else `other`.

    Empty keywords are ignored; NULL text gives `other`.
    """
    words = [w.lower() for w in (keywords or INDIAN_KEYWORDS) if w]
    text = F.lower(_col(c))
    hit = F.lit(False)
    for w in dict.fromkeys(words):
        hit = hit | text.contains(F.lit(w))
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(match)).otherwise(F.lit(other))


def cuisine_items(c: Column | str = "cuisines") -> Column:
    """Distinct items of a comma-separated cuisines list: trimmed, lower-cased, non-empty."""
    parts = F.split(F.coalesce(_col(c), F.lit("")), ",")
    cleaned = F.transform(parts, lambda p: F.lower(F.trim(p, F.lit(" \t\r\n\f\u000b"))))
    return F.array_distinct(F.filter(cleaned, lambda p: p != F.lit("")))
