"""Strict conversion of feed and staged text to the snapshot's number types.

Unparseable text becomes NULL; nothing raises, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.schemas import FIELD_TYPES

# Characters Spark's string-to-number cast trims around a value (ASCII control and space).
_PAD = "".join(chr(i) for i in range(0x21))
# Letters Java's float parser accepts beyond decimal and exponent notation (type suffixes, hex).
_JAVA_ONLY = "fFdDxXpP"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """A signed whole decimal number within int range (white space allowed), else NULL.

    `try_cast` is strict here whatever the ANSI setting: '4.5', '1e3' and
    out-of-range values give NULL.
    """
    return _col(c).try_cast("int")


def to_float(c: Column | str) -> Column:
    """Decimal or exponent text, or NaN/Inf/Infinity (signed, any case), as the nearest 32-bit float.

    Text holding a type suffix or hexadecimal notation ('4.2f', '0x1p3'), which
    Java's parser would accept, stays NULL. The check is a character translation,
    not a regular expression, so it stays cheap on wide tables.
    """
    text = _col(c)
    plain = F.length(F.translate(text, _JAVA_ONLY, "")) == F.length(text)
    number = F.when(plain, text.try_cast("float"))
    word = F.lower(F.trim(text, F.lit(_PAD)))
    special = (
        F.when(word.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(word.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(word.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .cast("float")
    )
    return F.coalesce(number, special)


def type_text_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast the text snapshot columns of `df` to their snapshot types, in place."""
    names = columns or [c for c in FIELD_TYPES if c in df.columns]
    casts = {}
    for name in names:
        kind = FIELD_TYPES[name]
        if isinstance(kind, T.IntegerType):
            casts[name] = to_int(name)
        elif isinstance(kind, T.FloatType):
            casts[name] = to_float(name)
    return df.withColumns(casts)
