"""Column-level building blocks: every function maps Columns to a Column and stays JVM-side."""

from tavola.functions.cuisines import cuisine_class, cuisine_items, is_valid_cuisines
from tavola.functions.ratings import rating_colour
from tavola.functions.stamps import (
    format_utc,
    parse_stamp,
    stamp_from_filename,
    valid_stamp_text,
)
from tavola.functions.text import normalize_text
from tavola.functions.typed import to_float, to_int, type_text_columns

__all__ = [
    "cuisine_class",
    "cuisine_items",
    "is_valid_cuisines",
    "rating_colour",
    "format_utc",
    "parse_stamp",
    "stamp_from_filename",
    "valid_stamp_text",
    "normalize_text",
    "to_float",
    "to_int",
    "type_text_columns",
]
