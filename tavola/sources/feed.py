"""The JSON listing feed: line-delimited documents, each holding a `restaurants` list.

Every leaf is read as text with a fixed schema, so a quoted "12" and a bare 12
agree and a file lacking a field still reads (the field is NULL), as does a field of
another type than expected. Malformed lines are set aside instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.schemas import DOCUMENT_SCHEMA, ENTRY_SCHEMA, FEED_PATHS, FIELDS

FEED_GLOB = "*.json"
#: Holds the text of a line that is malformed or has a field of another type.
UNREAD = "_unread"


def feed_reader_schema() -> T.StructType:
    return T.StructType([*DOCUMENT_SCHEMA.fields, T.StructField(UNREAD, T.StringType())])


def feed_reader_options() -> dict[str, str]:
    """No line fails the read: what doesn't fit is NULL, and the line's text is kept beside it."""
    return {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": UNREAD}


def read_documents(spark: SparkSession, folder: str, pattern: str = FEED_GLOB) -> DataFrame:
    """One row per feed document: file_name, modified_at and the `restaurants` list.

    A line holding an object is one document; a line holding an array gives one
    document per object in it. Blank lines give nothing; malformed lines are dropped.
    """
    raw = (
        spark.read.schema(feed_reader_schema())
        .options(**feed_reader_options())
        .option("pathGlobFilter", pattern)
        .json(folder)
    )
    return documents_from(raw)


def documents_from(raw: DataFrame) -> DataFrame:
    """The documents of a raw feed read (batch or streaming), with their file.

    A field of another type costs only that field, and an array element that is no
    object only that element; malformed lines go.
    """
    fits = F.col("restaurants").isNotNull() | F.col(UNREAD).isNull()
    documents = F.when(fits, F.array(F.struct("restaurants"))).otherwise(_unfitting_documents(F.col(UNREAD)))
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.explode(documents).alias("document"),
    ).select("file_name", "modified_at", "document.restaurants")


def _unfitting_documents(line: Column) -> Column:
    """What a row without a restaurants list stands for, given the text of its line.

    The reader gives one such row for an object, and for each element of an array of
    objects; it stands for one document whose list has another type. An array with
    other elements also gives one row only, so its objects are read here.
    """
    itself = F.array(F.struct(F.lit(None).cast(DOCUMENT_SCHEMA["restaurants"].dataType).alias("restaurants")))
    return F.coalesce(_mixed_objects(line), F.when(F.exists(line_documents(line), lambda d: d.isNotNull()), itself))


def _mixed_objects(line: Column) -> Column:
    """The documents of an array that also holds other elements; NULL for any other line."""
    kinds = F.transform(F.try_variant_get(F.try_parse_json(line), "$", "array<variant>"), F.schema_of_variant)
    elements = F.get(F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<array<string>>"), F.lit(0))
    objects = F.filter(elements, lambda _, i: F.get(kinds, i).startswith("OBJECT"))
    mixed = F.exists(kinds, lambda kind: ~kind.startswith("OBJECT"))
    return F.when(mixed, F.transform(objects, lambda text: F.from_json(text, DOCUMENT_SCHEMA)))


def loaded_documents(line: Column) -> Column:
    """The documents that a load takes from a line: its object, or the objects of its array."""
    return F.coalesce(F.filter(line_documents(line), lambda d: d.isNotNull()), _mixed_objects(line))


def line_documents(body: Column) -> Column:
    """The documents of a feed line; NULL unless the whole line is one JSON object or one array of objects.

    The JSON parser stops after a line's first value. Inside brackets it has to
    read on to the closing one, so text after the value counts as malformed.
    """

    def only(kind: T.DataType) -> Column:
        values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(kind), {"mode": "PERMISSIVE"})
        return F.get(F.filter(F.array(values), lambda found: F.size(found) == 1), F.lit(0))

    is_list = F.ltrim(body).startswith("[")
    return F.when(is_list, F.get(only(T.ArrayType(DOCUMENT_SCHEMA)), F.lit(0))).otherwise(only(DOCUMENT_SCHEMA))


def parse_lines(lines: DataFrame, body: str = "body") -> DataFrame:
    """Parse feed lines held as text (for example a line table) into document lists.

    Adds `documents` (array of documents; NULL for a line that is not a JSON
    object or array of objects) and `blank` (empty or white space only).
    """
    blank = F.trim(F.col(body), F.lit(" \t\r\n\f\u000b")) == F.lit("")
    return lines.withColumns({"blank": blank, "documents": F.when(~blank, line_documents(F.col(body)))})


def scan_summary(documents: DataFrame) -> DataFrame:
    """Per document: file_name, the restaurants list length and the element ids in order."""
    rs = F.col("restaurants")
    return documents.select(
        "file_name",
        F.when(rs.isNotNull(), F.size(rs)).cast("int").alias("restaurant_count"),
        F.transform(rs, lambda e: e["restaurant"]["id"]).alias("restaurant_ids"),
    )


def explode_restaurants(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each document's restaurants list (none for a NULL or empty list).

    Adds `position` (from 0), `present` (false for a null element) and `entry`.
    """
    cols = keep if keep is not None else [c for c in documents.columns if c != "restaurants"]
    return documents.select(
        *cols, F.posexplode("restaurants").alias("position", "entry")
    ).withColumns(
        {
            "position": F.col("position").cast("int"),
            "present": F.col("entry").isNotNull(),
        }
    )


def entry_field(path: str, entry: Column | str = "entry") -> Column:
    """A nested leaf of an entry by dotted path, e.g. 'restaurant.location.city'."""
    c = F.col(entry) if isinstance(entry, str) else entry
    for part in path.split("."):
        c = c[part]
    return c


def flatten_fields(entries: DataFrame, keep: list[str] | None = None, entry: str = "entry") -> DataFrame:
    """The 20 nested restaurant fields as flat text columns named as in the snapshot."""
    cols = keep if keep is not None else ["file_name"]
    return entries.select(
        *cols, *[entry_field(FEED_PATHS[name], entry).alias(name) for name in FIELDS]
    )


__all__ = [
    "ENTRY_SCHEMA",
    "read_documents",
    "documents_from",
    "parse_lines",
    "scan_summary",
    "explode_restaurants",
    "entry_field",
    "flatten_fields",
]
