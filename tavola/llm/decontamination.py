"""Finding benchmark items inside documents, small edits included.

An item of n characters may differ by n // CHARS_PER_ERROR edits. Cut into one
piece more than that budget, it must hold at least one piece unchanged, so
exact piece hits are the only places to look at; Myers' bit-parallel edit
distance decides there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StringType, StructType

from tavola.workspace import stored

#: One edit is forgiven for every so many characters of an item.
CHARS_PER_ERROR = 14
#: Characters of benchmark text sent to the tasks at a time; a larger benchmark takes several passes.
BLOCK_CHARS = 2_000_000

WORDS = re.compile(r"\w+")


def plain(text: str | None) -> str:
    """Lower-case words with single blanks between them; punctuation and layout don't count."""
    return " ".join(WORDS.findall((text or "").lower()))


class Pattern:
    """An item's text prepared for Myers' search, forwards and backwards."""

    def __init__(self, item: object, text: str, errors: int):
        self.item, self.text, self.errors = item, text, errors
        self.forward, self.backward = letter_masks(text), letter_masks(text[::-1])

    def pieces(self) -> Iterator[tuple[int, str]]:
        """One piece more than the errors allowed, with where each starts."""
        cuts = [i * len(self.text) // (self.errors + 1) for i in range(self.errors + 2)]
        for start, end in zip(cuts, cuts[1:]):
            yield start, self.text[start:end]

    def best_match(self, text: str) -> tuple[int, int, int] | None:
        """Fewest errors, start and end of the closest passage, if it is within the errors allowed."""
        errors, end = best_end(self.forward, len(self.text), text)
        if errors > self.errors:
            return None
        _, length = best_end(self.backward, len(self.text), text[:end][::-1])
        return errors, end - length, end


def letter_masks(text: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, letter in enumerate(text):
        masks[letter] = masks.get(letter, 0) | 1 << i
    return masks


def best_end(masks: dict[str, int], size: int, text: str) -> tuple[int, int]:
    """Fewest edits that turn the pattern into a passage of `text`, and where the first such passage ends.

    Myers (1999): the column of the edit matrix is held as bits of its vertical
    differences, here in one integer of any length.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = full, 0, size
    best = (size, 0)
    for at, letter in enumerate(text, start=1):
        same = masks.get(letter, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        rises = minus | ~(diagonal | plus) & full
        falls = plus & diagonal
        if rises & top:
            score += 1
        elif falls & top:
            score -= 1
        rises, falls = rises << 1, falls << 1
        plus = (falls | ~(diagonal | rises)) & full
        minus = rises & diagonal & full
        if score < best[0]:
            best = (score, at)
    return best


class Matcher:
    """All pieces of a block of items in one automaton."""

    def __init__(self, items: list[tuple[object, str]]):
        found: dict[str, list[tuple[Pattern, int]]] = {}
        for item, text in items:
            pattern = Pattern(item, text, len(text) // CHARS_PER_ERROR)
            for start, piece in pattern.pieces():
                found.setdefault(piece, []).append((pattern, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[object, int, str]]:
        """Each item found in a plain text once: item, errors and the closest passage."""
        best: dict[Pattern, tuple[int, int, int]] = {}
        tried: set[tuple[Pattern, int]] = set()
        for last, (length, places) in self.automaton.iter(text):
            for pattern, start in places:
                expected = last + 1 - length - start
                if (pattern, expected) in tried or best.get(pattern, (1,))[0] == 0:
                    continue  # the same passage again, or nothing closer can come
                size, errors = len(pattern.text), pattern.errors
                low = max(0, expected - errors)
                window = text[low : expected + size + 2 * errors + 1]
                tried.add((pattern, expected))
                hit = pattern.best_match(window)
                if hit and hit[0] < best.get(pattern, (errors + 1,))[0]:
                    best[pattern] = (hit[0], low + hit[1], low + hit[2])
        for pattern, (errors, start, end) in best.items():
            yield pattern.item, errors, text[start:end]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The items' plain texts in lists of bounded size; items without a word are left out."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        text = plain(text)
        if text:
            if block and size + len(text) > BLOCK_CHARS:
                yield block
                block, size = [], 0
            block.append((item, text))
            size += len(text)
    yield block


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of doc_id and item_id where the document holds the item, with its errors and the passage.

    Texts are compared as lower-case words. A pair is returned once per document
    row, with its closest passage. NULL and empty texts and items match nothing.
    The benchmark is the query set: it goes to the tasks in blocks of bounded
    size and every document is searched whole, without a shuffle.
    """
    spark = documents.sparkSession
    doc_type, item_type = documents.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = StructType().add("doc_id", doc_type).add("item_id", item_type)
    schema = schema.add("errors", IntegerType()).add("passage", StringType())
    kinds = to_arrow_schema(schema)
    result = None
    for block in _blocks(benchmark):
        items = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(items.value) if items.value else None
            for batch in batches:
                rows = [
                    dict(zip(kinds.names, (doc_id, *match)))
                    for doc_id, text in zip(*[column.to_pylist() for column in batch.columns])
                    if matcher
                    for match in matcher.matches(plain(text))
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

        found = documents.select("doc_id", "text").mapInArrow(search, schema)
        result = found if result is None else result.union(found)
    return result


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, each row judged by its own text whatever its doc_id."""
    numbered, _ = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    searched = numbered.select(F.col("_row").alias("doc_id"), "text")
    leaked = benchmark_matches(searched, benchmark).select(F.col("doc_id").alias("_row")).distinct()
    return numbered.join(leaked, "_row", "left_anti").select(*documents.columns)
