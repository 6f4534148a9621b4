"""Documents with identical texts, found by polynomial fingerprints and confirmed byte by byte.

A text's bytes are the digits of a number in a large base, taken modulo two
primes. Chunks of a text are hashed on their own and combined by shifting the
left part by the right part's length, so a text of any length needs the memory
of a chunk only. Texts that share fingerprint and length are then compared chunk by
chunk in one aggregation: at each place of a group, the smallest and the largest
chunk must be the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.groups import with_group
from tavola.llm.text import whole_text
from tavola.workspace import remove_stored, stored

#: The two largest primes below 2**31, so that a product of residues fits 62 bits.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1812433253)
#: Bytes hashed at a time: 2**13 products of a byte and a residue add up exactly in a double.
CHUNK = 1 << 13


class Part(NamedTuple):
    """The fingerprint of some bytes: a residue for each prime, and how many bytes they are."""

    residues: tuple[int, ...]
    size: int


class Polynomial:
    """Fingerprints modulo given primes, each with a base of its own."""

    def __init__(self, primes: tuple[int, ...] = PRIMES, bases: tuple[int, ...] = BASES):
        self.primes, self.bases = primes, bases
        powers = [[pow(b, k, p) for k in range(CHUNK - 1, -1, -1)] for b, p in zip(bases, primes)]
        self.powers = np.array(powers, np.float64).T

    def combine(self, left: Part, right: Part) -> Part:
        """The fingerprint of the left bytes followed by the right ones."""
        shifted = (
            (x * pow(b, right.size, p) + y) % p for x, y, b, p in zip(left.residues, right.residues, self.bases, self.primes)
        )
        return Part(tuple(shifted), left.size + right.size)

    def of(self, data: np.ndarray) -> Part:
        """The fingerprint of an array of bytes, a chunk at a time."""
        whole = Part((0,) * len(self.primes), 0)
        for start in range(0, len(data), CHUNK):
            chunk = data[start : start + CHUNK]
            sums = chunk.astype(np.float64) @ self.powers[CHUNK - len(chunk) :]
            part = Part(tuple(int(s) % p for s, p in zip(sums, self.primes)), len(chunk))
            whole = self.combine(whole, part) if start else part
        return whole


def fingerprints(text: Column, polynomial: Polynomial) -> Column:
    """Each text's residues in one long."""

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.cast(pa.large_binary())
            ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
            data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
            found = (polynomial.of(data[a:b]).residues for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))
            yield pa.array([sum(r << (31 * i) for i, r in enumerate(residues)) for residues in found], pa.int64())

    return fingerprint(text)


def _unequal(documents: DataFrame, marks: DataFrame, repeated: DataFrame) -> DataFrame:
    """Keys (fingerprint, size) that different texts share.

    `documents` has id, text and check; `marks` has the same id and check with the
    key. Only texts with a repeated key are taken apart. Copies fold into one
    chunk for each place before the shuffle, so a crowd of them costs no more than two.
    """
    suspects = marks.join(repeated.select("fingerprint", "size"), ["fingerprint", "size"], "left_semi")
    suspects = suspects.select(F.col("id").alias("_id"), F.col("check").alias("_check"), "fingerprint", "size").distinct()
    met = documents.join(suspects, F.col("id").eqNullSafe(F.col("_id")) & (F.col("check") == F.col("_check")))
    places = F.sequence(F.lit(0), F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / CHUNK).cast("int"))
    chunks = met.select("fingerprint", "size", F.col("text").cast("binary").alias("bytes"), F.explode(places).alias("place")).select(
        "fingerprint", "size", "place", F.substring("bytes", F.col("place") * CHUNK + 1, F.lit(CHUNK)).alias("chunk")
    )
    ends = chunks.groupBy("fingerprint", "size", "place").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    return ends.where("low != high").select("fingerprint", "size").distinct()


def exact_duplicates(
    documents: DataFrame,
    normal: Callable[[Column], Column] = whole_text,
    id_column: str = "doc_id",
    text_column: str = "text",
    polynomial: Polynomial | None = None,
) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256.

    Texts are equal if `normal` makes them identical; by default they are taken as
    they are, with NULL as the empty text. Of each group the row with the largest
    id stays; if rows share that id, one of them does. NULL ids come last, and a
    group without any other id has the keep_id NULL. An empty table gives no rows.
    Other columns play no part, whatever their names.

    The texts are read twice and, if repeated ones are too many to broadcast their
    ids, shuffled once. Texts that differ behind one fingerprint are told apart by
    their SHA-256.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), normal(F.col(text_column)).alias("text"))
    texts = texts.withColumn("check", F.xxhash64("text"))
    marks, marked = stored(
        texts.select(
            "id", "check", F.monotonically_increasing_id().alias("row"), F.octet_length("text").alias("size"),
            fingerprints(F.col("text"), polynomial or Polynomial()).alias("fingerprint"), F.sha2("text", 256).alias("sha256"),
        ),
        "text-fingerprints",
    )
    key = ["fingerprint", "size"]
    repeated = marks.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    unequal, compared = stored(_unequal(texts, marks, repeated), "unequal-texts")

    told_apart = marks.join(unequal.withColumn("unequal", F.lit(True)), key, "left").select(
        "id", "row", "sha256", *key, F.when(F.col("unequal"), F.col("sha256")).otherwise("").alias("variant")
    )
    key = [*key, "variant"]
    groups, grouped = stored(
        told_apart.groupBy(key).agg(F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("n")).where("n > 1"),
        "text-groups",
    )
    found = with_group(told_apart, groups, key, "n").select(
        F.col("id").alias(id_column),
        F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )
    result, _ = stored(found, "exact-duplicates")
    remove_stored(spark, marked, compared, grouped)
    return result
