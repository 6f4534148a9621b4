"""SimHash fingerprints of word shingles, computed in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spark's own seed for xxhash64, so hashes agree with `F.xxhash64`.
SEED = 42
#: Shingles hashed at a time, which bounds memory for very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The text's unsigned 64-bit SimHash over its word shingles, repeats included.

    A-Z is lower-cased and words are split at ASCII white space, both of which
    `bytes` does by itself. A text with fewer words than a shingle is one
    shingle; a text without words gives 0. A bit is 1 where it is set in more
    than half of the shingle hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        part = words[start : start + CHUNK + shingle_words - 1]
        shingles = (
            map(b" ".join, zip(*[part[i:] for i in range(shingle_words)]))
            if len(part) >= shingle_words
            else [b" ".join(part)]
        )
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of each text as a (signed) long."""

    @F.pandas_udf("bigint")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pd.Series(found.view(np.int64))

    return simhash(text)


def as_hex(value: Column) -> Column:
    """A long's 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def hamming(a: Column, b: Column) -> Column:
    """The number of differing bits of two longs."""
    return F.bit_count(a.bitwiseXOR(b))
