"""Exact duplicates against a plain grouping of whole texts. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tavola.llm.exact_duplicates import CHUNK, Polynomial, exact_duplicates

LONG = "ö" * 9_000 + "x" * 50_000
TEXTS = [None, "", " ", "a", "a", "A", "a\0", "\0a", "a", LONG, LONG + "y", LONG, "y" + LONG[1:], *["copy"] * 300, *"bcdefgh"]


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    return {
        (i, max(g), len(g), i == max(g), hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for i in g
    }


@pytest.mark.parametrize("polynomial", [None, Polynomial((7, 5), (3, 2))], ids=["usual", "colliding"])
def test_equals_grouping_by_text(spark, polynomial):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, size int, `keep.id` string")
    assert {tuple(r) for r in exact_duplicates(docs, polynomial=polynomial).collect()} == expected(rows)


def test_fingerprints_of_parts_combine():
    polynomial, rng = Polynomial(), random.Random(1)
    data = np.frombuffer(rng.randbytes(3 * CHUNK + 17), np.uint8)
    slow = [sum(int(x) * pow(b, len(data) - 1 - i, p) for i, x in enumerate(data)) % p for b, p in zip(polynomial.bases, polynomial.primes)]
    assert list(polynomial.of(data).residues) == slow
    for cut in (0, 1, CHUNK, 2 * CHUNK + 5, len(data)):
        assert polynomial.combine(polynomial.of(data[:cut]), polynomial.of(data[cut:])) == polynomial.of(data)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "t"), (1, "t"), (None, "t"), (None, "u"), (None, "u"), (3, "v")], "doc_id long, text string")
    found = exact_duplicates(docs).groupBy("keep_id", "group_size").agg({"kept": "count", "doc_id": "max"}).collect()
    assert {tuple(r)[:3] for r in found} == {(1, 3, 3), (None, 2, 2), (3, 1, 1)}
    assert exact_duplicates(docs).where("kept").count() == 3
    assert exact_duplicates(docs.limit(0)).count() == 0
