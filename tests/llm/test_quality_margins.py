"""Learned quality rules keep no junk of the kind they were shown. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from tavola.llm.quality import judged, learn_rules


@pytest.mark.parametrize("seed", range(6))
def test_no_junk_is_kept(spark, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(210)]
    texts = texts[:150] + [" ".join(w + "###" for w in t.split()) for t in texts[150:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(210)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in judged(docs, learn_rules(docs, labels)).where("kept").collect()}
    assert kept == set(range(150))
