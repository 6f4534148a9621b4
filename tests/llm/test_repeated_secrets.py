"""Random keys are found however often they are copied. All keys and names are made up for the test."""

from __future__ import annotations

import random

from tavola.llm.secrets import secret_digests

LETTERS = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789"


def test_copied_keys_are_found_and_copied_names_are_not(spark):
    rng = random.Random(21)
    words = ["".join(rng.choices("abcdeilmnorstu", k=rng.randint(3, 9))) for _ in range(300)]
    keys = {copies: "".join(rng.choices(LETTERS, k=40)) for copies in (1, 5, 40, 200)}
    names = ["_".join(rng.choices(words, k=5)) + "_identifier" for _ in range(150)]
    texts = [f"token = {''.join(rng.choices(LETTERS, k=40))}" for _ in range(150)]
    texts += [f"see {key} there" for copies, key in keys.items() for _ in range(copies)]
    texts += [f"see {name} there" for i, name in enumerate(names) for _ in range(1 + 60 * (i == 0))]
    found = secret_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r["doc_id"]: r["spans"] for r in found}
    copies = sum(keys)
    assert all(spans[i] == "random:4:44" for i in range(150, 150 + copies))
    assert not any(spans[i] for i in range(150 + copies, len(texts)))
