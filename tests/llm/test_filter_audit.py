"""The filter audit against applying every order of the filters document by document.

All texts and labels are made up for the test.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from tavola.llm.filter_audit import filter_audit

RNG = random.Random(11)
WORDS = [f"w{i}" for i in range(400)]


def texts():
    for _ in range(60):
        words = RNG.choices(WORDS[: RNG.choice([40, 400])], k=RNG.choice([49, 50, 51, 90]))
        yield " ".join(w.upper() if RNG.random() < RNG.choice([0, 0.2]) else w for w in words) + RNG.choice(["", "", " #"])
    yield from [None, "", "", " \t", "é É", "A" * 5000]


def brute(rows, quality, toxic):
    fails, firsts = {}, {}
    for i, text, _ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in firsts,
        }
        firsts.setdefault(text, i)
        fails[i] = {f for f, failed in tests.items() if failed}
    out, shapley = [], Counter()
    for part in {source or "" for _, _, source in rows}:
        ids = {i for i, _, source in rows if (source or "") == part}
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in fails[i]}
                redundant = sum(f in fails[i] for i in ids - left)
                left -= gone
                shapley[part, f] += len(gone)
                out.append((
                    part, "".join(order), step, len(left), len(gone), redundant, sum(fails[i] == {f} for i in ids),
                    len(gone & quality), len(gone & toxic), f,
                ))
    return {(*row[:-1], shapley[row[0], row[-1]]) for row in out}


def test_every_order_equals_brute_force(spark):
    found = list(texts())
    rows = [(i, t, RNG.choice(["news", "web", None])) for i, t in enumerate([*found, *RNG.choices(found, k=30)])]
    labels = [(i, RNG.choice([0, 1, None]), RNG.choice([0, 1])) for i in range(0, len(rows), 2)]
    docs = spark.createDataFrame([(*r, 5, 7) for r in rows], "doc_id long, text string, source string, row int, n int")
    audit = filter_audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    want = brute(rows, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1})
    assert len(audit) == len(want) and {tuple(r) for r in audit} == want


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (None, "a", "x"), (1, "a", "x")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit(docs.limit(0), labels).count() == 0
    last = filter_audit(docs, labels).where("filter_order = 'EBCDA' AND step = 5").first()
    assert last.asDict() == {
        "part": "x", "filter_order": "EBCDA", "step": 5, "kept": 0, "removed": 3, "redundant": 0, "unique_fails": 3,
        "good_lost": 0, "toxic_lost": 0, "shapley": 360,
    }
