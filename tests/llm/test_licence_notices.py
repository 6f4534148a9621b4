"""Licence notices against a plain search, and mentions that are no notices."""

from __future__ import annotations

import random
import re
from collections import Counter

from tavola.llm.licences import LICENCES, PHRASES, licence_scan

RNG = random.Random(11)
FILLER = ["".join(RNG.choices("abdeilmnorstu", k=RNG.randint(3, 8))) for _ in range(300)] + "the of under this is a in".split()


def filler(n):
    return " ".join(RNG.choices(FILLER, k=n))


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    return licence_scan(docs).orderBy("doc_id").collect()


def test_notices_inside_other_text_are_all_found(spark):
    chosen = [RNG.sample(LICENCES, RNG.randint(0, 4)) for _ in range(120)]
    texts = [" ".join([filler(40), *[f"{x.notice.title()}. {filler(25)}" for x in some]]) for some in chosen]
    for row, some, text in zip(scan(spark, texts), chosen, texts):
        named = {label for phrase, label in PHRASES.items() if phrase in text.lower()}
        assert row["labels"] == ",".join(sorted({x.label for x in some} | named))
        assert (row["score"] == 1) == bool(some)


def test_a_mention_is_no_notice(spark):
    texts = ["We will never use the GNU General Public License here.", "Licensed under GPL v3", "gpl", "under gpl",
             "the creative commons attribution team", "Released under the GNU Lesser General Public License, version 2.1",
             "license gnu the under licensed general version public 3", None, ""]
    assert [r["labels"] for r in scan(spark, texts)] == ["", "gpl", "", "", "", "lgpl", "", "", ""]


def test_phrase_places_equal_a_plain_search(spark):
    pool = [*PHRASES, "under the mit", "license", "apache license", "cc by", "CC-BY-NC", *FILLER[:5]]
    texts = [" ".join(RNG.choices(pool, k=RNG.randint(0, 60))) for _ in range(200)] + ["x " * 60_000 + "under the MIT license"]
    for row, text in zip(scan(spark, texts), texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        found = Counter()
        for phrase in PHRASES:
            parts = phrase.split()
            found.update({(i, phrase): 1 for i in range(len(words)) if words[i : i + len(parts)] == parts})
        starts = [i for i, _ in found]
        assert (row["n_words"], row["n_base"]) == (len(words), len(found))
        assert (row["first_word"], row["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
        assert row["base_labels"] == ",".join(sorted({PHRASES[p] for _, p in found}))


def test_an_empty_table_gives_no_rows(spark):
    assert licence_scan(spark.createDataFrame([], "doc_id long, text string")).collect() == []
