"""Readers and writers: feed JSON, staged text round trips and the country file."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

from tavola.functions import type_text_columns
from tavola.plans import stages
from tavola.plans.exports import export_snapshot, read_export
from tavola.schemas import FIELDS, SNAPSHOT_SCHEMA
from tavola.sources import feed

FEED_LINES = [
    '{"restaurants":[{"restaurant":{"id":"1","name":"A","user_rating":{"votes":"12","aggregate_rating":4.10}}},null]}',
    "",
    '{"restaurants":[{"restaurant":{"id":2,"name":"B"',
    '[{"restaurants":[]},{"restaurants":null},{"results_found":3}]',
    "   ",
    '{"restaurants":[{"restaurant":{"id":"3","user_rating":{"votes":12}}},{"restaurant":{"id":"4","user_rating":{"votes":"many"}}}]}',
    '{"restaurants":[null]}',
]


def _write(folder, name, lines, newline="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(newline.join(lines))


def test_feed_documents(spark, scratch):
    folder = f"{scratch}/feed1"
    _write(folder, "feed_a_20240101_000000.json", FEED_LINES)
    _write(folder, "feed_a_20240101_000000.json.tmp", FEED_LINES[:1])
    docs = feed.read_documents(spark, folder)
    scan = feed.scan_summary(docs).collect()
    counts = sorted((r["restaurant_count"] if r["restaurant_count"] is not None else -1) for r in scan)
    # Object lines are one document each, the array line three; the malformed and blank lines none.
    assert counts == [-1, -1, 0, 1, 2, 2]
    assert {r["file_name"] for r in scan} == {"feed_a_20240101_000000.json"}
    flat = feed.flatten_fields(feed.explode_restaurants(docs, keep=["file_name"]))
    rows = {r["restaurant_id"]: r for r in flat.collect()}
    assert rows["1"]["aggregate_rating"] == "4.10" and rows["1"]["votes"] == "12"
    assert rows["3"]["votes"] == "12" and rows["4"]["votes"] == "many"
    assert None in rows and rows[None]["restaurant_name"] is None
    typed = {r["restaurant_id"]: r["votes"] for r in type_text_columns(flat).collect()}
    assert typed[3] == 12 and typed[4] is None and typed[1] == 12


# Made-up values chosen to break naive delimited text: tabs, quotes, escapes, line breaks, padding.
TRICKY = [
    "plain", "", " ", "  padded  ", "tab\there", 'quote"inside', '"', "back\\slash", "ends\\",
    "line\nbreak", "crlf\r\nbreak", "ünïcödé ✓", "\\N", "NA", 'mix\t"\\\n', "trailing\\\"",
]


def test_tsv_round_trip(spark, scratch):
    rows = []
    for i, text in enumerate(TRICKY + [None]):
        rows.append((i, text, i % 3 if i % 4 else None, text, text, None, text, float(i) / 3, float("nan") if i == 2 else -1.5,
                     text, 1e-3 * i, text, 0, 1, None, 0, 4, 4.4, text, 2**31 - 1 if i == 1 else i))
    df = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    out = f"{scratch}/export1"
    export_snapshot(df, out)
    back = read_export(spark, out)
    want = sorted(df.collect(), key=lambda r: r[0])
    got = sorted(back.collect(), key=lambda r: r[0])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(b, float) and math.isnan(b):
                assert isinstance(a, float) and math.isnan(a)
            else:
                assert a == b, (a, b)
    # Every file carries the header; the destination may not exist already.
    for name in os.listdir(out):
        if name.endswith(".csv"):
            with open(os.path.join(out, name), encoding="utf-8") as f:
                assert f.readline().rstrip("\n").split("\t")[0] == "Restaurant ID"
    try:
        export_snapshot(df, out)
        raise AssertionError("writing into an existing folder must fail")
    except Exception as exc:
        assert "already exists" in str(exc).lower()


def test_fields_listed_once():
    assert len(FIELDS) == 20 and len(set(FIELDS)) == 20


def test_rank_by_name_is_global(spark):
    from tavola.plans.stages import rank_by_name

    # Made-up file names, spread over many partitions, including non-ASCII and mixed case.
    names = [f"feed_{i:05d}.json" for i in range(997)] + ["Feed_A.json", "feed_é.json", "feed_Z.json"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string").repartition(7)
    got = {r["file_name"]: r["rank"] for r in rank_by_name(df).collect()}
    want = {n: i + 1 for i, n in enumerate(sorted(names, key=lambda s: s.encode("utf-8")))}
    assert got == want


def test_a_mistyped_field_costs_only_itself(spark, scratch):
    # Made-up lines: an object field holding text, a list holding text, and text after a document.
    lines = [
        '{"restaurants":[{"restaurant":{"id":"1","name":"A","location":"oops"}},{"restaurant":{"id":"2","price_range":4.20}}]}',
        '[{"restaurants":[{"restaurant":{"id":"3","user_rating":[1]}}]},{"restaurants":[]}]',
        '{"restaurants":"none"}',
        '{"restaurants":[',
        "5",
    ]
    _write(f"{scratch}/feed-mistyped", "feed_a.json", lines)
    docs = feed.read_documents(spark, f"{scratch}/feed-mistyped")
    scan = feed.scan_summary(docs)
    found = [r["restaurant_ids"] for r in scan.collect()]
    assert sorted(found, key=repr) == sorted([["1", "2"], ["3"], [], None], key=repr)
    assert scan.count() == docs.count() == 4
    flat = feed.flatten_fields(feed.explode_restaurants(docs, keep=["file_name"]))
    rows = {r["restaurant_id"]: r for r in flat.collect()}
    assert rows["1"]["restaurant_name"] == "A" and rows["1"]["city"] is None
    assert rows["2"]["price_range"] == "4.20"


def test_objects_of_a_mixed_array_are_documents(spark, scratch):
    one = '{"restaurants":[{"restaurant":{"id":"1"}}]}'
    lines = [f'[1, {one}, "{{}}", null, [2], {{}}]', f"[null, {one}, {one}]", f'[{{"restaurants":5}}, {one}]',
             '{"restaurants":"x"}', "[1, 2]", "[]", "null", "5", f"[1, {one}"]
    for i, line in enumerate(lines):
        _write(f"{scratch}/mixed", f"f{i}.json", [line])
    scan = feed.scan_summary(feed.read_documents(spark, f"{scratch}/mixed")).collect()
    found = sorted((r["file_name"], r["restaurant_count"] or 0) for r in scan)
    assert found == [("f0.json", 0), ("f0.json", 1), ("f1.json", 1), ("f1.json", 1), ("f2.json", 0), ("f2.json", 1), ("f3.json", 0)]
