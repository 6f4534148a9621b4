"""Checked loading: each record stored or set aside exactly once, wherever its file is cut. All records are made up."""

from __future__ import annotations

import os

from tavola.plans.checked_load import checked_load, staged_records
from tavola.schemas import DISPLAY_HEADERS, SNAPSHOT_TABLE
from tavola.sources import tables
from tavola.workspace import fresh_folder, scratch_database


def _record(id="5", name="Five", address="A", votes="10", rating="4.5"):
    return "\t".join([id, name, "1", "C", address, "L", "L, C", "1.0", "2.0", "Kerala", "100", "X", "0", "0", "0", "0", "2", rating, "Good", votes])


def _write(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(["\t".join(DISPLAY_HEADERS), *records]))


def test_sound_records_are_loaded_and_others_kept(spark):
    folder, db = fresh_folder(spark, "t-checked"), scratch_database(spark, "t_checked")
    two_lines = _record("6", address='"1 Road,\n\n2nd \\"floor\\""', votes="many")
    _write(folder, "listing_a_20240101_000000.csv", [
        _record(), two_lines, "", _record("", votes="4,2", rating="n/a"), "a\tb", _record("7", '"a\tb"', '"x\ny"'), _record("x"),
    ])
    _write(folder, "listing_b_20240102_000000.csv", [_record("8"), _record("")])
    found = {(r["file_name"][8], r["line_no"]): (r["record"], r["problems"]) for r in checked_load(spark, folder, db).collect()}
    assert found == {
        ("a", 3): (two_lines, ["unparsed:votes"]),
        ("a", 7): (_record("", votes="4,2", rating="n/a"), ["no_id", "unparsed:aggregate_rating", "unparsed:votes"]),
        ("a", 8): ("a\tb", ["width"]),
        ("a", 11): (_record("x"), ["unparsed:restaurant_id"]),
        ("b", 3): (_record(""), ["no_id"]),
    }
    rows = tables.scan(spark, db, SNAPSHOT_TABLE).select("restaurant_id", "restaurant_name", "address", "file_date").collect()
    assert sorted(map(tuple, rows)) == [
        (5, "Five", "A", "20240101_000000"), (7, "a\tb", "x\ny", "20240101_000000"), (8, "Five", "A", "20240102_000000"),
    ]
    assert [r["job_status"] for r in tables.scan(spark, db, "run_log").collect()] == ["SUCCEEDED"] * 2


def test_a_file_read_in_many_pieces_gives_the_same_records(spark):
    folder = fresh_folder(spark, "t-pieces")
    records = [_record(str(i), address='"first\nsecond\nthird"' if i % 3 == 0 else "A") for i in range(400)]
    _write(folder, "listing_a_20240101_000000.csv", records)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 20
        found = staged_records(spark, folder).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [r["record"] for r in found] == records
    assert found[1]["line_no"] == 5 and found[-1]["line_no"] == 1 + 400 + 2 * 133
