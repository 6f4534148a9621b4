"""A repaired summary equals one built anew, and gaps are filled as a plain search fills them."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tavola.operators.snapshot import snapshot_order, valid_cuisine_filter
from tavola.plans import inputs, repairs
from tavola.plans.summary import build_summary
from tavola.plans.warehouse import store_summary
from tavola.schemas import BATCH_COLUMN, COUNTRY_TABLE, RUN_LOG_TABLE, SNAPSHOT_TABLE, SUMMARY_COLUMNS, SUMMARY_TABLE
from tavola.sources import tables
from tavola.workspace import scratch_database


@pytest.fixture(params=["odd", "sf0001", "sf001"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(df):
    return sorted(map(repr, df.select(*SUMMARY_COLUMNS).collect()))


def test_a_withdrawn_batch_leaves_no_trace(spark, folder, monkeypatch):
    sightings, countries = inputs.sightings(spark, folder), inputs.countries(spark, folder)
    batch = inputs.newest_batch(sightings, rank=2)
    db = scratch_database(spark, "t_withdraw")
    tables.create_tables(spark, db)
    tables.append_snapshot(sightings, db)
    tables.replace_countries(countries, db)
    store_summary(spark, sightings, countries, db)
    expected = rows(build_summary(sightings.where(sightings[BATCH_COLUMN] != batch), countries))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(repairs, "drop_summary_partitions", stop)
        with pytest.raises(RuntimeError):
            repairs.withdraw_batch(spark, db, batch)
    for _ in range(2):
        repairs.withdraw_batch(spark, db, batch)
        assert rows(tables.scan(spark, db, SUMMARY_TABLE)) == expected
    left = tables.scan(spark, db, SNAPSHOT_TABLE)
    assert left.where(left[BATCH_COLUMN] == batch).isEmpty()
    assert left.count() == sightings.where(sightings[BATCH_COLUMN] != batch).count()
    log = tables.scan(spark, db, RUN_LOG_TABLE).where("job_step = 'withdraw_batch'").collect()
    assert sorted(r["job_status"] for r in log) == ["FAILED", "SUCCEEDED", "SUCCEEDED"]


def test_corrected_countries_reach_the_summary(spark, folder):
    sightings, countries = inputs.sightings(spark, folder), inputs.countries(spark, folder)
    names = {r["country_code"]: r["country"] for r in countries.collect()}
    first, second = sorted(names)[:2]
    # Two codes swap names and an unlisted one gets a name.
    new = {first: names[second], second: names[first], 900: "New"}
    corrections = spark.createDataFrame([*new.items()], "country_code int, country string")
    db = scratch_database(spark, "t_correct")
    store_summary(spark, sightings, countries, db)
    tables.replace_countries(countries, db)
    corrected = spark.createDataFrame([*(names | new).items()], "country_code int, country string")
    for _ in range(2):
        repairs.correct_countries(spark, db, corrections)
        assert rows(tables.scan(spark, db, SUMMARY_TABLE)) == rows(build_summary(sightings, corrected))
    assert sorted(map(tuple, tables.scan(spark, db, COUNTRY_TABLE).collect())) == sorted((names | new).items())


def number(x):
    return x is not None and not math.isnan(x)


def test_gaps_are_filled_from_the_next_row_that_knows(spark, folder):
    sightings, countries = inputs.sightings(spark, folder), inputs.countries(spark, folder)
    codes = {r["country_code"] for r in countries.collect()}
    has = {
        ("country_code",): lambda r: r["country_code"] in codes,
        **{(c,): lambda r, c=c: bool((r[c] or "").strip()) for c in ("city", "address", "locality", "locality_verbose")},
        ("longitude", "latitude"): lambda r: number(r["longitude"]) and number(r["latitude"]) and (r["longitude"], r["latitude"]) != (0, 0),
        ("average_cost_for_two", "currency"): lambda r: number(r["average_cost_for_two"]) and r["currency"] is not None,
        ("price_range",): lambda r: r["price_range"] is not None,
    }
    ordered = defaultdict(list)
    for r in valid_cuisine_filter(sightings).orderBy("restaurant_id", *snapshot_order()).collect():
        ordered[r["restaurant_id"]].append(r)
    expected = {}
    for i, seen in ordered.items():
        found = {c: next((r for r in seen if test(r)), seen[0]) for c, test in has.items()} if i is not None else {}
        taken = {c: r for c, r in found.items() if r is not seen[0] and not has[c](seen[0])}
        expected[i] = {name: r[name] for c, r in taken.items() for name in c}
    plain = {r["restaurant_id"]: r for r in build_summary(sightings, countries).collect()}
    completed = repairs.completed_summary(spark, folder).collect()
    assert len(completed) == len(plain) == len(expected)
    for r in completed:
        i = r["restaurant_id"]
        assert r["filled"] == [c for c in SUMMARY_COLUMNS if c in expected[i]]
        for c in SUMMARY_COLUMNS[:-1]:
            assert repr(r[c]) == repr(expected[i].get(c, plain[i][c]))
    assert any(r["filled"] for r in completed) or len(completed) < 100
