"""The summary: a hand-worked golden case, filter order, and laws over the real tables."""

from __future__ import annotations

import pytest

from tavola.plans.summary import build_summary
from tavola.schemas import COUNTRY_SCHEMA, SIGHTING_SCHEMA
from tests.compare import multiset

B1, B2 = "20240101_090000", "20240102_090000"


def _row(rid, fd, code, cuisines, rating, votes, city):
    return (rid, "Name", code, city, "Addr", "Loc", "Loc, City", 1.0, 2.0, cuisines, 100.0, "Cur",
            0, 0, 0, 0, 2, rating, "Good", votes, fd)


GOLDEN = {
    "a": _row(1, B1, 1, "North Indian, Chinese", 3.0, 10, "Pune"),
    "b": _row(1, B2, 1, "North Indian, Chinese", 4.5, 8, "Pune"),
    "c": _row(2, B1, 216, "Pizza", 4.0, 5, "Austin"),
    "d": _row(2, B2, 216, "", 4.1, 6, "Austin"),
    "e": _row(3, B1, 999, "KERALA", 0.0, 0, None),
    "f": _row(4, B1, 1, None, 3.0, 1, "Pune"),
    "g": _row(5, B1, 1, "NaN", 3.0, 1, "Pune"),
    "h": _row(6, B1, 1, "Modern Indian", 2.0, 1, "Pune"),
    "i": _row(6, B2, 216, "Modern Indian", 2.0, 2, "Austin"),
    "j": _row(7, B2, 1, "Cafe", 3.5, 7, "Pune"),
    "k": _row(7, B2, 1, "Mithai", 3.7, 9, "Pune"),
    "l": _row(8, "bad", 1, "Cafe", 5.0, 99, "Pune"),
    "m": _row(8, B1, 1, "Cafe", 2.5, 1, "Pune"),
    "n": _row(9, B2, 1, "Naan", 4.4, 3, "Pune"),
    "o": _row(None, B1, 1, "Cafe", 3.0, 1, "Pune"),
    "p": _row(None, B2, 1, "Cafe", 3.0, 2, "Pune"),
}


@pytest.fixture(scope="module")
def golden(spark):
    # Made-up listings, each row exercising one rule of the summary.
    sightings = spark.createDataFrame(list(GOLDEN.values()), SIGHTING_SCHEMA)
    countries = spark.createDataFrame(
        [(1, "India"), (216, "United States"), (1, "India")], COUNTRY_SCHEMA
    )
    return sightings, countries


def _keys(df):
    return sorted(((r["restaurant_id"], r["p_filedate"], r["votes"]) for r in df.collect()), key=repr)


def _expect(*names):
    return sorted(((GOLDEN[n][0], GOLDEN[n][20], GOLDEN[n][19]) for n in names), key=repr)


def test_golden_summary(golden):
    s, c = golden
    out = {r["restaurant_id"]: r for r in build_summary(s, c).collect()}
    assert sorted(out, key=lambda k: (k is None, k)) == [1, 2, 3, 6, 7, 8, 9, None]
    expected = {
        1: ("Gold", "Indian", "Pune", "India", B2),
        2: ("Green", "World Cuisines", "Austin", "United States", B1),
        3: ("NA", "Indian", "NA", "NA", B1),
        6: ("Red", "World Cuisines", "Austin", "United States", B2),
        7: ("Light Green", "Indian", "Pune", "India", B2),
        8: ("Amber", "World Cuisines", "Pune", "India", B1),
        9: ("Green", "World Cuisines", "Pune", "India", B2),
        None: ("Amber", "World Cuisines", "Pune", "India", B2),
    }
    for rid, (colour, cls, city, country, fd) in expected.items():
        r = out[rid]
        assert (r["m_rating_colour"], r["m_cuisines"], r["city"], r["p_country_name"], r["p_filedate"]) == (
            colour, cls, city, country, fd
        )
    assert out[7]["votes"] == 9
    assert all(r["create_datetime"] == "01-04-2023" and r["user_id"] == 1 for r in out.values())
    widened = {r["restaurant_id"]: r for r in build_summary(s, c, widen=True).collect()}
    assert widened[9]["m_rating_colour"] == "NA"


@pytest.mark.parametrize(
    "file_date,country,rows",
    [
        (B1, None, "acehmo"),
        (None, "India", "bkmnp"),
        (B1, "India", "ahmo"),
        (None, "United States", "ci"),
        (None, "NA", ""),
    ],
)
def test_golden_filters(golden, file_date, country, rows):
    s, c = golden
    got = build_summary(s, c, file_date=file_date, country=country)
    assert _keys(got) == _expect(*rows)


def test_summary_laws(spark, sf001):
    from tavola.plans import inputs

    s = inputs.sightings(spark, sf001)
    c = inputs.countries(spark, sf001)
    base = build_summary(s, c)
    rows = base.collect()
    ids = [r["restaurant_id"] for r in rows]
    assert len(ids) == len(set(ids))
    strings = [f.name for f in base.schema.fields if f.dataType.simpleString() == "string"]
    assert all(r[n] is not None for r in rows for n in strings)
    # Exact copies and partitioning change nothing.
    doubled = build_summary(s.union(s).repartition(13), c.union(c))
    assert multiset(doubled.collect()) == multiset(rows)
