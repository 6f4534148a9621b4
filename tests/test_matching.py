"""Duplicate listings, clusters and nearby names against brute force over the same rows."""

from __future__ import annotations

import math
import unicodedata
from itertools import combinations

import pytest

from tavola.operators import matching
from tavola.plans import inputs
from tavola.schemas import SIGHTING_SCHEMA


def _norm(text):
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


def _listing(rid, name, address, lon, lat):
    return (rid, name, 1, "C", address, "L", "L, C", lon, lat, "Cafe", 1.0, "X", 0, 0, 0, 0, 1, 3.0, "Good", 1,
            "20240101_000000")


@pytest.fixture(scope="module")
def small(spark):
    # Made-up listings: a chain of three ids linked by address then by coordinates,
    # names differing only by case, padding or line breaks, and points near and far.
    rows = [
        _listing(1, "Green Garden", "1 Mill Road", 10.0, 20.0),
        _listing(2, "GREEN  garden", "1 mill road", 10.0005, 20.0004),
        _listing(3, "Green\nGarden ", "9 Other Lane", 10.0005, 20.0004),
        _listing(4, "Red Bowl", "5 Far Street", 10.5, 20.5),
        _listing(5, "Red Bowl", "6 Far Street", 10.5, 20.5009),
        _listing(6, "Ｒｅｄ Bowl", "7 Far Street", 0.0, 0.0),
        _listing(7, "Blue Cup", "", 0.0, 0.0),
        _listing(8, "Blue Cup", "", 0.0, 0.0),
        _listing(9, "Solo", None, None, None),
    ]
    return spark.createDataFrame(rows, SIGHTING_SCHEMA)


def _brute(rows):
    listings = [(r["restaurant_id"], _norm(r["restaurant_name"]), _norm(r["address"]), r["longitude"], r["latitude"])
                for r in rows if r["restaurant_id"] is not None]
    dups = set()
    near = {}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in combinations(sorted(listings), 2):
        same_name = a[1] and a[1] == b[1]
        if same_name and a[2] and a[2] == b[2]:
            dups.add((a[0], b[0]))
        coords_a = a[3] is not None and a[4] is not None and not (a[3] == 0 and a[4] == 0)
        coords_b = b[3] is not None and b[4] is not None and not (b[3] == 0 and b[4] == 0)
        if (a[2] and a[2] == b[2]) or (coords_a and coords_b and (a[3], a[4]) == (b[3], b[4])):
            parent[find(a[0])] = find(b[0])
        ok = all(v is not None for v in (a[3], a[4], b[3], b[4]))
        ok = ok and not (a[3] == 0 and a[4] == 0) and not (b[3] == 0 and b[4] == 0)
        if same_name and ok:
            p1, p2 = math.radians(a[4]), math.radians(b[4])
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
                (math.radians(b[3]) - math.radians(a[3])) / 2) ** 2
            d = 2 * 6_371_008.8 * math.asin(math.sqrt(min(1.0, h)))
            if d <= 100:
                near[(a[0], b[0])] = d
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), set()).add(node)
    clusters = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                clusters[m] = (min(members), len(members))
    return dups, clusters, near


def _check(spark, sightings):
    listings = matching.chosen_listings(sightings)
    rows = [r for r in sightings.collect()]
    chosen_ids = {r["restaurant_id"] for r in listings.collect()}
    dups, clusters, near = _brute([r for r in rows if r["restaurant_id"] in chosen_ids and _is_chosen(r, listings)])
    got_dups = {(r["restaurant_id_a"], r["restaurant_id_b"]) for r in matching.duplicate_listing_candidates(listings).collect()}
    assert got_dups == dups
    got_clusters = {r["restaurant_id"]: (r["cluster_id"], r["cluster_size"]) for r in matching.listing_clusters(listings).collect()}
    assert got_clusters == clusters
    got_near = {(r["restaurant_id_a"], r["restaurant_id_b"]): r["distance_m"] for r in matching.nearby_same_name(listings).collect()}
    assert set(got_near) == set(near)
    for k, d in near.items():
        assert abs(got_near[k] - d) < 1e-6


_CHOSEN = {}


def _is_chosen(row, listings):
    key = id(listings)
    if key not in _CHOSEN:
        _CHOSEN[key] = {(r["restaurant_id"], r["longitude"], r["latitude"]) for r in listings.collect()}
    return (row["restaurant_id"], row["longitude"], row["latitude"]) in _CHOSEN[key]


def test_small_cases(spark, small):
    _check(spark, small)
    clusters = {r["restaurant_id"]: r["cluster_id"] for r in matching.listing_clusters(matching.chosen_listings(small)).collect()}
    assert clusters[3] == 1 and clusters[2] == 1


def test_real_tables(spark, sf001):
    s = inputs.sightings(spark, sf001)
    listings = matching.chosen_listings(s)
    chosen = {r["restaurant_id"]: r for r in listings.collect()}
    base = [
        {"restaurant_id": rid, "restaurant_name": None, "address": None, "longitude": r["longitude"], "latitude": r["latitude"]}
        for rid, r in chosen.items()
    ]
    names = {r["restaurant_id"]: (r["norm_name"], r["norm_address"]) for r in listings.collect()}
    dups, clusters, near = _brute_normalised(base, names)
    got_dups = {(r["restaurant_id_a"], r["restaurant_id_b"]) for r in matching.duplicate_listing_candidates(listings).collect()}
    assert got_dups == dups and len(dups) > 0
    got_clusters = {r["restaurant_id"]: (r["cluster_id"], r["cluster_size"]) for r in matching.listing_clusters(listings).collect()}
    assert got_clusters == clusters
    got_near = {(r["restaurant_id_a"], r["restaurant_id_b"]) for r in matching.nearby_same_name(listings).collect()}
    assert got_near == set(near)


def _brute_normalised(base, names):
    rows = []
    for r in base:
        n, a = names[r["restaurant_id"]]
        rows.append({**r, "restaurant_name": n, "address": a})
    return _brute(rows)
