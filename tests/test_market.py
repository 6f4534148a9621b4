"""Market history against a summary of each month, and similar restaurants against every pair of a city."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tavola.operators import market
from tavola.operators.market import market_history, similar_restaurants
from tavola.operators.reports import valid_rating
from tavola.operators.snapshot import country_join, latest_snapshot, valid_sightings
from tavola.plans import inputs


@pytest.mark.parametrize("name", ["odd", "sf0001"])
def test_every_month_equals_its_own_summary(spark, request, name):
    folder = request.getfixturevalue(name)
    sightings, countries = inputs.sightings(spark, folder), inputs.countries(spark, folder)
    found = {(str(r["month"])[:7], r["p_country_name"]): r for r in market_history(sightings, countries).collect()}
    valid = valid_sightings(sightings).cache()
    months = sorted({r[0][:6] for r in valid.select("file_date").distinct().collect()})
    newcomers, n = 0, 0
    for month in [f"{y}{m:02}" for y in range(2023, 2026) for m in range(1, 13) if months[0] <= f"{y}{m:02}" <= months[-1]]:
        state = country_join(latest_snapshot(valid.where(F.substring("file_date", 1, 6) <= month)), countries)
        rating = F.when(valid_rating(), F.col("aggregate_rating").cast("double"))
        want = state.groupBy(F.coalesce("country", F.lit("NA")).alias("country")).agg(
            F.count(F.lit(1)).alias("restaurants"), F.avg(rating).alias("rating"), F.coalesce(F.sum("votes"), F.lit(0)).alias("votes")
        ).collect()
        for w in want:
            r = found[f"{month[:4]}-{month[4:]}", w["country"]]
            assert (r["restaurants"], r["votes"]) == (w["restaurants"], w["votes"]) and r["mean_rating"] == pytest.approx(w["rating"])
        newcomers += sum(r["new_restaurants"] for (m, _), r in found.items() if m == f"{month[:4]}-{month[4:]}")
        assert newcomers == sum(w["restaurants"] for w in want)
        n += len(want)
    assert n == len(found)


def test_neighbours_equal_all_pairs(spark):
    rng = random.Random(9)
    items = ["Cafe", "Pizza", "Goan", "Thai", "Sushi", "Tapas"]
    rows = []
    for i in range(400):  # made-up restaurants, most of them with one of two common menus
        menu = rng.choice([["Cafe"], ["Pizza", "Cafe"], rng.sample(items, rng.randint(1, 4))])
        menu = [rng.choice([x, x.upper(), f" {x} "]) for x in rng.sample(menu, len(menu))]
        rows.append((i or None, rng.choice(["Rome", " rome ", "Oslo", None, " "]), ",".join(menu), rng.choice([None, 1, 2, 3]), rng.choice(["X", None])))
    rows.append((1000, "Alone", "Cafe", 1, "X"))
    chosen = spark.createDataFrame(rows, "restaurant_id int, city string, cuisines string, votes int, country string")
    cities = defaultdict(list)
    for i, city, cuisines, votes, country in rows:
        if i is not None and city and city.strip():
            cities[country, city.strip().lower()].append((i, {x.strip().lower() for x in cuisines.split(",")}, votes))
    want = set()
    for members in cities.values():
        for i, own, _ in members:
            near = [(-len(own & other) / len(own | other), votes is None, -(votes or 0), j) for j, other, votes in members if j != i and own & other]
            want |= {(i, rank, j, -s) for rank, (s, _, _, j) in enumerate(sorted(near)[:5], 1)}
    assert {tuple(r) for r in similar_restaurants(chosen).collect()} == want


def test_menus_are_not_paired_with_each_other(spark):
    # Made-up menus of one city, all different and all with one item in common.
    rows = [(i, ["Cafe", f"Dish {i % 20}", f"Extra {i // 20}"], ("X", "rome"), i, 1) for i in range(400)]
    foremost = spark.createDataFrame(rows, "restaurant_id int, items array<string>, city struct<country: string, city: string>, votes int, place int")
    assert market._near_by_sets(foremost, 5).count() <= 400 * 7 * 6 < 400 * 399


def test_long_menus_have_the_same_neighbours(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, "Rome", ",".join(rng.sample("abcdefgh", rng.randint(1, 5))), rng.choice([None, 1, 2]), "X") for i in range(150)]
    chosen = spark.createDataFrame(rows, "restaurant_id int, city string, cuisines string, votes int, country string")
    want = set(map(tuple, similar_restaurants(chosen).collect()))
    monkeypatch.setattr(market, "MOST_ITEMS", 2)
    assert set(map(tuple, similar_restaurants(chosen).collect())) == want
