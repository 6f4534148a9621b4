"""Learned models meet their quality bars; approximate aggregates stay inside their error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tavola.functions import cuisine_items, is_valid_cuisines
from tavola.operators import approx, models
from tavola.operators.snapshot import country_join
from tavola.plans import inputs
from tavola.plans.summary import build_summary


def test_rating_text_model_agrees(spark, sf001):
    s = inputs.sightings(spark, sf001)
    summary = build_summary(s, inputs.countries(spark, sf001))
    out = models.rating_text_model(summary, s).collect()
    labels = {r["rating_text"] for r in s.where(F.col("rating_text").isNotNull()).select("rating_text").distinct().collect()}
    scored = [r for r in out if r["rating_text"] != "NA"]
    assert scored and all(r["predicted_text"] in labels for r in out)
    assert sum(r["agrees"] for r in scored) >= 0.95 * len(scored)


def test_price_range_imputation(spark, sf001):
    summary = build_summary(inputs.sightings(spark, sf001), inputs.countries(spark, sf001))
    stored = {r["restaurant_id"]: r["price_range"] for r in summary.collect()}
    out = models.price_range_imputation(summary).collect()
    assert len(out) == len(stored)
    for r in out:
        assert 1 <= r["price_range"] <= 4
        if stored[r["restaurant_id"]] is not None:
            assert not r["imputed"] and r["price_range"] == stored[r["restaurant_id"]]
        else:
            assert r["imputed"]
    assert any(r["imputed"] for r in out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bound(spark, folder):
    from tests.conftest import data_dir

    d = data_dir(folder)
    rows = country_join(inputs.sightings(spark, d), inputs.countries(spark, d))
    est = {r["country"]: r["approx_restaurants"] for r in approx.approx_distinct_restaurants(rows).collect()}
    exact = {r["country"]: r["n"] for r in rows.groupBy("country").agg(F.countDistinct("restaurant_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(spark, sf001):
    summary = build_summary(inputs.sightings(spark, sf001), inputs.countries(spark, sf001))
    got = approx.approx_cost_quantiles(summary).collect()
    cost = F.col("average_cost_for_two")
    groups = {}
    for r in summary.where(cost.isNotNull() & ~F.isnan(cost) & (cost > 0)).collect():
        groups.setdefault((r["p_country_name"], r["city"], r["currency"]), []).append(r["average_cost_for_two"])
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["p_country_name"], r["city"], r["currency"])])
        n = len(values)
        assert r["restaurants"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0) + 1e-9


def test_heavy_hitters(spark, sf001):
    s = inputs.sightings(spark, sf001)
    valid = s.where(is_valid_cuisines("cuisines"))
    n = valid.count()
    counts = Counter(item for r in valid.select(cuisine_items("cuisines").alias("i")).collect() for item in r["i"])
    got = {r["cuisine"]: r["approx_rows"] for r in approx.cuisine_heavy_hitters(s).collect()}
    for item, c in counts.items():
        if c >= 0.02 * n:
            assert item in got
        if c < 0.01 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.005 * n
