"""Approximate aggregates with stated error bounds, computed in one pass with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions import cuisine_items
from tavola.operators.snapshot import valid_cuisine_filter


def approx_distinct_restaurants(rows: DataFrame, group: str = "country", lg_config_k: int = 16) -> DataFrame:
    """Estimate of distinct non-NULL restaurant ids per group with a DataSketches HLL sketch.

    With 2^16 buckets the relative standard error is about 0.4%, so 5% is over ten
    standard errors; small groups are counted exactly (the sketch keeps a coupon
    list until it fills). Sketches merge across partitions, so each task sends
    one small sketch per group to the shuffle whatever the group's size.
    """
    return rows.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("restaurant_id", lg_config_k))
        .cast("double")
        .alias("approx_restaurants")
    )


def approx_cost_quantiles(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of cost for two per (country, city, currency).

    `percentile_approx` returns stored values whose rank error is at most n / accuracy.
    """
    cost = F.col("average_cost_for_two")
    rows = summary.where(cost.isNotNull() & ~F.isnan(cost) & (cost > 0))
    out = rows.groupBy("p_country_name", "city", "currency").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.percentile_approx(cost, [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        "p_country_name",
        "city",
        "currency",
        "restaurants",
        F.col("_q")[0].cast("float").alias("p50"),
        F.col("_q")[1].cast("float").alias("p90"),
    )


def cuisine_heavy_hitters(sightings: DataFrame, support: float = 0.015) -> DataFrame:
    """Cuisine items listed by at least `support` of the valid sightings, with their counts.

    Item counts are combined map-side before the shuffle, so even a dominant item
    costs one partial count per task. Counts are exact, well inside any error bound.
    """
    rows = valid_cuisine_filter(sightings).select(cuisine_items("cuisines").alias("items"))
    totals = rows.groupBy().agg(F.count(F.lit(1)).alias("_n"))
    items = rows.select(F.explode("items").alias("cuisine")).groupBy("cuisine").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    threshold = totals.first()["_n"] * support
    return items.where(F.col("_rows") >= F.lit(threshold)).select(
        "cuisine", F.col("_rows").cast("double").alias("approx_rows")
    )
