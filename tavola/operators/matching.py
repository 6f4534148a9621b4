"""Finding listings that are likely the same place under different ids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions import normalize_text
from tavola.operators.components import connected_components
from tavola.operators.reports import usable_coordinates
from tavola.operators.snapshot import latest_snapshot, valid_cuisine_filter

EARTH_RADIUS_M = 6_371_008.8


def chosen_listings(sightings: DataFrame) -> DataFrame:
    """Each non-NULL restaurant id's row as the summary chooses it, with normalised name and address."""
    rows = latest_snapshot(valid_cuisine_filter(sightings)).where(
        F.col("restaurant_id").isNotNull()
    )
    return rows.select(
        "restaurant_id",
        "longitude",
        "latitude",
        normalize_text("restaurant_name").alias("norm_name"),
        normalize_text("address").alias("norm_address"),
    )


def duplicate_listing_candidates(listings: DataFrame) -> DataFrame:
    """Pairs of ids (a < b) with equal, non-empty normalised name and address.

    An equi-join on both normalised keys: every joined pair is an output row.
    """
    keyed = listings.where(
        (F.col("norm_name") != "") & (F.col("norm_address") != "")
    ).select("restaurant_id", "norm_name", "norm_address")
    a = keyed.alias("a")
    b = keyed.alias("b")
    pairs = a.join(
        b,
        (F.col("a.norm_name") == F.col("b.norm_name"))
        & (F.col("a.norm_address") == F.col("b.norm_address"))
        & (F.col("a.restaurant_id") < F.col("b.restaurant_id")),
    )
    return pairs.select(
        F.col("a.restaurant_id").alias("restaurant_id_a"),
        F.col("b.restaurant_id").alias("restaurant_id_b"),
        F.col("a.norm_name").alias("norm_name"),
        F.col("a.norm_address").alias("norm_address"),
    )


def _star_edges(listings: DataFrame, key: F.Column, usable: F.Column) -> DataFrame:
    """Edges from each member of a key group to the group's smallest id (no all-pairs)."""
    rows = listings.where(usable).select("restaurant_id", key.alias("_key"))
    groups = rows.groupBy("_key").agg(F.min("restaurant_id").alias("_root"))
    return rows.join(groups, on="_key").where(
        F.col("restaurant_id") != F.col("_root")
    ).select(F.col("restaurant_id").alias("src"), F.col("_root").alias("dst"))


def listing_clusters(listings: DataFrame) -> DataFrame:
    """Clusters of ids linked, transitively, by equal normalised address or equal exact coordinates."""
    x, y = F.col("longitude"), F.col("latitude")
    coords_ok = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y) & ~((x == 0) & (y == 0))
    by_address = _star_edges(
        listings, F.col("norm_address"), F.col("norm_address").isNotNull() & (F.col("norm_address") != "")
    )
    by_place = _star_edges(listings, F.struct(x, y), coords_ok)
    labels = connected_components(by_address.union(by_place))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("restaurant_id"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


def haversine_m(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_M) -> F.Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def nearby_same_name(listings: DataFrame, within_m: float = 100.0) -> DataFrame:
    """Pairs of ids (a < b) with equal normalised names no more than `within_m` metres apart.

    Candidates meet on (name, latitude band): a band is slightly taller than
    `within_m`, so any two points within range lie in the same or adjacent
    bands; one side is replicated to its three neighbouring bands and each pair
    is met exactly once before the exact haversine test.
    """
    band_deg = math.degrees(within_m * 1.01 / EARTH_RADIUS_M)
    rows = listings.where(usable_coordinates() & (F.col("norm_name") != "")).select(
        "restaurant_id",
        "norm_name",
        F.col("longitude").cast("double").alias("lon"),
        F.col("latitude").cast("double").alias("lat"),
    ).withColumn("band", F.floor(F.col("lat") / F.lit(band_deg)).cast("long"))
    left = rows.withColumn(
        "band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1))
    ).alias("a")
    right = rows.alias("b")
    pairs = left.join(
        right,
        (F.col("a.norm_name") == F.col("b.norm_name"))
        & (F.col("a.band") == F.col("b.band"))
        & (F.col("a.restaurant_id") < F.col("b.restaurant_id")),
    )
    dist = haversine_m(F.col("a.lon"), F.col("a.lat"), F.col("b.lon"), F.col("b.lat"))
    return pairs.select(
        F.col("a.restaurant_id").alias("restaurant_id_a"),
        F.col("b.restaurant_id").alias("restaurant_id_b"),
        F.col("a.norm_name").alias("norm_name"),
        dist.alias("distance_m"),
    ).where(F.col("distance_m") <= F.lit(within_m))
