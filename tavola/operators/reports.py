"""Reports over the summary and the snapshot: counts, shares, profiles and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions import cuisine_items, is_valid_cuisines, parse_stamp, rating_colour
from tavola.operators.joins import size_checked
from tavola.operators.snapshot import country_dimension, pick_first
from tavola.schemas import BATCH_COLUMN, MISSING_TEXT


def _share(cond) -> F.Column:
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def rating_colour_by_country(summary: DataFrame) -> DataFrame:
    """Restaurants per (country, rating colour), with the colour's share within its country."""
    counts = summary.groupBy("p_country_name", "m_rating_colour").agg(
        F.count(F.lit(1)).alias("restaurants")
    )
    per_country = Window.partitionBy("p_country_name")
    return counts.withColumn(
        "share", F.col("restaurants") / F.sum("restaurants").over(per_country)
    )


def valid_rating(c: str = "aggregate_rating") -> F.Column:
    """A rating that was actually given: in (0, 5], not NaN."""
    r = F.col(c)
    return r.isNotNull() & ~F.isnan(r) & (r > 0) & (r <= 5)


def city_profile(summary: DataFrame) -> DataFrame:
    """Per (country, city) as stored: restaurants, Indian share, delivery and booking shares, mean rating."""
    return summary.groupBy("p_country_name", "city").agg(
        F.count(F.lit(1)).alias("restaurants"),
        _share(F.col("m_cuisines") == "Indian").alias("indian_share"),
        _share(F.col("has_online_delivery") == 1).alias("online_share"),
        _share(F.col("has_table_booking") == 1).alias("booking_share"),
        F.avg(F.when(valid_rating(), F.col("aggregate_rating").cast("double"))).alias(
            "mean_rating"
        ),
    )


def cuisine_item_counts(summary: DataFrame) -> DataFrame:
    """Restaurants listing each cuisine item, per country; an item repeated in one list counts once."""
    items = summary.select("p_country_name", F.explode(cuisine_items("cuisines")).alias("cuisine"))
    return items.groupBy("p_country_name", "cuisine").agg(F.count(F.lit(1)).alias("restaurants"))


def top_voted_per_city(summary: DataFrame, k: int = 10) -> DataFrame:
    """The `k` most-voted restaurants of each (country, city); ties by restaurant id."""
    w = Window.partitionBy("p_country_name", "city").orderBy(
        F.col("votes").desc(), F.col("restaurant_id").asc_nulls_last()
    )
    ranked = summary.where(F.col("votes").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "p_country_name", "city", "rank", "restaurant_id", "restaurant_name", "votes"
    )


def usable_coordinates(lon: str = "longitude", lat: str = "latitude") -> F.Column:
    """Coordinates that are present, in range and not the (0, 0) placeholder."""
    x, y = F.col(lon), F.col(lat)
    return (
        x.isNotNull()
        & y.isNotNull()
        & ~((x == 0) & (y == 0))
        & x.between(-180.0, 180.0)
        & y.between(-90.0, 90.0)
    )


def geo_grid_density(summary: DataFrame, cell_degrees: float = 0.1) -> DataFrame:
    """Restaurants per grid cell of `cell_degrees`, with how many are Indian-cuisine."""
    scale = 1.0 / cell_degrees
    cells = summary.where(usable_coordinates()).select(
        F.floor(F.col("longitude").cast("double") * scale).cast("int").alias("cell_x"),
        F.floor(F.col("latitude").cast("double") * scale).cast("int").alias("cell_y"),
        (F.col("m_cuisines") == "Indian").alias("is_indian"),
    )
    return cells.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("restaurants"), _count_if(F.col("is_indian")).alias("indian")
    )


def cost_by_country_price_range(summary: DataFrame) -> DataFrame:
    """Cost for two per (country, currency, price range): count, min, max, mean and lower median."""
    cost = F.col("average_cost_for_two")
    rows = summary.where(cost.isNotNull() & ~F.isnan(cost) & (cost > 0))
    return rows.groupBy("p_country_name", "currency", "price_range").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.min(cost).alias("min_cost"),
        F.max(cost).alias("max_cost"),
        F.avg(cost.cast("double")).alias("mean_cost"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY average_cost_for_two)")
        .cast("float")
        .alias("median_cost"),
    )


def strip_space(c: F.Column) -> F.Column:
    """Remove surrounding white space (any Unicode white space)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def city_variants(sightings: DataFrame) -> DataFrame:
    """City names that differ only by letter case or surrounding white space."""
    rows = sightings.where(F.col("city").isNotNull()).select(
        F.lower(strip_space(F.col("city"))).alias("city_key"), "city"
    )
    grouped = rows.groupBy("city_key").agg(
        F.array_sort(F.collect_set("city")).alias("spellings"), F.count(F.lit(1)).alias("rows")
    )
    return grouped.where(F.size("spellings") >= 2)


def batch_quality_report(sightings: DataFrame, countries: DataFrame) -> DataFrame:
    """Per batch: rows, distinct rows, missing ids, invalid cuisines, unrated rows, unknown countries."""
    codes = country_dimension(countries).select(
        "country_code", F.lit(True).alias("_known")
    ).dropDuplicates(["country_code"])
    rows = sightings.join(size_checked(codes), on="country_code", how="left")
    rating = F.col("aggregate_rating")
    per_batch = rows.groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("restaurant_id").isNull()).alias("null_ids"),
        _count_if(~is_valid_cuisines("cuisines")).alias("invalid_cuisines"),
        _count_if(rating.isNull() | F.isnan(rating) | (rating == 0)).alias("unrated"),
        _count_if(rating_colour(rating) == MISSING_TEXT).alias("colour_na"),
        _count_if(F.col("_known").isNull()).alias("unknown_country"),
    )
    distinct = (
        sightings.dropDuplicates()
        .groupBy(BATCH_COLUMN)
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    out = per_batch.join(distinct, on=BATCH_COLUMN, how="left")
    return out.select(
        BATCH_COLUMN,
        "rows",
        "distinct_rows",
        "null_ids",
        "invalid_cuisines",
        "unrated",
        "colour_na",
        "unknown_country",
        parse_stamp(F.col(BATCH_COLUMN)).isNotNull().alias("stamp_valid"),
    )


def country_coverage(sightings: DataFrame, countries: DataFrame) -> DataFrame:
    """Codes used but not listed ('orphan'), listed but not used ('unused'), or both ('ok')."""
    used = sightings.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("restaurant_id").alias("restaurants"),
    )
    listed = pick_first(
        country_dimension(countries), ["country_code"], [F.col("country").asc_nulls_last()]
    ).withColumn("_listed", F.lit(True))
    both = used.join(listed, on="country_code", how="full")
    return both.select(
        "country_code",
        "country",
        F.coalesce("sightings", F.lit(0)).cast("bigint").alias("sightings"),
        F.coalesce("restaurants", F.lit(0)).cast("bigint").alias("restaurants"),
        F.when(F.col("country_code").isNull() | F.col("_listed").isNull(), F.lit("orphan"))
        .when(F.col("sightings").isNull(), F.lit("unused"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )
