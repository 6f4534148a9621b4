"""Restaurant history across batches: changes, versions, trends and movements."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions import parse_stamp, rating_colour
from tavola.operators.reports import valid_rating
from tavola.operators.snapshot import (
    country_join,
    latest_per_batch,
    latest_snapshot,
    valid_cuisine_filter,
    valid_sightings,
)
from tavola.schemas import BATCH_COLUMN, FIELDS
from tavola.workspace import cut_lineage

COMPARED_COLUMNS = FIELDS[1:]
SCD2_TRACKED = [
    "restaurant_name",
    "country_code",
    "city",
    "address",
    "cuisines",
    "price_range",
    "average_cost_for_two",
]


def batch_rows(sightings: DataFrame) -> DataFrame:
    """Valid sightings reduced to one preferred row per (restaurant, batch)."""
    return latest_per_batch(valid_sightings(sightings))


def _by_restaurant() -> Window:
    return Window.partitionBy("restaurant_id").orderBy(BATCH_COLUMN)


def batch_change_log(sightings: DataFrame) -> DataFrame:
    """Per restaurant and batch: 'new', or 'changed' with the columns that differ from its previous batch."""
    rows = batch_rows(sightings)
    w = _by_restaurant()
    prev = F.lag(F.struct(*[F.col(c) for c in COMPARED_COLUMNS + [BATCH_COLUMN]])).over(w)
    rows = rows.withColumn("_prev", prev)
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(F.col("_prev")[c]), F.lit(c))
                for c in COMPARED_COLUMNS
            ]
        )
    )
    rows = rows.withColumns(
        {
            "previous_file_date": F.col("_prev")[BATCH_COLUMN],
            "changed_columns": F.when(F.col("_prev").isNull(), F.array().cast("array<string>"))
            .otherwise(changed),
        }
    )
    rows = rows.withColumn(
        "change", F.when(F.col("_prev").isNull(), F.lit("new")).otherwise(F.lit("changed"))
    )
    keep = (F.col("change") == "new") | (F.size("changed_columns") > 0)
    return rows.where(keep).select(
        "restaurant_id", BATCH_COLUMN, "previous_file_date", "change", "changed_columns"
    )


def restaurant_history_scd2(sightings: DataFrame, tracked: list[str] | None = None) -> DataFrame:
    """Type-2 versions of tracked attributes with [valid_from, valid_to) intervals from batch stamps."""
    cols = tracked or SCD2_TRACKED
    rows = batch_rows(sightings)
    w = _by_restaurant()
    prev = F.lag(F.struct(*[F.col(c) for c in cols])).over(w)
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(prev[c])
    starts = rows.withColumn("_start", prev.isNull() | ~same).where(F.col("_start"))
    nxt = F.lead(BATCH_COLUMN).over(w)
    versions = starts.withColumn("_next", nxt)
    return versions.select(
        "restaurant_id",
        *cols,
        parse_stamp(BATCH_COLUMN).alias("valid_from"),
        parse_stamp("_next").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def rating_trend(sightings: DataFrame) -> DataFrame:
    """Rating and votes change between each restaurant's two latest valid batches."""
    rows = batch_rows(sightings)
    w = Window.partitionBy("restaurant_id").orderBy(F.col(BATCH_COLUMN).desc())
    prev = F.lead(F.struct("aggregate_rating", "votes", BATCH_COLUMN)).over(w)
    rows = rows.withColumns({"_n": F.row_number().over(w), "_prev": prev})
    pairs = rows.where((F.col("_n") == 1) & F.col("_prev").isNotNull())
    latest_r = F.col("aggregate_rating")
    prev_r = F.col("_prev.aggregate_rating")
    both_rated = valid_rating("aggregate_rating") & (
        prev_r.isNotNull() & ~F.isnan(prev_r) & (prev_r > 0) & (prev_r <= 5)
    )
    return pairs.select(
        "restaurant_id",
        F.col(BATCH_COLUMN).alias("latest_file_date"),
        F.col("_prev")[BATCH_COLUMN].alias("previous_file_date"),
        latest_r.alias("latest_rating"),
        prev_r.alias("previous_rating"),
        F.when(both_rated, latest_r.cast("double") - prev_r.cast("double")).alias("rating_delta"),
        (F.col("votes").cast("bigint") - F.col("_prev.votes").cast("bigint")).alias("votes_delta"),
    )


def rating_colour_transitions(trend: DataFrame) -> DataFrame:
    """Restaurants per (previous colour, latest colour) pair of their two latest valid batches."""
    pairs = trend.select(
        rating_colour("previous_rating").alias("from_colour"),
        rating_colour("latest_rating").alias("to_colour"),
    )
    return pairs.groupBy("from_colour", "to_colour").agg(F.count(F.lit(1)).alias("restaurants"))


def stale_restaurants(
    sightings: DataFrame, summary: DataFrame, days: int = 90
) -> DataFrame:
    """Restaurants whose newest valid sighting is more than `days` days older than the newest batch."""
    rows = valid_sightings(sightings)
    # One pass over the sightings: the per-restaurant newest stamps, materialised;
    # the overall newest stamp is the largest of them.
    last = cut_lineage(rows.groupBy("restaurant_id").agg(F.max(BATCH_COLUMN).alias("last_file_date")))
    newest = last.agg(F.max("last_file_date")).first()[0]
    if newest is None:
        return last.limit(0).select(
            "restaurant_id",
            "last_file_date",
            F.lit(None).cast("int").alias("days_since"),
            F.lit(None).cast("string").alias("p_country_name"),
        )
    gap = F.unix_seconds(parse_stamp(F.lit(newest))) - F.unix_seconds(parse_stamp("last_file_date"))
    stale = last.where(gap > F.lit(days * 86400)).select(
        "restaurant_id",
        "last_file_date",
        F.floor(gap / F.lit(86400)).cast("int").alias("days_since"),
    )
    names = summary.select("restaurant_id", "p_country_name")
    return stale.join(names, on="restaurant_id", how="left")


def moved_restaurants(sightings: DataFrame, countries: DataFrame) -> DataFrame:
    """Restaurants whose valid sightings carry more than one country code."""
    rows = valid_cuisine_filter(sightings).where(
        F.col("restaurant_id").isNotNull() & F.col("country_code").isNotNull()
    )
    codes = rows.groupBy("restaurant_id").agg(
        F.array_sort(F.collect_set("country_code")).alias("codes")
    ).where(F.size("codes") >= 2)
    latest = country_join(latest_snapshot(rows), countries).select(
        "restaurant_id",
        F.col("country_code").alias("latest_code"),
        F.col("country").alias("latest_country"),
    )
    return codes.join(latest, on="restaurant_id", how="inner")


def votes_trend(
    sightings: DataFrame, origin: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc), min_batches: int = 3
) -> DataFrame:
    """Least-squares votes = a + b·t per restaurant, t in fractional days from `origin`."""
    rows = batch_rows(sightings).where(F.col("votes").isNotNull())
    origin_micros = int(origin.timestamp()) * 1_000_000
    t = (F.unix_micros(parse_stamp(BATCH_COLUMN)) - F.lit(origin_micros)) / F.lit(86_400e6)
    pts = rows.select("restaurant_id", t.alias("t"), F.col("votes").cast("double").alias("v"))
    fit = pts.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.covar_pop("t", "v").alias("_cov"),
        F.var_pop("t").alias("_var"),
        F.avg("t").alias("_mt"),
        F.avg("v").alias("_mv"),
    )
    # One row per batch, so distinct stamps means a positive spread of t.
    fit = fit.where((F.col("batches") >= min_batches) & (F.col("_var") > 0))
    slope = F.col("_cov") / F.col("_var")
    return fit.select(
        "restaurant_id",
        F.col("batches").cast("int").alias("batches"),
        slope.alias("slope_per_day"),
        (F.col("_mv") - slope * F.col("_mt")).alias("intercept"),
    )


def summary_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Restaurants whose summary row a new batch adds or changes, with old and new batch and colour.

    Both inputs are summaries (one row per restaurant id, NULL ids as one
    group); rows equal in every column are left out.
    """
    cols = after.columns
    b = before.select(*[F.col(c).alias(f"_b_{c}") for c in cols])
    joined = after.join(b, after["restaurant_id"].eqNullSafe(b["_b_restaurant_id"]), "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    existed = F.col("_b_p_filedate").isNotNull()
    return joined.where(~existed | ~same).select(
        "restaurant_id",
        F.when(existed, F.lit("updated")).otherwise(F.lit("added")).alias("change"),
        F.col("_b_p_filedate").alias("previous_file_date"),
        F.col("p_filedate").alias("file_date"),
        F.col("_b_m_rating_colour").alias("previous_colour"),
        F.col("m_rating_colour").alias("colour"),
    )
