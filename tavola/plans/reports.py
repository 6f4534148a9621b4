"""Read-only jobs over a data folder: the summary's building blocks and reports on snapshots.

Each function takes a SparkSession and the folder holding the input tables
(`sightings`, `country_codes`, `job_runs` as Parquet) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions import cuisine_class as cuisine_class_of
from tavola.functions import rating_colour as rating_colour_of
from tavola.operators import approx, history, market, matching, models, reports, runs
from tavola.operators import snapshot as snap
from tavola.plans import inputs
from tavola.plans.summary import build_summary, chosen_rows, describe
from tavola.schemas import BATCH_COLUMN


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_summary(inputs.sightings(spark, data_dir), inputs.countries(spark, data_dir))


# ---- building blocks of the summary -------------------------------------------------


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's preferred sighting, no validity filter."""
    return snap.latest_snapshot(inputs.sightings(spark, data_dir))


def rating_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sighting's rating colour (32-bit bounds)."""
    s = inputs.sightings(spark, data_dir)
    return s.select(
        "restaurant_id", BATCH_COLUMN, "aggregate_rating",
        rating_colour_of("aggregate_rating").alias("m_rating_colour"),
    )


def rating_colour_widened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sighting's rating colour with the rating widened to 64 bits before comparing (legacy bands)."""
    s = inputs.sightings(spark, data_dir)
    return s.select(
        "restaurant_id", BATCH_COLUMN, "aggregate_rating",
        rating_colour_of("aggregate_rating", widen=True).alias("m_rating_colour"),
    )


def cuisine_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sighting's cuisine class."""
    s = inputs.sightings(spark, data_dir)
    return s.select(
        "restaurant_id", BATCH_COLUMN, "cuisines", cuisine_class_of("cuisines").alias("m_cuisines")
    )


def valid_cuisine_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings with a usable cuisines value."""
    return snap.valid_cuisine_filter(inputs.sightings(spark, data_dir))


def country_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sighting with its country name."""
    return snap.country_join(inputs.sightings(spark, data_dir), inputs.countries(spark, data_dir))


def batch_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings of the newest batch."""
    s = inputs.sightings(spark, data_dir)
    return snap.batch_filter(s, inputs.newest_batch(s))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sighting with the configured audit columns."""
    return snap.audit_columns(inputs.sightings(spark, data_dir))


def summary_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sighting described and projected to the summary layout, without choosing or filling."""
    rows = snap.country_join(inputs.sightings(spark, data_dir), inputs.countries(spark, data_dir))
    rows = snap.audit_columns(snap.add_measures(rows))
    return snap.summary_projection(rows)


def fill_string_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sighting with NULL strings shown as NA."""
    return snap.fill_string_nulls(inputs.sightings(spark, data_dir))


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings with exact repeats removed."""
    return snap.snapshot_dedup(inputs.sightings(spark, data_dir))


def country_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary for the country named by code 1, filtered after each restaurant's row is chosen."""
    c = inputs.countries(spark, data_dir)
    name = inputs.country_name(c, 1)
    return describe(chosen_rows(inputs.sightings(spark, data_dir), c, country=name))


# ---- reports on the summary ---------------------------------------------------------


def rating_colour_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_colour_by_country(_summary(spark, data_dir))


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_profile(_summary(spark, data_dir))


def cuisine_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cuisine_item_counts(_summary(spark, data_dir))


def top_voted_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_voted_per_city(_summary(spark, data_dir))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geo_grid_density(_summary(spark, data_dir))


def cost_by_country_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_by_country_price_range(_summary(spark, data_dir))


def approx_cost_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_cost_quantiles(_summary(spark, data_dir))


def rating_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    s = inputs.sightings(spark, data_dir)
    return models.rating_text_model(build_summary(s, inputs.countries(spark, data_dir)), s)


def price_range_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.price_range_imputation(_summary(spark, data_dir))


# ---- reports on the snapshots ---------------------------------------------------------


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.batch_quality_report(
        inputs.sightings(spark, data_dir), inputs.countries(spark, data_dir)
    )


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_coverage(inputs.sightings(spark, data_dir), inputs.countries(spark, data_dir))


def city_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_variants(inputs.sightings(spark, data_dir))


def batch_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.batch_change_log(inputs.sightings(spark, data_dir))


def restaurant_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.restaurant_history_scd2(inputs.sightings(spark, data_dir))


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rating_trend(inputs.sightings(spark, data_dir))


def rating_colour_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rating_colour_transitions(history.rating_trend(inputs.sightings(spark, data_dir)))


def stale_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    s = inputs.sightings(spark, data_dir)
    summary = build_summary(s, inputs.countries(spark, data_dir))
    return history.stale_restaurants(s, summary)


def moved_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.moved_restaurants(inputs.sightings(spark, data_dir), inputs.countries(spark, data_dir))


def votes_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.votes_trend(inputs.sightings(spark, data_dir))


def duplicate_listing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.duplicate_listing_candidates(
        matching.chosen_listings(inputs.sightings(spark, data_dir))
    )


def listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.listing_clusters(matching.chosen_listings(inputs.sightings(spark, data_dir)))


def nearby_same_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.nearby_same_name(matching.chosen_listings(inputs.sightings(spark, data_dir)))


def approx_distinct_restaurants_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = snap.country_join(inputs.sightings(spark, data_dir), inputs.countries(spark, data_dir))
    return approx.approx_distinct_restaurants(rows, "country")


def approx_cuisine_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.cuisine_heavy_hitters(inputs.sightings(spark, data_dir))


# ---- reports on the run log -----------------------------------------------------------


def job_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.job_run_stats(inputs.job_runs(spark, data_dir))


def job_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.job_log_anomalies(inputs.job_runs(spark, data_dir))


def summary_batch_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the newest batch changes in the summary: added restaurants and changed rows."""
    s = inputs.sightings(spark, data_dir)
    c = inputs.countries(spark, data_dir)
    newest = inputs.newest_batch(s)
    before = build_summary(s.where(~F.col(BATCH_COLUMN).eqNullSafe(F.lit(newest))), c)
    return history.summary_delta(before, build_summary(s, c))


def market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's restaurants, newcomers, mean rating and votes as they stood at every month's end."""
    return market.market_history(inputs.sightings(spark, data_dir), inputs.countries(spark, data_dir))


def similar_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each restaurant the five in its city with the most similar cuisines."""
    return market.similar_restaurants(chosen_rows(inputs.sightings(spark, data_dir), inputs.countries(spark, data_dir)))
