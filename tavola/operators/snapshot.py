"""Row-level steps over snapshot sightings: filters, the latest row, country names, audit columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions import cuisine_class, is_valid_cuisines, rating_colour, valid_stamp_text
from tavola.operators.joins import size_checked
from tavola.schemas import (
    BATCH_COLUMN,
    DEFAULT_CREATE_DATETIME,
    DEFAULT_USER_ID,
    MISSING_TEXT,
    SIGHTING_COLUMNS,
    SUMMARY_COLUMNS,
)


def snapshot_order(columns: list[str] | None = None) -> list[Column]:
    """Preference order among sightings of one restaurant, best first.

    Newest valid stamp first (unparseable stamps last), then most votes, then the
    remaining columns ascending in table order; NULLs last throughout. The order is
    total over distinct rows, so the choice never depends on input order.
    """
    cols = columns or SIGHTING_COLUMNS
    order = [
        valid_stamp_text(F.col(BATCH_COLUMN)).desc_nulls_last(),
        F.col("votes").desc_nulls_last(),
    ]
    order += [F.col(c).asc_nulls_last() for c in cols if c not in ("votes", BATCH_COLUMN)]
    order.append(F.col(BATCH_COLUMN).asc_nulls_last())
    return order


def pick_first(
    df: DataFrame, keys: list[str], order: list[Column], rank_col: str = "_rank"
) -> DataFrame:
    """The first row of each key group under `order`.

    Written as `row_number() == 1` so that Catalyst plans a partial window group
    limit before the shuffle: each map task forwards at most one row per key, which
    keeps a hot key (a promoted listing) from flooding one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def latest_snapshot(sightings: DataFrame, key: str = "restaurant_id") -> DataFrame:
    """One row per restaurant (NULL ids form one group): its preferred sighting."""
    return pick_first(sightings, [key], snapshot_order(sightings.columns))


def latest_per_batch(sightings: DataFrame, key: str = "restaurant_id") -> DataFrame:
    """One row per (restaurant, batch): the preferred sighting within that batch."""
    return pick_first(sightings, [key, BATCH_COLUMN], snapshot_order(sightings.columns))


def valid_cuisine_filter(sightings: DataFrame) -> DataFrame:
    """Drop sightings whose cuisines is NULL, '' or text reading as NaN."""
    return sightings.where(is_valid_cuisines(F.col("cuisines")))


def valid_sightings(sightings: DataFrame) -> DataFrame:
    """Sightings usable for history: valid cuisines, a restaurant id and a parseable stamp."""
    return valid_cuisine_filter(sightings).where(
        F.col("restaurant_id").isNotNull() & valid_stamp_text(F.col(BATCH_COLUMN)).isNotNull()
    )


def batch_filter(sightings: DataFrame, file_date: str | None) -> DataFrame:
    """Keep one batch exactly as stamped, or everything when no batch is given."""
    if file_date is None:
        return sightings
    return sightings.where(F.col(BATCH_COLUMN) == F.lit(file_date))


def country_dimension(countries: DataFrame) -> DataFrame:
    """The country list with exact copies removed (a list loaded twice)."""
    return countries.select(
        F.col("country_code").cast("int").alias("country_code"),
        F.col("country").cast("string").alias("country"),
    ).distinct()


def country_join(rows: DataFrame, countries: DataFrame, name_col: str = "country") -> DataFrame:
    """Left join of the country name by code; unknown and NULL codes keep their row."""
    dim = country_dimension(countries)
    if name_col != "country":
        dim = dim.withColumnRenamed("country", name_col)
    return rows.join(size_checked(dim), on="country_code", how="left").select(
        *rows.columns, name_col
    )


def country_filter(rows: DataFrame, country: str | None, name_col: str = "country") -> DataFrame:
    """Keep rows of one exact country name (before any NA filling)."""
    if country is None:
        return rows
    return rows.where(F.col(name_col) == F.lit(country))


def audit_columns(
    rows: DataFrame,
    create_datetime: str = DEFAULT_CREATE_DATETIME,
    user_id: int = DEFAULT_USER_ID,
) -> DataFrame:
    """Add the configured creation date (text) and user id (int) to every row."""
    return rows.withColumns(
        {
            "create_datetime": F.lit(create_datetime).cast("string"),
            "user_id": F.lit(int(user_id)).cast("int"),
        }
    )


def add_measures(
    rows: DataFrame, keywords: list[str] | None = None, widen: bool = False
) -> DataFrame:
    """Add the rating colour and the cuisine class."""
    return rows.withColumns(
        {
            "m_rating_colour": rating_colour(F.col("aggregate_rating"), widen=widen),
            "m_cuisines": cuisine_class(F.col("cuisines"), keywords),
        }
    )


def summary_projection(rows: DataFrame, name_col: str = "country", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename the partition columns, drop helpers but those in `keep`, and order the 26 summary columns."""
    renamed = rows.withColumnsRenamed({BATCH_COLUMN: "p_filedate", name_col: "p_country_name"})
    return renamed.select(*SUMMARY_COLUMNS, *keep)


def fill_string_nulls(rows: DataFrame, value: str = MISSING_TEXT) -> DataFrame:
    """Replace NULL in every string column with `value`; numbers and '' stay."""
    names = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.na.fill(value, subset=names) if names else rows


def snapshot_dedup(sightings: DataFrame) -> DataFrame:
    """One row per distinct sighting over all columns (NULL equals NULL, NaN equals NaN)."""
    return sightings.dropDuplicates()


def snapshot_columns(df: DataFrame) -> DataFrame:
    """The 21 sighting columns in table order."""
    return df.select(*SIGHTING_COLUMNS)


__all__ = [
    "snapshot_order",
    "pick_first",
    "latest_snapshot",
    "latest_per_batch",
    "valid_cuisine_filter",
    "valid_sightings",
    "batch_filter",
    "country_dimension",
    "country_join",
    "country_filter",
    "audit_columns",
    "add_measures",
    "summary_projection",
    "fill_string_nulls",
    "snapshot_dedup",
    "snapshot_columns",
]
