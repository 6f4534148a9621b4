"""Stage three: each restaurant's latest valid sighting, described and stored by batch and country."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tavola.operators.snapshot import (
    add_measures,
    audit_columns,
    batch_filter,
    country_filter,
    country_join,
    fill_string_nulls,
    latest_snapshot,
    summary_projection,
    valid_cuisine_filter,
)
from tavola.schemas import DEFAULT_CREATE_DATETIME, DEFAULT_USER_ID


def chosen_rows(
    sightings: DataFrame,
    countries: DataFrame,
    file_date: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Each restaurant's chosen sighting with its country name, before any NA filling.

    Order matters: the batch filter runs first, then the cuisines check, then the
    choice of the newest row over all countries, and only then the country filter,
    so a restaurant that moved is never reported under its old country.
    """
    rows = batch_filter(sightings, file_date)
    rows = valid_cuisine_filter(rows)
    rows = latest_snapshot(rows)
    rows = country_join(rows, countries)
    return country_filter(rows, country)


def describe(
    chosen: DataFrame,
    keywords: list[str] | None = None,
    create_datetime: str = DEFAULT_CREATE_DATETIME,
    user_id: int = DEFAULT_USER_ID,
    widen: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Add colour, cuisine class and audit columns, project the summary layout (and `keep`), fill NA."""
    rows = add_measures(chosen, keywords, widen)
    rows = audit_columns(rows, create_datetime, user_id)
    return fill_string_nulls(summary_projection(rows, keep=keep))


def build_summary(
    sightings: DataFrame,
    countries: DataFrame,
    file_date: str | None = None,
    country: str | None = None,
    keywords: list[str] | None = None,
    create_datetime: str = DEFAULT_CREATE_DATETIME,
    user_id: int = DEFAULT_USER_ID,
    widen: bool = False,
) -> DataFrame:
    """The restaurant summary (26 columns), optionally for one batch and/or one country name."""
    chosen = chosen_rows(sightings, countries, file_date, country)
    return describe(chosen, keywords, create_datetime, user_id, widen)
