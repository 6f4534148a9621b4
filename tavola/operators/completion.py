"""Filling gaps in a restaurant's newest row with what its earlier sightings knew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions import parse_stamp
from tavola.operators.joins import size_checked
from tavola.operators.snapshot import country_dimension, valid_cuisine_filter
from tavola.schemas import BATCH_COLUMN, SIGHTING_COLUMNS


def _has_text(column: str) -> Column:
    """Holds something else than (any) white space."""
    return F.col(column).rlike(r"(?U)\S")


def _is_number(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.isnan(column)


def fillable() -> dict[tuple[str, ...], Column]:
    """What is filled, and when a row has it; columns that only make sense together are one value."""
    origin = (F.col("longitude") == 0) & (F.col("latitude") == 0)
    return {
        ("country_code",): F.col("_listed"),
        **{(c,): _has_text(c) for c in ("city", "address", "locality", "locality_verbose")},
        ("longitude", "latitude"): _is_number("longitude") & _is_number("latitude") & ~origin,
        ("average_cost_for_two", "currency"): _is_number("average_cost_for_two") & F.col("currency").isNotNull(),
        ("price_range",): F.col("price_range").isNotNull(),
    }


def preference() -> Column:
    """A value that is smallest for the sighting which the summary prefers; equal for exact copies only."""
    parts = [-F.unix_micros(parse_stamp(BATCH_COLUMN)), -F.col("votes").cast("long")]
    parts += [F.col(c) for c in SIGHTING_COLUMNS if c not in ("votes", BATCH_COLUMN)] + [F.col(BATCH_COLUMN)]
    return F.struct(*[c.alias(f"{kind}{i}") for i, part in enumerate(parts) for kind, c in (("no", part.isNull()), ("at", part))])


def completed_rows(sightings: DataFrame, countries: DataFrame) -> DataFrame:
    """Each restaurant's summary row with its gaps filled, and `filled`, the columns that were.

    A gap takes the value of the next row, in the summary's order, that has one. Every
    value is found by a minimum over that order, which tasks work out before the
    shuffle, so a restaurant with very many sightings costs no task more than others.
    The row of NULL ids stays as it is.
    """
    listed = size_checked(country_dimension(countries).select("country_code", F.lit(True).alias("_listed")).distinct())
    rows = valid_cuisine_filter(sightings).join(listed, "country_code", "left")
    rows = rows.withColumns({"_listed": F.coalesce("_listed", F.lit(False)), "_at": preference()})
    known = {columns: F.coalesce(has, F.lit(False)) for columns, has in fillable().items()}
    best = rows.groupBy("restaurant_id").agg(
        F.min_by(F.struct(*SIGHTING_COLUMNS, *[has.alias(f"_has_{c[0]}") for c, has in known.items()]), "_at").alias("row"),
        *[F.min_by(F.struct(*c), F.when(has, F.col("_at"))).alias(f"_{c[0]}") for c, has in known.items()],
    )
    taken = {
        c: F.col("restaurant_id").isNotNull() & ~F.col(f"row._has_{c[0]}") & F.col(f"_{c[0]}").isNotNull() for c in known
    }
    value = {name: F.when(take, F.col(f"_{c[0]}.{name}")).otherwise(F.col(f"row.{name}")) for c, take in taken.items() for name in c}
    filled = [F.when(next(t for c, t in taken.items() if name in c), F.lit(name)) for name in SIGHTING_COLUMNS if name in value]
    return best.select(
        *[value.get(c, F.col(f"row.{c}")).alias(c) for c in SIGHTING_COLUMNS], F.array_compact(F.array(*filled)).alias("filled")
    )
