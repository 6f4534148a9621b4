"""Input tables of a data folder and the parameters derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions import valid_stamp_text
from tavola.schemas import BATCH_COLUMN, SIGHTING_COLUMNS
from tavola.workspace import read_table


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed snapshot rows (`sightings`), in table column order."""
    return read_table(spark, data_dir, "sightings").select(*SIGHTING_COLUMNS)


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country code list (`country_codes`)."""
    return read_table(spark, data_dir, "country_codes")


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log as delivered (`job_runs`)."""
    return read_table(spark, data_dir, "job_runs")


def newest_batches(rows: DataFrame, n: int = 1) -> list[str]:
    """The `n` greatest batch stamps that parse, newest first (one small aggregate)."""
    stamps = (
        rows.select(valid_stamp_text(F.col(BATCH_COLUMN)).alias("s"))
        .where(F.col("s").isNotNull())
        .distinct()
        .orderBy(F.col("s").desc())
        .limit(n)
        .collect()
    )
    return [r["s"] for r in stamps]


def newest_batch(rows: DataFrame, rank: int = 1) -> str | None:
    """The `rank`-th greatest parseable batch stamp, or None if there are fewer."""
    found = newest_batches(rows, rank)
    return found[rank - 1] if len(found) >= rank else None


def required_batch(rows: DataFrame, rank: int = 1) -> str:
    """As newest_batch, but a missing batch is an error: a rerun without its filter would replace everything."""
    found = newest_batch(rows, rank)
    if found is None:
        raise LookupError(f"there is no batch of rank {rank} to run for")
    return found


def country_name(countries_df: DataFrame, code: int) -> str:
    """The listed name of one country code (the smallest, should copies disagree); an unlisted code is an error."""
    row = (
        countries_df.where(F.col("country_code") == F.lit(code))
        .agg(F.min("country").alias("name"))
        .first()
    )
    if row["name"] is None:
        raise LookupError(f"country code {code} is not listed")
    return row["name"]
