"""Changes to a stored summary without building it anew: a withdrawn batch, corrected countries, filled gaps.

Each job logs its run. A job that was stopped can be called again: it goes on with what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators.completion import completed_rows
from tavola.operators.joins import size_checked
from tavola.operators.snapshot import country_dimension, country_join
from tavola.plans import inputs
from tavola.plans.summary import build_summary, describe
from tavola.plans.warehouse import drop_summary_partitions, replace_summary_rows, store_summary
from tavola.runlog import logged_step
from tavola.schemas import (
    BATCH_COLUMN,
    COUNTRY_TABLE,
    MISSING_TEXT,
    SIGHTING_COLUMNS,
    SNAPSHOT_TABLE,
    SUMMARY_COLUMNS,
    SUMMARY_PARTITIONS,
    SUMMARY_TABLE,
)
from tavola.sources import tables
from tavola.workspace import cut_lineage, scratch_database

COMPLETED_TABLE = "completed_summary"


def withdraw_batch(spark: SparkSession, database: str, batch: str) -> None:
    """Take a batch out of the snapshot table, and let its summary rows fall back to the best remaining sighting.

    Only restaurants whose summary row came from the batch are looked up again. Their new
    rows are added first and the batch's summary partitions dropped last, so after a stop
    the restaurants still to do are found there.
    """
    with logged_step(spark, database, "withdraw_batch", f"withdraw_batch {batch}"):
        snapshot = tables.qualified(database, SNAPSHOT_TABLE)
        spark.sql(f"ALTER TABLE {snapshot} DROP IF EXISTS PARTITION (`{BATCH_COLUMN}` = :batch)", args={"batch": batch})
        stored = tables.scan(spark, database, SUMMARY_TABLE)
        withdrawn = F.col("p_filedate") == F.lit(batch)
        lost = stored.where(withdrawn).select(F.col("restaurant_id").alias("lost_id"))
        kept = stored.where(~withdrawn).select(F.col("restaurant_id").alias("kept_id"))
        to_do = lost.join(kept, F.col("lost_id").eqNullSafe(F.col("kept_id")), "left_anti")
        rest = tables.scan(spark, database, SNAPSHOT_TABLE).select(*SIGHTING_COLUMNS)
        rest = rest.join(to_do, F.col("restaurant_id").eqNullSafe(F.col("lost_id")), "left_semi")
        fallback = cut_lineage(build_summary(rest, tables.scan(spark, database, COUNTRY_TABLE)))
        with tables.files_shared_out(spark):
            fallback.select(*SUMMARY_COLUMNS).hint("rebalance", *SUMMARY_PARTITIONS).write.insertInto(
                tables.qualified(database, SUMMARY_TABLE)
            )
        drop_summary_partitions(spark, database, stored.where(withdrawn).select(*SUMMARY_PARTITIONS).distinct().collect())


def correct_countries(spark: SparkSession, database: str, corrections: DataFrame) -> None:
    """Give country codes new names (country_code, country), in the country table and in the stored summary.

    A correction replaces its code's name, or adds the code. Summary rows move to the
    partition of their new name; partitions that neither lose nor gain a row stay.
    """
    with logged_step(spark, database, "correct_countries", "correct_countries"):
        before = tables.scan(spark, database, COUNTRY_TABLE)
        corrected = before.join(corrections, "country_code", "left_anti").unionByName(corrections)
        tables.replace_countries(cut_lineage(corrected), database)
        names = size_checked(country_dimension(tables.scan(spark, database, COUNTRY_TABLE)))
        rows = tables.scan(spark, database, SUMMARY_TABLE).join(names, "country_code", "left")
        name = F.coalesce("country", F.lit(MISSING_TEXT))
        moved = rows.where(F.col("p_country_name") != name).withColumn("p_country_name", name)
        replace_summary_rows(spark, moved.select(*SUMMARY_COLUMNS), database)


def batch_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored summary after its second-newest batch is withdrawn."""
    sightings, countries = inputs.sightings(spark, data_dir), inputs.countries(spark, data_dir)
    db = scratch_database(spark, "withdrawal")
    tables.create_tables(spark, db)
    tables.append_snapshot(sightings, db)
    tables.replace_countries(countries, db)
    store_summary(spark, sightings, countries, db)
    batch = inputs.newest_batch(sightings, rank=2)
    if batch is not None:
        withdraw_batch(spark, db, batch)
    return tables.scan(spark, db, SUMMARY_TABLE)


def completed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary with gaps filled from earlier sightings, stored by batch and country."""
    countries = inputs.countries(spark, data_dir)
    rows = country_join(completed_rows(inputs.sightings(spark, data_dir), countries), countries)
    db = scratch_database(spark, "completed")
    table = tables.qualified(db, COMPLETED_TABLE)
    summary = describe(rows, keep=("filled",)).hint("rebalance", *SUMMARY_PARTITIONS)
    with tables.files_shared_out(spark):
        writer = summary.write.partitionBy(*SUMMARY_PARTITIONS).format("orc").options(**tables.SUMMARY_FILE_OPTIONS)
        writer.saveAsTable(table)
    return spark.table(table).select(*SUMMARY_COLUMNS, "filled")
