"""Moving old batches out of the snapshot, without losing what the summary needs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions import parse_stamp
from tavola.operators.snapshot import latest_snapshot, valid_cuisine_filter
from tavola.plans import inputs
from tavola.schemas import BATCH_COLUMN, SIGHTING_COLUMNS, SNAPSHOT_TABLE
from tavola.sources import tables
from tavola.sources.once import add_once
from tavola.workspace import fresh_folder, scratch_database

ARCHIVE_TABLE = "snapshot_archive"
DAYS = 90


def split_by_age(sightings: DataFrame, days: int = DAYS) -> tuple[DataFrame, DataFrame]:
    """The sightings to keep, and those to archive.

    Kept are the batches of the last `days` days before the newest one, and every row
    equal in all columns to the one that the summary chooses for its restaurant. Only old
    rows are compared with the chosen ones, so recent batches aren't shuffled.
    """
    newest = sightings.agg(F.max(parse_stamp(BATCH_COLUMN)).alias("newest")).first()["newest"]
    recent = F.coalesce(parse_stamp(BATCH_COLUMN) >= F.lit(newest) - F.expr(f"INTERVAL {int(days)} DAYS"), F.lit(False))
    old = sightings.where(~recent).alias("old")
    chosen = latest_snapshot(valid_cuisine_filter(sightings)).alias("chosen")
    equal = reduce(Column.__and__, [F.col(f"old.{c}").eqNullSafe(F.col(f"chosen.{c}")) for c in SIGHTING_COLUMNS])
    return sightings.where(recent).union(old.join(chosen, equal, "left_semi")), old.join(chosen, equal, "left_anti")


def archive_snapshot(sightings: DataFrame, database: str, folder: str, days: int = DAYS) -> DataFrame:
    """Write the kept rows to a new snapshot table in `database`, the others to its archive table; return the kept ones.

    `sightings` stays as it is: switch to the new table, and drop the old one, after
    this returns. After a stop, call it again with the same `folder` (on the tables' file
    system) and the same rows; what was written before isn't written again.
    """
    spark = sightings.sparkSession
    tables.create_tables(spark, database)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {tables.qualified(database, ARCHIVE_TABLE)} LIKE {tables.qualified(database, SNAPSHOT_TABLE)}"
    )
    kept, archived = split_by_age(sightings.select(*SIGHTING_COLUMNS), days)
    for rows, table in ((archived, ARCHIVE_TABLE), (kept, SNAPSHOT_TABLE)):
        with tables.files_shared_out(spark):
            add_once(rows.hint("rebalance", BATCH_COLUMN), database, table, f"{folder}/{table}")
        spark.catalog.refreshTable(tables.qualified(database, table))
    return tables.scan(spark, database, SNAPSHOT_TABLE).select(*SIGHTING_COLUMNS)


def snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sightings that stay when batches older than 90 days are archived."""
    return archive_snapshot(inputs.sightings(spark, data_dir), scratch_database(spark, "archive"), fresh_folder(spark, "archive"))
