"""Jobs that store their results in warehouse tables and read them back.

Each function takes a SparkSession and the folder holding the input tables.
Tables live in databases placed under the shared working folder (see
`tavola.workspace`); a job that is given no database uses a new one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tavola.operators import runs as run_ops
from tavola.plans import inputs
from tavola.plans.summary import build_summary
from tavola.runlog import logged_step
from tavola.schemas import (
    BATCH_COLUMN,
    RUN_LOG_TABLE,
    SIGHTING_COLUMNS,
    SNAPSHOT_TABLE,
    SUMMARY_PARTITIONS,
    SUMMARY_TABLE,
)
from tavola.sources import tables
from tavola.workspace import cut_lineage, database_at_fresh_location, scratch_database

LISTING_DB = "listing_db"
SUMMARY_STEP = "module_3"


def store_summary(
    spark: SparkSession,
    sightings: DataFrame,
    countries: DataFrame,
    database: str,
    file_date: str | None = None,
    country: str | None = None,
    command: str | None = None,
    **settings,
) -> DataFrame:
    """Stage three as a logged job: compute the summary and store it.

    `settings` are those of `build_summary`: keywords, create_datetime and user_id.

    An unfiltered run replaces the whole summary table; a run for one batch or
    country replaces only the (p_filedate, p_country_name) partitions it produces.
    A failure is logged as FAILED and re-raised.
    """
    tables.create_tables(spark, database)
    with logged_step(spark, database, SUMMARY_STEP, command):
        rows = build_summary(sightings, countries, file_date=file_date, country=country, **settings)
        tables.write_summary(rows, database, replace_all=file_date is None and country is None)
    return rows


def replace_summary_rows(
    spark: SparkSession, new: DataFrame, database: str, old_partitions: DataFrame | None = None
) -> None:
    """Replace the stored summary rows of the restaurants in `new` by the rows of `new`.

    A replaced row leaves its old (p_filedate, p_country_name) partition. Only
    partitions that lose or gain rows are rewritten (dynamic partition
    overwrite); a partition left empty is dropped; all others stay untouched.
    Replacing the same rows twice gives the same table, so a replayed
    micro-batch is harmless.

    When the caller knows where the replaced rows live (`old_partitions`, the
    (p_filedate, p_country_name) of their previous rows), only those partitions
    and the new rows' partitions are read; otherwise the whole table is searched.
    """
    new = cut_lineage(new.select(*tables.SUMMARY_COLUMNS))
    stored = tables.scan(spark, database, SUMMARY_TABLE, whole=old_partitions is None)
    if old_partitions is not None:
        parts = (
            old_partitions.select(*SUMMARY_PARTITIONS)
            .union(new.select(*SUMMARY_PARTITIONS))
            .distinct()
            .collect()
        )
        dates = sorted({r["p_filedate"] for r in parts})
        names = sorted({r["p_country_name"] for r in parts})
        # A superset of the touched partitions, as plain partition filters Spark prunes on.
        stored = stored.where(F.col("p_filedate").isin(dates) & F.col("p_country_name").isin(names))
    ids = new.select(F.col("restaurant_id").alias("_id"))
    same_id = stored["restaurant_id"].eqNullSafe(ids["_id"])
    replaced = stored.join(ids, same_id, "left_semi")
    touched = replaced.select(*SUMMARY_PARTITIONS).union(new.select(*SUMMARY_PARTITIONS)).distinct()
    kept = stored.join(touched, SUMMARY_PARTITIONS, "left_semi").join(ids, same_id, "left_anti")
    rewrite = cut_lineage(kept.select(*new.columns).union(new))
    emptied = (
        replaced.select(*SUMMARY_PARTITIONS)
        .distinct()
        .join(rewrite.select(*SUMMARY_PARTITIONS).distinct(), SUMMARY_PARTITIONS, "left_anti")
        .collect()
    )
    tables.write_summary(rewrite, database, replace_all=False)
    drop_summary_partitions(spark, database, emptied)


def drop_summary_partitions(spark: SparkSession, database: str, parts: list[Row]) -> None:
    """Drop the given (p_filedate, p_country_name) partitions of the stored summary, with their rows."""
    if parts:
        specs = ", ".join(
            "PARTITION (" + ", ".join(f"{k} = {_sql_text(part[k])}" for k in SUMMARY_PARTITIONS) + ")" for part in parts
        )
        spark.sql(f"ALTER TABLE {tables.qualified(database, SUMMARY_TABLE)} DROP IF EXISTS {specs}")


def _sql_text(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def upsert_summary(spark: SparkSession, batch_rows: DataFrame, countries: DataFrame, database: str) -> None:
    """Merge one batch of sightings into the stored summary by restaurant id.

    A restaurant with a valid sighting in the batch takes the row the summary
    would choose within the batch; others keep their row; new ones are added.
    """
    replace_summary_rows(spark, build_summary(batch_rows, countries), database)


# ---- stage three and its reruns --------------------------------------------------------


def restaurant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three over the whole snapshot, stored (whole table replaced) and read back."""
    db = scratch_database(spark, "summary")
    store_summary(spark, inputs.sightings(spark, data_dir), inputs.countries(spark, data_dir), db)
    return tables.scan(spark, db, SUMMARY_TABLE)


def configured_summary(spark: SparkSession, data_dir: str, command: str, **settings) -> DataFrame:
    """Stage three alone under its own keywords, user id and creation date; `command` goes to the run log."""
    db = scratch_database(spark, "configured")
    store_summary(spark, inputs.sightings(spark, data_dir), inputs.countries(spark, data_dir), db, command=command, **settings)
    return tables.scan(spark, db, SUMMARY_TABLE)


def _rerun(spark: SparkSession, data_dir: str, by_batch: bool, by_country: bool) -> DataFrame:
    s = inputs.sightings(spark, data_dir)
    c = inputs.countries(spark, data_dir)
    batch = inputs.required_batch(s) if by_batch else None
    name = inputs.country_name(c, 1) if by_country else None
    db = scratch_database(spark, "rerun")
    store_summary(spark, s, c, db, file_date=batch, country=name)
    return tables.scan(spark, db, SUMMARY_TABLE)


def summary_for_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rerun for the newest batch, replacing only the partitions it produces."""
    return _rerun(spark, data_dir, by_batch=True, by_country=False)


def summary_for_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rerun for the country named by code 1, replacing only the partitions it produces."""
    return _rerun(spark, data_dir, by_batch=False, by_country=True)


def summary_for_batch_and_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rerun for the newest batch and the country named by code 1."""
    return _rerun(spark, data_dir, by_batch=True, by_country=True)


def summary_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full summary, then a rerun for the second-newest batch and code 1's country over it."""
    s = inputs.sightings(spark, data_dir)
    c = inputs.countries(spark, data_dir)
    batch = inputs.required_batch(s, rank=2)
    name = inputs.country_name(c, 1)
    db = scratch_database(spark, "overwrite")
    store_summary(spark, s, c, db)
    store_summary(spark, s, c, db, file_date=batch, country=name)
    return tables.scan(spark, db, SUMMARY_TABLE)


def summary_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored summary partition after a full summary run."""
    stored = restaurant_summary(spark, data_dir)
    return stored.groupBy(*SUMMARY_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))


def partition_drift(before: DataFrame, after: DataFrame, produced: DataFrame) -> DataFrame:
    """Compare a stored summary's partitions before and after a rerun that produced the partitions `produced`.

    `before` holds p_filedate, p_country_name and rows. A partition that the rerun left
    behind may still hold restaurants that it stored elsewhere: `repeated` counts the
    rows whose restaurant also stands in another partition.
    """
    counted = after.groupBy("restaurant_id", *SUMMARY_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
    places = F.count(F.lit(1)).over(Window.partitionBy("restaurant_id"))
    now = counted.select(*SUMMARY_PARTITIONS, "rows", F.when(places > 1, F.col("rows")).otherwise(0).alias("repeated"))
    none = F.lit(0).cast("long")

    def side(rows: DataFrame, **given) -> DataFrame:
        columns = {"rows_before": none, "rows_after": none, "replaced": F.lit(False), "repeated": none} | given
        return rows.select(*SUMMARY_PARTITIONS, *[c.alias(name) for name, c in columns.items()])

    both = side(before, rows_before=F.col("rows")).union(side(now, rows_after=F.col("rows"), repeated=F.col("repeated")))
    return both.union(side(produced.select(*SUMMARY_PARTITIONS).distinct(), replaced=F.lit(True))).groupBy(*SUMMARY_PARTITIONS).agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"),
        F.bool_or("replaced").alias("replaced"), F.sum("repeated").alias("repeated"),
    )


def summary_partition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a rerun for the second-newest batch replaces in the full summary, and what it leaves behind."""
    s, c = inputs.sightings(spark, data_dir), inputs.countries(spark, data_dir)
    batch = inputs.newest_batch(s, rank=2)
    db = scratch_database(spark, "drift")
    store_summary(spark, s, c, db)
    partitions = tables.scan(spark, db, SUMMARY_TABLE).groupBy(*SUMMARY_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
    before = cut_lineage(partitions)
    produced = before.limit(0) if batch is None else store_summary(spark, s, c, db, file_date=batch)
    return partition_drift(before, tables.scan(spark, db, SUMMARY_TABLE), produced)


def summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """A summary of every batch but the newest, then the newest batch merged into it."""
    s = inputs.sightings(spark, data_dir)
    c = inputs.countries(spark, data_dir)
    newest = inputs.newest_batch(s)
    db = scratch_database(spark, "upsert")
    older = s.where(~F.col(BATCH_COLUMN).eqNullSafe(F.lit(newest)))
    store_summary(spark, older, c, db)
    upsert_summary(spark, s.where(F.col(BATCH_COLUMN) == F.lit(newest)), c, db)
    return tables.scan(spark, db, SUMMARY_TABLE)


# ---- tables ------------------------------------------------------------------------------


def tables_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four warehouse tables in listing_db (twice: the second call changes nothing)."""
    database_at_fresh_location(spark, LISTING_DB)
    tables.create_tables(spark, LISTING_DB)
    tables.create_tables(spark, LISTING_DB)
    return tables.describe_tables(spark, LISTING_DB)


def tables_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, then drop the four warehouse tables twice; list what is left in listing_db."""
    database_at_fresh_location(spark, LISTING_DB)
    tables.create_tables(spark, LISTING_DB)
    tables.drop_tables(spark, LISTING_DB)
    tables.drop_tables(spark, LISTING_DB)
    return tables.list_tables(spark, LISTING_DB)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshot and the country list in listing_db, then read the snapshot back by name."""
    database_at_fresh_location(spark, LISTING_DB)
    tables.create_tables(spark, LISTING_DB)
    s = inputs.sightings(spark, data_dir)
    s.select(*SIGHTING_COLUMNS).write.insertInto(
        tables.qualified(LISTING_DB, SNAPSHOT_TABLE), overwrite=True
    )
    tables.replace_countries(inputs.countries(spark, data_dir), LISTING_DB)
    return tables.scan(spark, LISTING_DB, SNAPSHOT_TABLE).select(*SIGHTING_COLUMNS)


def snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every batch to an empty snapshot table, then the text-greatest batch once more."""
    s = inputs.sightings(spark, data_dir)
    db = scratch_database(spark, "append")
    tables.create_tables(spark, db)
    tables.append_snapshot(s, db)
    greatest = s.agg(F.max(BATCH_COLUMN)).first()[0]
    tables.append_snapshot(s.where(F.col(BATCH_COLUMN) == F.lit(greatest)), db)
    return tables.scan(spark, db, SNAPSHOT_TABLE).select(*SIGHTING_COLUMNS)


# ---- run log -----------------------------------------------------------------------------


class StepFailure(RuntimeError):
    """Raised on purpose by a step that is meant to fail."""


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered run log to an empty one, then log a step that fails."""
    db = scratch_database(spark, "runlog")
    tables.create_tables(spark, db)
    tables.append_runs(inputs.job_runs(spark, data_dir), db)
    try:
        with logged_step(spark, db, "failing_step"):
            raise StepFailure("this step fails by design")
    except StepFailure:
        pass
    return tables.scan(spark, db, RUN_LOG_TABLE)


RETENTION_AS_OF = datetime(2024, 12, 31, tzinfo=timezone.utc)
RETENTION_DAYS = 7


def run_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a seven-day purge keeps as of 2024-12-31, written to a new run-log table."""
    db = scratch_database(spark, "retained")
    tables.create_tables(spark, db)
    kept = run_ops.run_log_retention(inputs.job_runs(spark, data_dir), RETENTION_AS_OF, RETENTION_DAYS)
    tables.append_runs(kept, db)
    return tables.scan(spark, db, RUN_LOG_TABLE)


