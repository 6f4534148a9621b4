"""Warehouse tables: creation, removal, scans, appends and partition-wise overwrites."""

from __future__ import annotations

import threading
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.schemas import (
    BATCH_COLUMN,
    COUNTRY_SCHEMA,
    COUNTRY_TABLE,
    RUN_LOG_SCHEMA,
    RUN_LOG_TABLE,
    SIGHTING_COLUMNS,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_TABLE,
    SUMMARY_COLUMNS,
    SUMMARY_PARTITIONS,
    SUMMARY_SCHEMA,
    SUMMARY_TABLE,
)

#: Most partitions of a summary hold few rows. ORC sets up buffers of this size for every column
#: of a file, and its default of 256 KB costs far more time than the rows.
SUMMARY_FILE_OPTIONS = {"orc.compress.size": "16384"}

#: The files of a table with many partitions are listed by so many tasks for each core.
LISTING_TASKS_PER_CORE = 4

WAREHOUSE_TABLES = [SNAPSHOT_TABLE, COUNTRY_TABLE, SUMMARY_TABLE, RUN_LOG_TABLE]


def _ddl(fields) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if absent, optionally at a given (shared) location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the snapshot, country, summary and run-log tables if absent.

    Snapshots are Parquet partitioned by batch stamp; the summary is ORC
    partitioned by batch and country name; the dimension and the run log are Parquet.
    """
    snapshot = _ddl(SNAPSHOT_SCHEMA.fields) + f", `{BATCH_COLUMN}` string"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(database, SNAPSHOT_TABLE)} ({snapshot}) "
        f"USING parquet PARTITIONED BY (`{BATCH_COLUMN}`)"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(database, COUNTRY_TABLE)} "
        f"({_ddl(COUNTRY_SCHEMA.fields)}) USING parquet"
    )
    parts = ", ".join(f"`{p}`" for p in SUMMARY_PARTITIONS)
    options = ", ".join(f"'{key}' = '{value}'" for key, value in SUMMARY_FILE_OPTIONS.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(database, SUMMARY_TABLE)} "
        f"({_ddl(SUMMARY_SCHEMA.fields)}) USING orc OPTIONS ({options}) PARTITIONED BY ({parts})"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(database, RUN_LOG_TABLE)} "
        f"({_ddl(RUN_LOG_SCHEMA.fields)}) USING parquet"
    )


def drop_tables(spark: SparkSession, database: str) -> None:
    """Drop the four warehouse tables if present."""
    for name in WAREHOUSE_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")


def describe_tables(spark: SparkSession, database: str, tables: list[str] | None = None) -> DataFrame:
    """One row per column of the given tables: name, Spark SQL type and whether it partitions the table."""
    rows = []
    for name in tables or WAREHOUSE_TABLES:
        for col in spark.catalog.listColumns(f"{database}.{name}"):
            rows.append((name, col.name, col.dataType, bool(col.isPartition)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, is_partition boolean"
    )


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """The tables left in a database."""
    names = [(t.name,) for t in spark.catalog.listTables(database) if not t.isTemporary]
    return spark.createDataFrame(names, "table_name string")


def location(spark: SparkSession, database: str, table: str) -> str:
    """The folder that holds a table's files."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}")
    return described.where("col_name = 'Location'").first()["data_type"]


def add_partition(spark: SparkSession, database: str, table: str, column: str, *values: str) -> None:
    """Register partitions whose files are put into their folders, unless the table has them already."""
    given = {f"value{i}": value for i, value in enumerate(values)}
    specs = " ".join(f"PARTITION (`{column}` = :{name})" for name in given)
    spark.sql(f"ALTER TABLE {qualified(database, table)} ADD IF NOT EXISTS {specs}", args=given)


def scan(spark: SparkSession, database: str, table: str, whole: bool = True) -> DataFrame:
    """Read a table by database and name.

    Spark lists the files of many partitions with a task for each folder, and starting
    those tasks takes far longer than the listing. So the files are listed here with a few
    tasks for each core, and Spark remembers them until the table changes. Callers that read
    few partitions say that they don't need the `whole` table, and Spark lists just those.
    """
    found = spark.table(qualified(database, table))
    if whole:
        tasks = str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
        with _session_settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks}):
            found._jdf.inputFiles()  # the names stay in the JVM
    return found


# Spark reads how files are listed, how a write is shared out, and the partition overwrite
# mode of `insertInto` from the session only, so steps that set them are serialised.
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]):
    """The session has these settings in this block, and its own again afterwards."""
    with _SETTINGS_LOCK:
        before = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, old in before.items():
                if old is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, old)


@contextmanager
def files_shared_out(spark: SparkSession, overwrite_mode: str | None = None):
    """Writes in this block share their partition folders out among all shuffle partitions.

    A file takes much longer to create than its few rows take to write. Adaptive
    execution counts bytes alone, so it would merge small shuffle partitions until one
    task creates thousands of files in turn. It still splits very large ones.
    """
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    if overwrite_mode:
        settings["spark.sql.sources.partitionOverwriteMode"] = overwrite_mode
    with _session_settings(spark, settings):
        yield


def append_snapshot(rows: DataFrame, database: str, file_date: str | None = None) -> None:
    """Append sighting rows to the snapshot table under their `file_date` partition.

    With `file_date`, every row is stamped with that batch first. Appends never
    touch rows already stored, in any partition. Rows of a batch are brought together
    first; otherwise every task would write a file for every batch that it meets.
    """
    if file_date is not None:
        rows = rows.withColumn(BATCH_COLUMN, F.lit(file_date))
    rows = rows.select(*SIGHTING_COLUMNS).hint("rebalance", BATCH_COLUMN)
    with files_shared_out(rows.sparkSession):
        rows.write.insertInto(qualified(database, SNAPSHOT_TABLE))


def write_summary(rows: DataFrame, database: str, replace_all: bool) -> None:
    """Store summary rows partitioned by batch and country name.

    With `replace_all` the whole table is replaced; otherwise only the
    (p_filedate, p_country_name) partitions present in `rows` are replaced and all
    others are kept. The rows are rebalanced on both partition columns first, so
    each partition is written by few tasks into few files; adaptive execution
    splits a partition that holds an outsized share of the rows.
    """
    out = rows.select(*SUMMARY_COLUMNS).hint("rebalance", *SUMMARY_PARTITIONS)
    mode = "static" if replace_all else "dynamic"
    with files_shared_out(rows.sparkSession, mode):
        out.write.insertInto(qualified(database, SUMMARY_TABLE), overwrite=True)


def replace_countries(countries: DataFrame, database: str) -> None:
    """Overwrite the country table with one row per distinct (code, name).

    Fails, leaving the table as it was, if one code carries two different names.
    """
    rows = countries.select(
        F.col("country_code").cast("int").alias("country_code"),
        F.col("country").cast("string").alias("country"),
    ).distinct()
    conflicts = (
        rows.groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("_names"))
        .where(F.col("_names") > 1)
        .select("country_code")
        .limit(20)
        .collect()
    )
    if conflicts:
        codes = ", ".join(str(r["country_code"]) for r in conflicts)
        raise ValueError(f"country codes with conflicting names: {codes}")
    rows.write.insertInto(qualified(database, COUNTRY_TABLE), overwrite=True)


def append_runs(rows: DataFrame, database: str) -> None:
    """Append typed run-log rows."""
    rows.select(*[f.name for f in RUN_LOG_SCHEMA.fields]).write.insertInto(
        qualified(database, RUN_LOG_TABLE)
    )
