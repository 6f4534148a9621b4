"""The warehouse stages over files: feed to staged text, staged text to tables, and everything in one run.

Stage one reads every landing feed file in one scan and writes one staged
output per input file; stage two loads staged files into the snapshot table
in one scan; stage three is `tavola.plans.warehouse.store_summary`. Each stage
logs to the run log and re-raises on failure.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions import format_utc, type_text_columns
from tavola.operators.joins import size_checked
from tavola.plans.warehouse import store_summary
from tavola.runlog import logged_step, record_file_runs, record_run
from tavola.schemas import BATCH_COLUMN, COUNTRY_TABLE, FIELDS, SIGHTING_COLUMNS, SNAPSHOT_TABLE, STAMP_FORMAT
from tavola.sources import feed, staged, tables
from tavola.sources.country_file import read_country_file
from tavola.workspace import cut_lineage, remove_stored, stored

FEED_STEP = "module_1"
LOAD_STEP = "module_2"


def _session_tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def rank_by_name(files: DataFrame, column: str = "file_name") -> DataFrame:
    """Add `rank`: each row's position (from 1) in byte order of `column`, computed without one global task.

    Rows are range-partitioned and sorted by name; each partition's row count
    gives its starting offset (a table with one row per partition), and a row's
    rank is its partition's offset plus its position inside the partition. The
    tagged rows are checkpointed so both uses see the same partitioning.
    """
    ordered = files.repartitionByRange(F.col(column)).sortWithinPartitions(column)
    tagged = cut_lineage(
        ordered.withColumns({"_part": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()})
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = tagged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    rank = F.col("_offset") + (F.col("_seq") - F.col("_first")) + F.lit(1)
    return ranked.withColumn("rank", rank).drop("_part", "_seq", "_first", "_offset")


def stamp_files(files: DataFrame, run_ts: datetime) -> DataFrame:
    """Give each file its own batch stamp: `run_ts` plus (rank by name − 1) seconds, in UTC."""
    spark = files.sparkSession
    start = int(run_ts.astimezone(timezone.utc).timestamp())
    ranked = rank_by_name(files.select("file_name"))
    stamp = F.timestamp_seconds(F.lit(start) + F.col("rank") - F.lit(1))
    return ranked.select(
        "file_name", format_utc(stamp, STAMP_FORMAT, _session_tz(spark)).alias(BATCH_COLUMN)
    )


def feed_entries(spark: SparkSession, landing: str) -> DataFrame:
    """Flat text entries of every landing feed file: file_name, modified_at and the 20 fields."""
    docs = feed.read_documents(spark, landing)
    entries = feed.explode_restaurants(docs, keep=["file_name", "modified_at"])
    return feed.flatten_fields(entries, keep=["file_name", "modified_at"])


def _log_files(files: DataFrame, database: str, step: str, start: datetime, status: str) -> None:
    end = max(datetime.now(timezone.utc).replace(microsecond=0), start)
    record_file_runs(files.select("file_name"), database, step, start, end, status)


def _log_failure(spark: SparkSession, files: DataFrame | None, database: str, step: str, source: str, start: datetime) -> None:
    """Log FAILED for every file, or once for the whole source if its files couldn't even be listed."""
    if files is None:
        record_run(spark, database, step, f"{step} {source}", start, max(_now(), start), "FAILED")
    else:
        _log_files(files, database, step, start, "FAILED")


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def feed_to_tsv(
    spark: SparkSession, landing: str, destination: str, database: str, run_ts: datetime
) -> DataFrame:
    """Stage one: every landing '.json' file to staged text, one output per input file.

    Outputs are partitioned by each file's batch stamp (`file_date=<stamp>/`), with
    a header of display names in every file, also where a feed file has no entries. The destination must not exist.
    Returns the manifest: source file_name and its file_date.
    """
    tables.create_tables(spark, database)
    start, files = _now(), None
    try:
        files = staged.list_files(spark, landing, feed.FEED_GLOB).select("file_name")
        manifest = stamp_files(files, run_ts)
        entries = feed_entries(spark, landing).join(size_checked(manifest), "file_name")
        one_file_each = entries.select(*FIELDS, BATCH_COLUMN).repartition(BATCH_COLUMN)
        with tables.files_shared_out(spark):
            staged.write_tsv(one_file_each, destination, partition_by=[BATCH_COLUMN])
        without_entries = manifest.join(staged.written_parts(spark, destination, BATCH_COLUMN), BATCH_COLUMN, "left_anti")
        staged.write_headers(without_entries, destination, BATCH_COLUMN)
    except BaseException:
        _log_failure(spark, files, database, FEED_STEP, landing, start)
        raise
    _log_files(files, database, FEED_STEP, start, "SUCCEEDED")
    return manifest


def load_countries(spark: SparkSession, country_file: str, database: str) -> None:
    """Overwrite the country table from the country file (fails on a code with two names)."""
    tables.replace_countries(read_country_file(spark, country_file), database)


def staged_records(
    spark: SparkSession, staged_dirs: list[str], stage_one_dirs: list[str] | None = None
) -> DataFrame:
    """Typed snapshot rows of staged files, with file_name and file_date.

    Plain staged folders take the stamp from each '.csv' name; stage-one outputs
    carry it in their `file_date=` partition folders.
    """
    parts = []
    for folder in staged_dirs:
        parts.append(staged.stamp_staged(staged.tsv_scan(spark, folder)))
    for folder in stage_one_dirs or []:
        rows = staged.read_tsv(spark, folder, [BATCH_COLUMN]).withColumn(
            "file_name", F.col("_metadata.file_name")
        )
        parts.append(rows.select("file_name", *FIELDS, BATCH_COLUMN))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return type_text_columns(out)


def warehouse_load(
    spark: SparkSession,
    staged_dirs: list[str],
    country_file: str,
    database: str,
    stage_one_dirs: list[str] | None = None,
) -> None:
    """Stage two: load the country file and every staged file into the snapshot table.

    All files are read in one scan and appended in one write, each record under
    the partition of its file's stamp. One run-log row per staged file.
    """
    tables.create_tables(spark, database)
    start, files = _now(), None
    try:
        files = _staged_files(spark, staged_dirs, stage_one_dirs)
        load_countries(spark, country_file, database)
        rows = staged_records(spark, staged_dirs, stage_one_dirs)
        tables.append_snapshot(rows.select(*SIGHTING_COLUMNS), database)
    except BaseException:
        _log_failure(spark, files, database, LOAD_STEP, ",".join(staged_dirs), start)
        raise
    _log_files(files, database, LOAD_STEP, start, "SUCCEEDED")


def _staged_files(spark: SparkSession, staged_dirs: list[str], stage_one_dirs: list[str] | None) -> DataFrame:
    listings = [staged.list_files(spark, d, staged.STAGED_GLOB) for d in staged_dirs + list(stage_one_dirs or [])]
    out = listings[0]
    for other in listings[1:]:
        out = out.union(other)
    return out.select("file_name")


def feed_snapshot_rows(spark: SparkSession, landing: str, run_ts: datetime) -> DataFrame:
    """Typed snapshot rows straight from the feed, each file stamped by its rank (no staging)."""
    files = staged.list_files(spark, landing, feed.FEED_GLOB).select("file_name")
    stamps = stamp_files(files, run_ts)
    entries = feed_entries(spark, landing).join(size_checked(stamps), "file_name")
    return type_text_columns(entries).select(*SIGHTING_COLUMNS)


def feed_to_summary(
    spark: SparkSession,
    landing: str,
    country_file: str,
    database: str,
    run_ts: datetime,
    file_date: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """All stages' data flow: feed files to snapshot partitions to the stored summary.

    Each stage is logged; a failed stage is logged FAILED and stops the run.
    """
    tables.create_tables(spark, database)
    with logged_step(spark, database, FEED_STEP, "feed to typed rows"):
        rows, folder = stored(feed_snapshot_rows(spark, landing, run_ts), "feed-rows")
    with logged_step(spark, database, LOAD_STEP, "typed rows to snapshot"):
        load_countries(spark, country_file, database)
        tables.append_snapshot(rows, database)
    remove_stored(spark, folder)
    snapshot = tables.scan(spark, database, SNAPSHOT_TABLE, whole=file_date is None).select(*SIGHTING_COLUMNS)
    dim = tables.scan(spark, database, COUNTRY_TABLE)
    return store_summary(spark, snapshot, dim, database, file_date=file_date, country=country)


def run_stages(
    spark: SparkSession,
    stage: str,
    landing: str | None,
    staged_dir: str | None,
    country_file: str | None,
    database: str,
    stage_one_output: str | None,
    run_ts: datetime,
    file_date: str | None = None,
    country: str | None = None,
    load_stage_one: bool = False,
    command: str | None = None,
    **settings,
) -> None:
    """Run stage '1', '2', '3' or 'all' in order; the first failing stage stops the run.

    Stage two loads the staged folder, plus what stage one wrote when stage one
    ran in the same call (or `load_stage_one` says an earlier run wrote it);
    stage three summarises the snapshot, optionally for one batch and/or one
    country name and under the given `settings` (keywords, create_datetime, user_id);
    `command` goes to its run-log row. Nothing is dropped or wiped, so a rerun may start at the
    stage that failed.
    """
    stages = ["1", "2", "3"] if stage == "all" else [stage]
    for s in stages:
        if s == "1":
            feed_to_tsv(spark, landing, stage_one_output, database, run_ts)
        elif s == "2":
            written = [stage_one_output] if ("1" in stages or load_stage_one) else []
            warehouse_load(spark, [staged_dir], country_file, database, written)
        elif s == "3":
            snapshot = tables.scan(spark, database, SNAPSHOT_TABLE, whole=file_date is None).select(*SIGHTING_COLUMNS)
            dim = tables.scan(spark, database, COUNTRY_TABLE)
            store_summary(spark, snapshot, dim, database, file_date, country, command, **settings)
        else:
            raise ValueError(f"unknown stage {s!r}: use 1, 2, 3 or all")

