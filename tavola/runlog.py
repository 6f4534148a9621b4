"""The ETL run log: one typed row per job, written even when the job fails."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.schemas import RUN_LOG_SCHEMA
from tavola.sources.tables import append_runs


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def job_id_for(start: datetime) -> int:
    """A job id from its start clock, `yyyyMMddHHmmss` in UTC (so ids sort by time)."""
    return int(start.astimezone(timezone.utc).strftime("%Y%m%d%H%M%S"))


def record_run(
    spark: SparkSession,
    database: str,
    step: str,
    command: str | None,
    start: datetime,
    end: datetime,
    status: str,
) -> None:
    """Append one run-log row; the command is stored whole, commas and all."""
    row = (job_id_for(start), step, command if command is not None else "NA", start, end, status)
    append_runs(spark.createDataFrame([row], RUN_LOG_SCHEMA), database)


def record_file_runs(
    files: DataFrame,
    database: str,
    step: str,
    start: datetime,
    end: datetime,
    status: str,
) -> None:
    """Append one run-log row per file of `files` (column `file_name`), built and written by Spark."""
    rows = files.select(
        F.lit(job_id_for(start)).cast("bigint").alias("job_id"),
        F.lit(step).alias("job_step"),
        F.concat(F.lit(f"{step} "), F.col("file_name")).alias("spark_submit_command"),
        F.lit(start).cast("timestamp").alias("job_start_time"),
        F.lit(end).cast("timestamp").alias("job_end_time"),
        F.lit(status).alias("job_status"),
    )
    append_runs(rows, database)


@contextmanager
def logged_step(spark: SparkSession, database: str, step: str, command: str | None = None):
    """Run a block as one logged job: SUCCEEDED on return, FAILED (and re-raised) on error."""
    start = _now()
    try:
        yield
    except BaseException:
        record_run(spark, database, step, command, start, max(_now(), start), "FAILED")
        raise
    record_run(spark, database, step, command, start, max(_now(), start), "SUCCEEDED")
