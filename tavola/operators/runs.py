"""Reports and housekeeping over the ETL run log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_COLUMNS = [
    "job_id",
    "job_step",
    "spark_submit_command",
    "job_start_time",
    "job_end_time",
    "job_status",
]
KNOWN_STATUSES = ["SUCCEEDED", "FAILED"]


def job_run_stats(runs: DataFrame) -> DataFrame:
    """Daily (UTC) run counts, outcomes and duration figures per step."""
    rows = runs.dropDuplicates().where(F.col("job_start_time").isNotNull())
    start, end = F.col("job_start_time"), F.col("job_end_time")
    secs = (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000
    duration = F.when(end.isNotNull() & (end >= start), secs)
    day = F.date_from_unix_date(F.floor(F.unix_seconds(start) / 86400).cast("int"))
    status = F.col("job_status")
    out = rows.groupBy(day.alias("day"), "job_step").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(status == "SUCCEEDED", 1)).alias("succeeded"),
        F.count(F.when(status == "FAILED", 1)).alias("failed"),
        F.avg(duration).alias("mean_seconds"),
        F.max(duration).alias("max_seconds"),
    )
    return out.select(
        "day",
        "job_step",
        "runs",
        "succeeded",
        "failed",
        (F.col("runs") - F.col("succeeded") - F.col("failed")).alias("other"),
        "mean_seconds",
        "max_seconds",
    )


def job_log_anomalies(runs: DataFrame) -> DataFrame:
    """Distinct run-log rows with at least one problem, and the problem codes in a fixed order."""
    grouped = runs.groupBy(*RUN_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    start, end, status = F.col("job_start_time"), F.col("job_end_time"), F.col("job_status")
    problems = F.array_compact(
        F.array(
            F.when(start.isNull(), F.lit("no_start")),
            F.when(end.isNull(), F.lit("no_end")),
            F.when(end < start, F.lit("end_before_start")),
            F.when(status.isNull() | ~status.isin(*KNOWN_STATUSES), F.lit("bad_status")),
            F.when(F.col("_n") > 1, F.lit("repeated")),
        )
    )
    return grouped.withColumn("problems", problems).where(F.size("problems") > 0).select(
        *RUN_COLUMNS, "problems"
    )


def run_log_retention(runs: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Rows ended after `as_of` minus (`days` + 1) whole days: what a `-mtime +days` purge keeps."""
    limit = as_of - timedelta(days=days + 1)
    cutoff = round(limit.timestamp() * 1_000_000)
    return runs.where(F.unix_micros(F.col("job_end_time")) > F.lit(cutoff))
