"""Run-log reports keep fractions of a second."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from tavola.operators.runs import job_run_stats, run_log_retention

SCHEMA = (
    "job_id string, job_step string, spark_submit_command string, job_start_time timestamp,"
    " job_end_time timestamp, job_status string"
)
AS_OF = datetime(2024, 1, 20, tzinfo=timezone.utc)


def _runs(spark, *times):
    return spark.createDataFrame([(str(i), "s", "c", start, end, "SUCCEEDED") for i, (start, end) in enumerate(times)], SCHEMA)


def test_durations_have_fractions(spark):
    runs = _runs(spark, (AS_OF, AS_OF + timedelta(seconds=0.9)))
    assert job_run_stats(runs).first()["max_seconds"] == 0.9


def test_retention_compares_whole_times(spark):
    limit = AS_OF - timedelta(days=8)
    runs = _runs(spark, (limit, limit), (limit, limit + timedelta(seconds=0.4)))
    assert [r["job_id"] for r in run_log_retention(runs, AS_OF).collect()] == ["1"]
