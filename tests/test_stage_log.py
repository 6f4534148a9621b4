"""The run log of the stages: every stage has its row, also when its input is missing."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from tavola.plans import stages
from tavola.sources import tables
from tavola.workspace import fresh_folder, scratch_database

RUN_TS = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _log(spark, db):
    rows = tables.scan(spark, db, "run_log").collect()
    return sorted((r["job_step"], r["job_status"]) for r in rows)


def test_missing_folders_are_logged_as_failed(spark):
    db, nowhere = scratch_database(spark, "t_log"), fresh_folder(spark, "missing")
    with pytest.raises(Exception):
        stages.feed_to_tsv(spark, nowhere, fresh_folder(spark, "out"), db, RUN_TS)
    with pytest.raises(Exception):
        stages.warehouse_load(spark, [nowhere], f"{nowhere}/countries.csv", db)
    assert _log(spark, db) == [("module_1", "FAILED"), ("module_2", "FAILED")]


def test_feed_to_summary_logs_three_stages(spark):
    base = fresh_folder(spark, "t-feed")
    document = '{"restaurants":[{"restaurant":{"id":"1","name":"One","cuisines":"Cafe","location":{"country_id":1}}}]}'
    spark.createDataFrame([(document,)], "value string").coalesce(1).write.text(f"{base}/text")
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(base).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(f"{base}/landing"))
    written = [f.getPath() for f in files.listStatus(path(f"{base}/text")) if f.getPath().getName().startswith("part-")]
    files.rename(written[0], path(f"{base}/landing/feed_a.json"))
    spark.createDataFrame([("Country Code,Country",), ("1,Utopia",)], "value string").coalesce(1).write.text(f"{base}/countries")
    db = scratch_database(spark, "t_feed")
    stages.feed_to_summary(spark, f"{base}/landing", f"{base}/countries", db, RUN_TS)
    assert _log(spark, db) == [("module_1", "SUCCEEDED"), ("module_2", "SUCCEEDED"), ("module_3", "SUCCEEDED")]
    assert tables.scan(spark, db, "restaurant_summary").count() == 1
