"""Warehouse tables: partition-wise overwrites, appends, idempotent DDL, the dimension and the run log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tavola.plans.summary import build_summary
from tavola.plans.warehouse import replace_summary_rows, store_summary
from tavola.runlog import logged_step
from tavola.schemas import COUNTRY_SCHEMA, SIGHTING_SCHEMA
from tavola.sources import tables
from tavola.workspace import scratch_database
from tests.test_summary import B1, B2, GOLDEN


@pytest.fixture()
def golden(spark):
    # Made-up listings from the golden summary case.
    s = spark.createDataFrame(list(GOLDEN.values()), SIGHTING_SCHEMA)
    c = spark.createDataFrame([(1, "India"), (216, "United States")], COUNTRY_SCHEMA)
    return s, c


def _parts(df):
    return sorted({(r["p_filedate"], r["p_country_name"]) for r in df.collect()})


def test_filtered_run_keeps_other_partitions(spark, golden):
    s, c = golden
    db = scratch_database(spark, "t_parts")
    store_summary(spark, s, c, db)
    full = tables.scan(spark, db, "restaurant_summary")
    before = _parts(full)
    store_summary(spark, s, c, db, file_date=B1, country="India")
    after = tables.scan(spark, db, "restaurant_summary")
    assert _parts(after) == before
    rows = after.where((F.col("p_filedate") == B1) & (F.col("p_country_name") == "India")).collect()
    assert sorted((r["restaurant_id"] for r in rows), key=repr) == sorted([1, 6, 8, None], key=repr)
    others = after.where(~((F.col("p_filedate") == B1) & (F.col("p_country_name") == "India")))
    assert others.count() == full.where(~((F.col("p_filedate") == B1) & (F.col("p_country_name") == "India"))).count()


def test_unfiltered_run_replaces_whole_table(spark, golden):
    s, c = golden
    db = scratch_database(spark, "t_full")
    store_summary(spark, s.where(F.col("file_date") == B1), c, db)
    store_summary(spark, s, c, db)
    stored = tables.scan(spark, db, "restaurant_summary")
    ids = [r["restaurant_id"] for r in stored.collect()]
    assert len(ids) == len(set(ids)) == 8


def test_replace_rows_moves_partition(spark, golden):
    s, c = golden
    db = scratch_database(spark, "t_upsert")
    store_summary(spark, s.where(F.col("file_date") != B2), c, db)
    replace_summary_rows(spark, build_summary(s.where(F.col("file_date") == B2), c), db)
    stored = tables.scan(spark, db, "restaurant_summary")
    want = build_summary(s, c)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, want.select(*stored.columns).collect()))


def test_ddl_is_idempotent(spark):
    db = scratch_database(spark, "t_ddl")
    tables.create_tables(spark, db)
    tables.create_tables(spark, db)
    cols = tables.describe_tables(spark, db).collect()
    parts = {(r["table_name"], r["column_name"]) for r in cols if r["is_partition"]}
    assert parts == {("restaurant_snapshot", "file_date"), ("restaurant_summary", "p_filedate"),
                     ("restaurant_summary", "p_country_name")}
    tables.drop_tables(spark, db)
    tables.drop_tables(spark, db)
    assert tables.list_tables(spark, db).count() == 0


def test_country_conflict_keeps_table(spark):
    db = scratch_database(spark, "t_dim")
    tables.create_tables(spark, db)
    good = spark.createDataFrame([(1, "India"), (1, "India"), (2, "Utopia")], COUNTRY_SCHEMA)
    tables.replace_countries(good, db)
    tables.replace_countries(good, db)
    assert tables.scan(spark, db, "dim_country").count() == 2
    bad = spark.createDataFrame([(1, "India"), (1, "Bharat")], COUNTRY_SCHEMA)
    with pytest.raises(ValueError):
        tables.replace_countries(bad, db)
    assert sorted(tuple(r) for r in tables.scan(spark, db, "dim_country").collect()) == [(1, "India"), (2, "Utopia")]


def test_appends_keep_rows(spark, golden):
    s, _ = golden
    db = scratch_database(spark, "t_append")
    tables.create_tables(spark, db)
    tables.append_snapshot(s, db)
    tables.append_snapshot(s.where(F.col("file_date") == B2), db)
    stored = tables.scan(spark, db, "restaurant_snapshot")
    assert stored.count() == s.count() + s.where(F.col("file_date") == B2).count()
    assert stored.where(F.col("file_date") == "bad").count() == 1


def test_run_log_failure_is_logged(spark):
    db = scratch_database(spark, "t_log")
    tables.create_tables(spark, db)
    command = "spark-submit --conf a=1,b=2 job.py North Indian,Kerala"
    with logged_step(spark, db, "module_3", command):
        pass
    with pytest.raises(ZeroDivisionError):
        with logged_step(spark, db, "module_1", command):
            raise ZeroDivisionError("made-up failure for the test")
    rows = sorted(tables.scan(spark, db, "run_log").collect(), key=lambda r: r["job_step"])
    assert [r["job_status"] for r in rows] == ["FAILED", "SUCCEEDED"]
    for r in rows:
        assert r["spark_submit_command"] == command
        assert r["job_end_time"] >= r["job_start_time"]
        assert r["job_id"] == int(r["job_start_time"].strftime("%Y%m%d%H%M%S"))


def test_an_append_writes_one_file_a_batch_whatever_the_tasks(spark):
    # Made-up sightings: every task holds rows of every batch.
    row = GOLDEN[next(iter(GOLDEN))]
    rows = spark.createDataFrame([row] * 12, SIGHTING_SCHEMA).repartition(4)
    rows = rows.withColumn("file_date", F.explode(F.array(F.lit(B1), F.lit(B2))))
    db = scratch_database(spark, "t_files")
    tables.create_tables(spark, db)
    tables.append_snapshot(rows, db)
    stored = tables.scan(spark, db, "restaurant_snapshot")
    assert len(stored.inputFiles()) == 2 and stored.count() == 24


def test_small_partitions_are_written_by_several_tasks(spark):
    # Made-up sightings: each restaurant was last seen in a batch of its own.
    row = GOLDEN[next(iter(GOLDEN))]
    sightings = spark.createDataFrame([row], SIGHTING_SCHEMA).withColumn("restaurant_id", F.explode(F.sequence(F.lit(1), F.lit(24))))
    sightings = sightings.withColumn("file_date", F.format_string("202401%02d_000000", "restaurant_id"))
    db = scratch_database(spark, "t_tasks")
    store_summary(spark, sightings, spark.createDataFrame([(1, "India")], COUNTRY_SCHEMA), db)
    tables.append_snapshot(sightings, db)
    for name in ("restaurant_summary", "restaurant_snapshot"):
        files = tables.scan(spark, db, name).inputFiles()
        tasks = {path.rsplit("/", 1)[1].split("-")[1] for path in files}  # part-<task>-...
        assert len(files) == 24 and len(tasks) > 2


def test_files_of_many_partitions_are_listed_by_few_tasks(spark):
    db = scratch_database(spark, "t_listing")
    tables.create_tables(spark, db)
    most = 4 * spark.sparkContext.defaultParallelism
    batches = max(33, most + 1)  # Spark lists up to 32 folders without a job
    row = {f.name: None for f in SIGHTING_SCHEMA.fields}
    rows = [row | {"restaurant_id": i, "file_date": f"20240101_{i:06d}"} for i in range(batches)]
    tables.append_snapshot(spark.createDataFrame(rows, SIGHTING_SCHEMA), db)
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.sparkContext.setJobGroup(db, "read the table")
    assert tables.scan(spark, db, "restaurant_snapshot").count() == batches
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(db) for s in tracker.getJobInfo(job).stageIds]
    assert max(info.numTasks for info in map(tracker.getStageInfo, stages) if info) <= most
    assert spark.conf.get(setting) == before
