"""Physical plans: the shapes that keep the summary cheap at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from tavola.plans import inputs
from tavola.plans.summary import build_summary
from tavola.sources import tables
from tavola.workspace import scratch_database


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan(spark, sf001):
    df = build_summary(inputs.sightings(spark, sf001), inputs.countries(spark, sf001))
    plan = _plan(df)
    # No Python in the summary, a broadcast country join, and the top-1 limited before the shuffle.
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange hashpartitioning(restaurant_id") == 1


def test_batch_filter_prunes_partitions(spark, sf001):
    db = scratch_database(spark, "t_plan")
    tables.create_tables(spark, db)
    tables.append_snapshot(inputs.sightings(spark, sf001), db)
    snap = tables.scan(spark, db, "restaurant_snapshot")
    some = snap.select("file_date").first()["file_date"]
    df = build_summary(snap, inputs.countries(spark, sf001), file_date=some)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(file_date" in plan
    assert "ReadSchema" in plan


def test_projection_prunes_columns(spark, sf001):
    s = inputs.sightings(spark, sf001)
    df = s.where(F.col("country_code") == 1).select("restaurant_id", "votes")
    plan = _plan(df)
    assert "ReadSchema: struct<restaurant_id:int,country_code:int,votes:int>" in plan
    assert "PushedFilters: [IsNotNull(country_code), EqualTo(country_code,1)]" in plan
