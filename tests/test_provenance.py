"""Entries followed from feed lines to the summary, late files, and what a partial rerun leaves behind."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from tavola.operators.snapshot import latest_snapshot, valid_cuisine_filter
from tavola.plans import inputs, warehouse
from tavola.plans.summary import build_summary
from tavola.workspace import read_table


@pytest.fixture(params=["odd", "sf0001", "sf001"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_what_a_rerun_replaces(spark, folder):
    s, c = inputs.sightings(spark, folder), inputs.countries(spark, folder)
    batch = inputs.newest_batch(s, rank=2)
    part = lambda r: (r["p_filedate"], r["p_country_name"])
    before = build_summary(s, c).select("restaurant_id", "p_filedate", "p_country_name").collect()
    rerun = build_summary(s, c, file_date=batch).select("restaurant_id", "p_filedate", "p_country_name").collect() if batch else []
    replaced = set(map(part, rerun))
    after = [r for r in before if part(r) not in replaced] + rerun
    old, new, places = Counter(map(part, before)), Counter(map(part, after)), defaultdict(set)
    for r in after:
        places[r["restaurant_id"]].add(part(r))
    repeated = Counter(part(r) for r in after if len(places[r["restaurant_id"]]) > 1)
    found = {part(r): (r["rows_before"], r["rows_after"], r["replaced"], r["repeated"])
             for r in warehouse.summary_partition_drift(spark, folder).collect()}
    assert found == {p: (old[p], new[p], p in replaced, repeated[p]) for p in set(old) | set(new)}
