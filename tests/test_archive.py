"""Archiving old batches loses no row and leaves the summary as it was, also after a stop."""

from __future__ import annotations

from collections import Counter

import pytest

from tavola.plans import inputs
from tavola.plans.archive import ARCHIVE_TABLE, archive_snapshot, split_by_age
from tavola.plans.summary import build_summary
from tavola.schemas import SIGHTING_COLUMNS
from tavola.sources import tables
from tavola.workspace import fresh_folder, scratch_database


def _rows(df):
    return Counter(map(repr, df.select(*SIGHTING_COLUMNS).collect()))


@pytest.mark.parametrize("name", ["odd", "sf0001"])
def test_a_stopped_move_can_go_on(spark, request, monkeypatch, name):
    folder = request.getfixturevalue(name)
    sightings, countries = inputs.sightings(spark, folder), inputs.countries(spark, folder)
    db, work = scratch_database(spark, "t_archive"), fresh_folder(spark, "t-archive")
    added, calls = tables.add_partition, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 5:
            raise RuntimeError("stopped")
        added(*args)

    monkeypatch.setattr(tables, "add_partition", stopping)
    with pytest.raises(RuntimeError):
        archive_snapshot(sightings, db, work)
    kept = archive_snapshot(sightings, db, work)
    everything, stays, archived = _rows(sightings), _rows(kept), _rows(tables.scan(spark, db, ARCHIVE_TABLE))
    assert stays + archived == everything and stays and archived
    assert _rows(archive_snapshot(sightings, db, work)) == stays
    summary = lambda rows: sorted(map(repr, build_summary(rows, countries).collect()))
    assert summary(kept) == summary(sightings)
    assert split_by_age(kept)[1].count() == 0
