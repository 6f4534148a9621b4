"""Looking up per-group results for every row, when a few groups may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this share of all grouped rows is crowded, so there are at most this many of them.
CROWDED = 1000


def with_group(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """`rows` left-joined with `groups` on `keys`; a group's number of rows is in its column `size`.

    A crowded group would send all its rows to one task, so crowded groups are
    broadcast: there can't be more than CROWDED of them, whatever the input. All
    other groups are small and join by shuffle. Both tables are read twice and
    should be stored.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    crowded = F.broadcast(groups.where(F.col(size) > total / CROWDED))
    light = rows.join(crowded.select(keys), keys, "left_anti").join(groups.where(F.col(size) <= total / CROWDED), keys, "left")
    return rows.join(crowded, keys).unionByName(light)
