"""Joins against small dimensions, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def size_checked(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`small` hinted for broadcast if it has at most `limit` rows, else unchanged.

    The count runs on the dimension alone. Beyond the limit the join falls back
    to whatever Catalyst and adaptive execution choose (a shuffled join).
    """
    if small.limit(limit + 1).count() <= limit:
        return F.broadcast(small)
    return small
