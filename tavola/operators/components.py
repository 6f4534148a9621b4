"""Connected components of an edge list, for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.workspace import remove_stored, stored

#: Label look-ups chained in one plan before their result is written out.
LOOKUPS_PER_WRITE = 6


def _ranked(node: str, turn: int) -> Column:
    """A node behind a pseudo-random rank that changes every turn."""
    return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("rank"), F.col(node).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected edge list (src, dst) with its component's smallest node.

    Randomised contraction: each turn every node joins whichever of itself and
    its neighbours ranks lowest, and the edges are rewritten between the chosen
    nodes. A constant share of the nodes goes each turn whatever the shape of
    the graph, so long chains need a logarithmic number of turns and no limit
    on turns is set. Edges with a NULL end are ignored, and nodes without a
    partner other than themselves are not returned.

    Each turn's tables are written to the shared folder, so lost executors cost
    no earlier turn, and removed once nothing reads them.
    """
    spark = edges.sparkSession
    usable = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    both = usable.union(usable.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    current, folder = stored(both.distinct(), "edges")
    choices: list[tuple[DataFrame, str]] = []
    while not current.isEmpty():
        turn = len(choices)
        choice = current.groupBy("src").agg(F.min(_ranked("dst", turn)).alias("best")).select(
            F.col("src").alias("node"), F.least("best", _ranked("src", turn))["node"].alias("chosen")
        )
        choice, kept = stored(choice, "chosen")
        choices.append((choice, kept))
        contracted = (
            current.join(choice, F.col("src") == F.col("node"))
            .select(F.col("chosen").alias("src"), "dst")
            .join(choice, F.col("dst") == F.col("node"))
            .select("src", F.col("chosen").alias("dst"))
            .where(F.col("src") != F.col("dst"))
            .distinct()
        )
        following, next_folder = stored(contracted, "edges")
        remove_stored(spark, folder)
        current, folder = following, next_folder
    if not choices:
        return current.select(F.col("src").alias("node"), F.col("dst").alias("component"))

    spare = [folder]
    labels = choices[-1][0]
    for done, (choice, _) in enumerate(reversed(choices[:-1]), start=1):
        later = labels.select(F.col("node").alias("chosen"), F.col("chosen").alias("final"))
        labels = choice.join(later, "chosen", "left").select(
            "node", F.coalesce("final", "chosen").alias("chosen")
        )
        if done % LOOKUPS_PER_WRITE == 0:
            labels, written = stored(labels, "labels")
            spare.append(written)
    smallest = labels.groupBy("chosen").agg(F.min("node").alias("component"))
    result, _ = stored(labels.join(smallest, "chosen").select("node", "component"), "components")
    remove_stored(spark, *spare, *[kept for _, kept in choices])
    return result
