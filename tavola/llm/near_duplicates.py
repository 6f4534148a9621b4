"""Near-duplicate texts: SimHash fingerprints linked by a generalised pigeonhole search.

Two fingerprints within `max_bits` differing bits are linked, and linked texts
form groups. The 64 bits are dealt into partitions; partition i gets its own
threshold t_i with sum(t_i + 1) = max_bits + 1, so any pair within `max_bits`
agrees up to t_i bits in at least one partition. Bits that tend to agree with
each other share a partition, and the thresholds are those for which the
statistics of all fingerprints promise the fewest probes and candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import comb, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.simhash import fingerprints, hamming
from tavola.operators.components import connected_components
from tavola.workspace import remove_stored, stored

BITS = 64
#: What comparing two fingerprints costs against shuffling one probe.
COMPARISON = 0.02


@dataclass(frozen=True)
class Partition:
    """Some bits of the fingerprint, and how many of them may differ (-1: not probed)."""

    bits: tuple[int, ...]
    threshold: int

    def key(self, value: Column) -> Column:
        mask = sum(1 << b for b in self.bits)
        return value.bitwiseAND(F.lit(_signed(mask)))

    def probes(self) -> list[int]:
        """Masks that turn a key into every key within the threshold."""
        return [
            _signed(sum(1 << b for b in flipped))
            for size in range(self.threshold + 1)
            for flipped in combinations(self.bits, size)
        ]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bit_agreement(values: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many of them have both bits i and j set, over all rows."""

    def counts(batches):
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            longs = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for start in range(0, len(longs), 65536):
                part = np.ascontiguousarray(longs[start : start + 65536])
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
                total += len(part)
        yield pa.RecordBatch.from_pydict(
            {
                "bit": pa.array([*range(BITS), BITS], pa.int32()),
                "ones": pa.array([*both.tolist(), [float(total)] * BITS], pa.list_(pa.float64())),
            }
        )

    per_task = values.select("value").mapInArrow(counts, "bit int, ones array<double>")
    summed = per_task.select("bit", F.posexplode("ones").alias("other", "n")).groupBy("bit", "other").agg(F.sum("n").alias("n"))
    table = np.zeros((BITS + 1, BITS))
    for row in summed.collect():  # 65 x 64 sums, whatever the input
        table[row["bit"], row["other"]] = row["n"]
    return int(table[BITS, 0]), table[:BITS]


def group_bits(total: int, both: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deal the bits into `parts` groups of nearly equal size, correlated bits together."""
    share = both / max(total, 1)
    single = np.diag(share)
    spread = np.sqrt(np.maximum(single * (1 - single), 1e-9))
    correlation = np.abs(share - np.outer(single, single)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 0)
    left, groups = list(range(BITS)), []
    for size in [BITS // parts + (i < BITS % parts) for i in range(parts)]:
        group = [max(left, key=lambda b: correlation[b, left].max())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: correlation[b, group].sum()))
            left.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def expected_cost(total: int, both: np.ndarray, bits: tuple[int, ...], threshold: int) -> float:
    """Probes sent plus candidates met for one partition, from how often each bit agrees between two rows.

    An empty table counts as one row, or thousands of probes would look as cheap as one.
    """
    if threshold < 0:
        return 0.0
    total = max(total, 1)
    distances = np.array([1.0])
    for b in bits:
        p = both[b, b] / total
        agree = p * p + (1 - p) * (1 - p)
        distances = np.convolve(distances, [agree, 1 - agree])
    probes = sum(comb(len(bits), k) for k in range(threshold + 1))
    return total * (1.0 + probes) + COMPARISON * total * total / 2 * float(distances[: threshold + 1].sum())


def plan_partitions(total: int, both: np.ndarray, max_bits: int) -> list[Partition]:
    """The partitions and thresholds of least expected cost, by dynamic programming."""
    best, chosen = inf, []
    for parts in range(1, max_bits + 2):
        groups = group_bits(total, both, parts)
        # reached[spent]: least cost, and the thresholds, with `spent` of the max_bits + 1 units given out
        reached = {0: (0.0, ())}
        for bits in groups:
            following: dict[int, tuple[float, tuple[int, ...]]] = {}
            for spent, (cost, thresholds) in reached.items():
                for t in range(-1, min(max_bits - spent, len(bits) - 1) + 1):
                    option = (cost + expected_cost(total, both, bits, t), (*thresholds, t))
                    if option < following.get(spent + t + 1, (inf, ())):
                        following[spent + t + 1] = option
            reached = following
        cost, thresholds = reached.get(max_bits + 1, (inf, ()))
        if cost < best:
            best = cost
            chosen = [Partition(bits, t) for bits, t in zip(groups, thresholds) if t >= 0]
    return chosen


def _block_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links between values that differ only inside one block of `max_bits` neighbouring bits.

    Such values are within `max_bits` by construction, so each is linked to the
    smallest value of its block group: crowds of close values are joined
    without forming pairs.
    """
    blocks = [
        value_without for start in range(0, BITS, max_bits)
        for value_without in [F.struct(F.lit(start).alias("block"), F.col("value").bitwiseAND(
            F.lit(_signed(~(((1 << max_bits) - 1) << start) & (2**64 - 1)))).alias("rest"))]
    ]
    keyed = values.select("value", F.explode(F.array(*blocks)).alias("key"))
    groups = keyed.groupBy("key").agg(F.min("value").alias("dst"), F.max("value").alias("last"))
    crowded = groups.where(F.col("dst") != F.col("last"))
    return keyed.join(crowded, "key").where(F.col("value") != F.col("dst")).select(F.col("value").alias("src"), "dst")


def _probed_links(members: DataFrame, partitions: list[Partition], max_bits: int) -> DataFrame:
    """Links between components: pairs of values within `max_bits` whose components still differ."""

    def keyed(masks_of) -> DataFrame:
        keys = [
            F.struct(F.lit(i).alias("part"), part.key(F.col("value")).bitwiseXOR(F.lit(mask)).alias("key"))
            for i, part in enumerate(partitions)
            for mask in masks_of(part)
        ]
        return members.select("value", "component", F.explode(F.array(*keys)).alias("at"))

    probes, index = keyed(Partition.probes).alias("q"), keyed(lambda part: [0]).alias("x")
    near = (
        (F.col("q.at") == F.col("x.at"))
        & (F.col("q.component") < F.col("x.component"))
        & (hamming(F.col("q.value"), F.col("x.value")) <= max_bits)
    )
    return probes.join(index, near).select(
        F.col("q.component").alias("src"), F.col("x.component").alias("dst")
    ).distinct()


def _labelled(values: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """`column` replaced by its component, or kept where it has none."""
    found = labels.select(F.col("node").alias(column), F.col("component").alias("_label"))
    return values.join(found, column, "left").withColumn(column, F.coalesce("_label", column)).drop("_label")


def linked_values(values: DataFrame, max_bits: int = 4) -> DataFrame:
    """Group distinct fingerprints (`value`) linked, directly or through others, at `max_bits` bits or fewer.

    Returns value and component, an arbitrary but fixed member of the group.
    """
    spark = values.sparkSession
    values, folder = stored(values.select("value"), "fingerprints")
    members = values.withColumn("component", F.col("value"))
    if max_bits > 0:
        members = _labelled(members, "component", connected_components(_block_links(values, max_bits)))
        members, kept = stored(members, "fingerprints")
        links = _probed_links(members, plan_partitions(*bit_agreement(values), max_bits), max_bits)
        members, result = stored(_labelled(members, "component", connected_components(links)), "fingerprints")
        remove_stored(spark, folder, kept)
    return members


def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's id, fingerprint (long) and component_id, the smallest id in its near-duplicate group.

    NULL and empty texts have fingerprint 0 and are grouped like any other. A
    repeated row is returned as often as it comes. A row with a NULL id gets its
    group's smallest id, NULL if the group has none.
    """
    marked, _ = stored(
        documents.select(F.col(id_column), fingerprints(F.col(text_column), shingle_words).alias("fingerprint")),
        "simhash",
    )
    classes = marked.groupBy(F.col("fingerprint").alias("value")).agg(F.min(id_column).alias("first_id"))
    members = linked_values(classes, max_bits)
    labelled = classes.join(members, "value")
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = labelled.join(smallest, "component").select(F.col("value").alias("fingerprint"), "component_id")
    return marked.join(found, "fingerprint").select(id_column, "fingerprint", "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near copies: of each group, the row with the smallest doc_id stays.

    Rows that repeat that id stay once. A group whose ids are all NULL keeps one row.
    """
    columns = documents.columns
    numbered = documents.withColumn("_row", F.struct(F.col("doc_id").isNull(), "doc_id", F.monotonically_increasing_id()))
    numbered, _ = stored(numbered, "numbered")
    groups = near_duplicates(numbered.withColumnRenamed("doc_id", "_doc_id"), shingle_words, max_bits, id_column="_row")
    chosen = groups.where(F.col("_row") == F.col("component_id")).select("_row")
    return numbered.join(chosen, "_row", "left_semi").select(*columns)
