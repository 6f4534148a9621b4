"""The trie of conversation beginnings: who shares which first turns, and what sharing them saves.

A conversation's path is its turns' fixed-size keys in a row. Equal paths are
counted once, sorted, and cut into shards of neighbouring paths. Each shard packs
its turns, numbered densely, into a double-array trie and sums up its nodes.
Only nodes on a shard's first and last path can occur in other shards too; these
few are merged in path order, with a stack as deep as the longest path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.groups import with_group
from tavola.llm.text import WHITE_SPACE, split_words, whole_text
from tavola.workspace import remove_stored, stored

#: Bytes of a turn in a path: an MD5 of role and text, then the number of words.
TURN = 20
#: Turns in a shard, which bound a task's memory.
SHARD_TURNS = 1 << 20
#: Conversation ids written as one piece of text, by their range.
IDS = 1 << 16
NO_IDS = hashlib.sha256(b"").hexdigest()

SEQUENCE = "path binary, n long, first long, ends string"
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, key binary, parent_key binary, words long, task int, shard int, place int"
)


class DoubleArray:
    """A trie in two arrays: the child of state s by code c is BASE[s] + c, if CHECK there is s.

    State 0 is the root. Codes are 1 and up.
    """

    def __init__(self, codes: int):
        self.base = np.zeros(2 * codes + 2, np.int64)
        self.check = np.full(2 * codes + 2, -1, np.int64)
        self.check[0] = 0
        self.free = self.fits = 1

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def pack(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Add children, given as distinct pairs sorted by parent and code; each parent comes in one call only."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            shape = codes[start : start + size] - codes[start]
            while True:
                self._reserve(self.fits + int(shape[-1]) + 1)
                if (self.check[self.fits + shape] < 0).all():
                    break
                self.fits += 1
            self.check[self.fits + shape] = parents[start]
            self.base[parents[start]] = self.fits - codes[start]
        # Only children fit any gap.
        single = starts[sizes == 1]
        self._reserve(self.free + np.count_nonzero(self.check[self.free :] >= 0) + len(single))
        gaps = self.free + np.flatnonzero(self.check[self.free :] < 0)[: len(single)]
        self.check[gaps] = parents[single]
        self.base[parents[single]] = gaps - codes[single]
        if len(gaps):
            self.free = int(gaps[-1]) + 1

    def follow(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of `states` by `codes`, -1 where there is none."""
        found = self.base[states] + codes
        inside = (found > 0) & (found < len(self.check))
        return np.where(inside & (self.check[np.where(inside, found, 0)] == states), found, -1)


def shard_nodes(paths: pa.Table, task: int, shard: int) -> pa.RecordBatch:
    """The nodes of a shard of sorted, distinct paths (`SEQUENCE`).

    Nodes on the first and the last path have a key and sums without themselves and each
    other, to be merged with other shards; the rest are complete, but for the id of
    a parent that has a key.
    """
    column = paths["path"].combine_chunks().cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    starts, lengths = (ends[:-1] - ends[0]) // TURN, np.diff(ends) // TURN
    turns, codes = np.unique(data.view(f"S{TURN}"), return_inverse=True)
    code_words = np.frombuffer(turns.tobytes(), np.uint8).reshape(-1, TURN)[:, -4:].copy().view(">u4").ravel().astype(np.int64)
    convs, firsts = (paths[c].to_numpy() for c in ("n", "first"))

    trie = DoubleArray(len(turns))
    rows, states, levels = np.arange(len(lengths)), np.zeros(len(lengths), np.int64), [np.zeros(1, np.int64)]
    walked, last_turn = [(rows, states)], [np.zeros(1, np.int64)]
    for depth in range(int(lengths.max())):
        going = lengths[rows] > depth
        rows, states = rows[going], states[going]
        code = codes[starts[rows] + depth] + 1
        # Sorted paths keep equal beginnings together.
        new = np.append(True, (states[1:] != states[:-1]) | (code[1:] != code[:-1]))
        order = np.lexsort((code[new], states[new]))
        trie.pack(states[new][order], code[new][order])
        states = trie.follow(states, code)
        walked.append((rows, states))
        levels.append(states[new])
        last_turn.append(code_words[code[new] - 1])

    size = len(trie.check)
    n, children, leaves, saved, words = (np.zeros(size, np.int64) for _ in range(5))
    first, ending, shared = np.full(size, np.iinfo(np.int64).max), np.full(size, -1, np.int64), np.zeros(size, bool)
    for depth, (rows, states) in enumerate(walked):
        np.add.at(n, states, convs[rows])
        np.minimum.at(first, states, firsts[rows])
        done = lengths[rows] == depth
        ending[states[done]] = rows[done]
        shared[states[np.isin(rows, (0, len(lengths) - 1))]] = True
    for level, counted in zip(reversed(levels), reversed(last_turn)):
        words[level] = counted
        own = level[~shared[level]]
        leaves[own] += children[own] == 0
        saved[own] += (n[own] - 1) * words[own]
        above = trie.check[own]
        np.add.at(children, above, 1)
        np.add.at(leaves, above, leaves[own])
        np.add.at(saved, above, saved[own])

    keys, places = {0: b""}, {0: 0}
    for row in (0, len(lengths) - 1):
        state = 0
        for at in range(starts[row], starts[row] + lengths[row]):
            parent, state = state, int(trie.follow(np.array([state]), codes[at : at + 1] + 1)[0])
            keys[state] = hashlib.blake2b(keys[parent] + data[at * TURN : (at + 1) * TURN].tobytes(), digest_size=16).digest()
            places.setdefault(state, len(places))

    nodes = np.concatenate(levels)
    depths = np.repeat(np.arange(len(levels)), [len(level) for level in levels])
    above = trie.check[nodes]
    digests = paths["ends"].to_pylist()
    return pa.RecordBatch.from_arrays(
        [
            pa.array(first[nodes]), pa.array(depths, pa.int64()), pa.array(first[above], mask=shared[above]), pa.array(n[nodes]),
            pa.array(children[nodes]), pa.array(leaves[nodes]), pa.array(saved[nodes]),
            pa.array([NO_IDS if row < 0 else digests[row] for row in ending[nodes].tolist()], pa.string()),
            pa.array([keys.get(s) for s in nodes.tolist()], pa.binary()),
            pa.array([keys.get(p) if s else None for s, p in zip(nodes.tolist(), above.tolist())], pa.binary()),
            pa.array(words[nodes]), pa.array(np.full(len(nodes), task), pa.int32()), pa.array(np.full(len(nodes), shard), pa.int32()),
            pa.array([places.get(s, -1) for s in nodes.tolist()], pa.int32()),
        ],
        names=[c.split()[0] for c in NODE.split(", ")],
    )


def _in_shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of the sorted paths of a task, some batches at a time."""
    task, shard, waiting, size = TaskContext.get().partitionId(), 0, [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            size += batch["path"].nbytes // TURN
        if size >= shard_turns:
            yield shard_nodes(pa.Table.from_batches(waiting), task, shard)
            shard, waiting, size = shard + 1, [], 0
    if waiting:
        yield shard_nodes(pa.Table.from_batches(waiting), task, shard)


@dataclass
class _Node:
    """A shared node while shards still add to it."""

    row: dict
    totals: dict = field(default_factory=dict)

    def add(self, row: dict) -> None:
        for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            self.totals[c] = self.totals.get(c, 0) + row[c]
        self.row["conv_id"] = min(self.row["conv_id"], row["conv_id"])
        if row["ends_sha256"] != NO_IDS:
            self.row["ends_sha256"] = row["ends_sha256"]


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared nodes added up over all shards; they come in path order, each after its parent."""
    open_nodes: list[_Node] = []

    def close(depth: int) -> Iterator[dict]:
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            totals = node.totals
            totals["n_leaves"] += totals["n_children"] == 0
            totals["saved_tokens"] += (totals["n_convs"] - 1) * node.row["words"]
            if open_nodes:
                above = open_nodes[-1].totals
                above["n_children"] += 1
                above["n_leaves"] += totals["n_leaves"]
                above["saved_tokens"] += totals["saved_tokens"]
            yield node.row | totals

    schema = None
    for batch in batches:
        schema, done = batch.schema, []
        for row in batch.to_pylist():
            depth = row["depth"]
            if len(open_nodes) <= depth or open_nodes[depth].row["key"] != row["key"]:
                done += close(depth)
                open_nodes.append(_Node(row))
            open_nodes[depth].add(row)
        yield pa.RecordBatch.from_pylist(done, schema)
    if schema:
        yield pa.RecordBatch.from_pylist([*close(0)], schema)


def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path, with the SHA-256 of its ids; a path's pieces come in order, each hashed by itself."""
    path, n, first, digest = None, 0, 0, None
    schema = pa.schema([("path", pa.binary()), ("n", pa.int64()), ("first", pa.int64()), ("ends", pa.string())])
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["path"] != path:
                if digest:
                    done.append((path, n, first, digest.hexdigest()))
                path, n, first, digest = row["path"], 0, row["first"], hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row["ids"].encode())
            n += row["n"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*done)] or [[]] * 4, schema.types)], schema=schema)
    if digest:
        yield pa.RecordBatch.from_pylist([{"path": path, "n": n, "first": first, "ends": digest.hexdigest()}], schema)


def distinct_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each distinct conversation once (`SEQUENCE`): path, number, smallest id, and SHA-256 of all ids in order."""
    role, text = whole_text(F.col("role")), whole_text(F.col("text"))
    key = F.concat(
        F.md5(F.concat_ws(":", F.length(role), role, text)), F.lpad(F.hex(F.size(split_words(text, WHITE_SPACE))), 8, "0")
    )
    keyed = turns.select("conv_id", F.struct(F.col("turn").isNotNull(), "turn", role, key.alias("key")).alias("turn"))
    everyone = keyed.unionByName(conversations.select("conv_id"), allowMissingColumns=True).where("conv_id IS NOT NULL")
    paths = everyone.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.key", "")).alias("path")
    )
    pieces = paths.groupBy("path", F.floor(F.col("conv_id") / IDS).alias("piece")).agg(
        F.array_sort(F.collect_list("conv_id")).alias("ids")
    )
    pieces = pieces.select(
        "path", "piece", F.array_join("ids", ",").alias("ids"), F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("first")
    )
    return pieces.repartition("path").sortWithinPartitions("path", "piece").mapInArrow(_with_digests, SEQUENCE)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (depth 0) to whole conversations.

    `turns` has conv_id, turn, role and text. `conversations` (conv_id) may name
    conversations without turns, which begin and end at the root. Turns are ordered by
    `turn`, NULL first, then by role and a hash of the text. A NULL role or text is empty.
    Repeated rows are turns of their own. Rows without a conv_id belong to no
    conversation. Without conversations there are no nodes.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, itself included), saved_tokens (words
    that needn't be read again, summed over the subtree), and ends_sha256 (SHA-256 of
    the ids of conversations that end here, in order and joined by commas).
    """
    spark = turns.sparkSession
    paths, kept = stored(distinct_paths(turns, turns.select("conv_id") if conversations is None else conversations), "paths")
    in_order = paths.repartitionByRange("path").sortWithinPartitions("path")
    nodes, sharded = stored(in_order.mapInArrow(partial(_in_shards, shard_turns=shard_turns), NODE), "trie-nodes")
    by_path = nodes.where("key IS NOT NULL").repartition(1).sortWithinPartitions("task", "shard", "place")
    shared, merged = stored(by_path.mapInArrow(_merged, NODE), "shared-nodes")

    columns = [c.split()[0] for c in NODE.split(", ")][:8]
    complete = nodes.where("key IS NULL")
    orphans = complete.where("parent_key IS NOT NULL").unionByName(shared.where("depth > 0"))
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"), F.col("n_children").alias("size"))
    adopted = with_group(orphans, parents.where("size > 0"), ["parent_key"], "size").withColumn("parent_conv_id", F.col("found"))
    whole = complete.where("parent_key IS NULL").select(columns).union(adopted.select(columns))
    result, _ = stored(whole.union(shared.where("depth = 0").select(columns)), "conversation-trie")
    remove_stored(spark, kept, sharded, merged)
    return result
