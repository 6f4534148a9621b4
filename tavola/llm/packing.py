"""Packing tokenised examples into training sequences under several limits at once.

A sequence is a bin with three capacities: tokens, segments (pieces of
examples) and loss-bearing tokens. Each open sequence repeatedly takes the
waiting example whose demands, multiplied with what the sequence has left and
summed over the three limits, weigh most. When none fits whole, one example is
cut to fill the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.token_ids import word_ids

#: Examples waiting to be placed by one task; a bound on memory, not on what is packed.
WAITING = 512
#: Tokens waiting at once; longer examples are taken in alone.
WAITING_TOKENS = 4_000_000
#: Pieces per returned batch.
OUT_ROWS = 4096
#: Sequence ids of one task are consecutive; each task has room for 2^40.
TASK_SHIFT = 40


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Part of one example: `key` is the example's id, `prompt_left` its tokens without loss."""

    key: object
    ids: memoryview
    start: int
    prompt_left: int
    total: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first `length` tokens, and the rest."""
        head = Piece(self.key, self.ids[: 4 * length], self.start, min(self.prompt_left, length), self.total)
        tail = Piece(
            self.key, self.ids[4 * length :], self.start + length, max(0, self.prompt_left - length), self.total
        )
        return head, tail


class Packer:
    """Places pieces into sequences; holds at most the waiting examples and one open sequence."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[Piece] = []
        self.demand = np.empty((0, 3))

    def add(self, pieces: list[Piece]) -> None:
        self.waiting += pieces
        needs = np.array([[len(p), 1, len(p) - p.prompt_left] for p in pieces], float).reshape(-1, 3)
        self.demand = np.concatenate([self.demand, needs])

    def _take(self, i: int) -> Piece:
        """Remove piece i; the last one moves to its place."""
        piece, last = self.waiting[i], self.waiting.pop()
        if i < len(self.waiting):
            self.waiting[i] = last
            self.demand[i] = self.demand[-1]
        self.demand = self.demand[:-1]
        return piece

    def next_sequence(self) -> list[Piece]:
        """Fill one sequence from the waiting examples."""
        left, chosen = self.capacity.copy(), []
        while self.waiting and (left[:2] >= 1).all():
            fits = (self.demand <= left).all(axis=1)
            if left[1] == 1:  # the last segment must fill the sequence, if anything can
                fits &= (self.demand[:, 0] == left[0]) | (self.demand[:, 0].max() < left[0])
            if fits.any():
                weight = (self.demand / self.capacity) @ (left / self.capacity)
                piece = self._take(int(np.argmax(np.where(fits, weight, -1.0))))
            else:
                i = int(np.argmax(self.demand[:, 0]))
                room = min(int(left[0]), self.waiting[i].prompt_left + int(left[2]), len(self.waiting[i]))
                if room < 1:
                    break
                piece = self._take(i)
                if room < len(piece):
                    piece, rest = piece.cut(room)
                    self.add([rest])
            chosen.append(piece)
            left -= [len(piece), 1, len(piece) - piece.prompt_left]
        return chosen


def power_of_two_parts(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Split a sequence into ones whose lengths are powers of two, largest first: none needs padding."""
    left = sum(map(len, pieces))
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        part = []
        while room:
            piece = pieces.pop()
            if len(piece) > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            part.append(piece)
            room -= len(piece)
        yield part


def pack(
    examples: DataFrame,
    vocabulary: str,
    limits: Limits = Limits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Pack every example's tokens into sequences; one row per piece.

    An example is the ids of its prompt (if `prompt_column` is given) and text
    under the vocabulary file, then `end_id`. Prompt tokens carry no loss. A
    NULL text or prompt is empty, so even an empty example has one token.
    Returns the id, start (the example's ids before the piece), length, ids
    (little-endian 32-bit integers), doc_tokens, sequence_id and offset (the
    piece's place in its sequence). Every id lies in exactly one piece, and
    each sequence's length is a power of two or the full `limits.tokens`.

    Each task packs its own rows as they stream by, so nothing is shuffled and
    memory does not grow with the input. A repeated task packs alike as long as
    its input rows come in the same order, which a file scan gives.
    """
    id_type = examples.schema[id_column].dataType
    prompt = F.col(prompt_column) if prompt_column else F.lit("")
    rows = examples.select(
        F.col(id_column).alias("id"),
        F.coalesce(prompt, F.lit("")).alias("prompt"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    end = np.array([end_id], "<u4").tobytes()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(vocabulary).of
        packer, sequence = Packer(limits), TaskContext.get().partitionId() << TASK_SHIFT
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        out: list[tuple] = []
        held = 0  # tokens waiting
        key_type = None

        def place() -> None:
            nonlocal sequence, held
            filled = packer.next_sequence()
            whole = sum(map(len, filled)) == limits.tokens
            for part in [filled] if whole else power_of_two_parts(filled):
                offset = 0
                for p in part:
                    out.append((p.key, p.start, len(p), bytes(p.ids), p.total, sequence, offset))
                    offset += len(p)
                held -= offset
                sequence += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*out), [key_type, *kinds])]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            key_type = batch.schema.types[0]
            for key, lead, text in zip(*[column.to_pylist() for column in batch.columns]):
                first = encode(lead) if lead else b""
                tokens = first + encode(text) + end
                packer.add([Piece(key, memoryview(tokens), 0, len(first) // 4, len(tokens) // 4)])
                held += len(tokens) // 4
                while len(packer.waiting) >= WAITING or held >= WAITING_TOKENS:
                    place()
                    if len(out) >= OUT_ROWS:
                        yield flush()
        while packer.waiting:
            place()
            if len(out) >= OUT_ROWS:
                yield flush()
        if out:
            yield flush()

    schema = f"id {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(packed, schema).withColumnRenamed("id", id_column)
