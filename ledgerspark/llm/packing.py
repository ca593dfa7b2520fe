"""Packing documents into training sequences of a fixed length, best fit decreasing.

Documents longer than a sequence are first cut into full windows.  What is left
of each is placed, longest first, into the open sequence with the least room
that still holds it.  A segment tree over the remaining capacities finds it.

Each task packs its own rows, in groups of bounded size: a group of millions of
tokens already leaves almost no room unused, and nothing has to be shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerspark.llm.wordpieces import word_pieces


class OpenSequences:
    """Sequences with room left, found by the least sufficient room."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)  # per node of the tree: sequences below it
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        if room:
            self.by_room[room].append(sequence)
            self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``need``, and that room."""
        node = need + self.leaves
        while not self.count[node]:  # up and to the right, to the next subtree that holds any
            while node & 1:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.count[node]:
                node += 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of each piece, and the number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = OpenSequences(size)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        found = opened.take(n) if n < size else None
        if found is None:
            found = (used, size)
            used += 1
        sequence[i], offset[i] = found[0], size - found[1]
        opened.put(found[0], found[1] - n)
    return sequence, offset, used


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    size: int = 2048,
    end_id: int = 1,
    group_tokens: int = 16_000_000,
) -> DataFrame:
    """Pack every document's ids, closed by ``end_id``, into sequences of ``size`` tokens.

    Returns one row per piece: the key, ``start`` (ids of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in that sequence).  A null or empty
    text is a document of ``end_id`` alone.  Rows are independent: repeated or
    null keys give pieces of their own.  ``group_tokens`` bounds what a task
    holds in memory, not what is packed.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()
    key_type = docs.schema[key].dataType.simpleString()
    names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(path)
        first = TaskContext.get().partitionId() << 33  # each task numbers its own sequences
        keys, starts, ids, totals, held = [], [], [], [], 0
        kind = None

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            sequence, offset, used = best_fit(lengths, size)
            for a in range(0, len(ids), 10_000):
                part = slice(a, a + 10_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[part], kind), pa.array(starts[part], pa.int64()), pa.array(lengths[part]),
                     pa.array(ids[part], pa.binary()), pa.array(totals[part], pa.int64()),
                     pa.array(sequence[part] + first), pa.array(offset[part])],
                    names=names,
                )
            first += used

        for batch in batches:
            kind = batch.column(key).type
            for k, t in zip(batch.column(key).to_pylist(), batch.column(text)):
                whole = pieces.encode(t.as_py() or "") + end
                for a in range(0, len(whole), 4 * size):
                    keys.append(k)
                    starts.append(a // 4)
                    ids.append(whole[a:a + 4 * size])
                    totals.append(len(whole) // 4)
                held += len(whole) // 4
                if held >= group_tokens:
                    yield from packed()
                    keys, starts, ids, totals, held = [], [], [], [], 0
        if ids:
            yield from packed()

    schema = f"`{key}` {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(key, text).mapInArrow(run, schema)
