"""Packing documents into few training sequences by matching the large ones first.

A piece of more than a third of a sequence shares it with one other such piece
at most.  So these are matched in pairs: the longest takes the longest partner
that still fits, which leaves the fewest sequences that large pieces can do
with.  Smaller pieces then go, longest first, into the tightest gap.

Each task packs its own rows, in groups of bounded size.  A group of millions
of tokens leaves almost no gaps, so nothing has to be shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerspark.llm.wordpieces import load_tokenizer

#: How byte-level vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LOADED: dict[str, "ByteTokens"] = {}


class ByteTokens:
    """Ids of a byte-level tokenizer file whose ids rise in the order of its merges.

    The same vocabulary is read into a faster encoder; a text that its splitter
    can't take (millions of blanks in a row) is left to the tokenizer library.
    """

    def __init__(self, path: str):
        import tiktoken

        self.tokenizer = load_tokenizer(path)
        # Printable bytes are written as themselves, the others as the letters from number 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        ranks = {bytes(letters[c] for c in word): i for word, i in self.tokenizer.get_vocab().items() if word not in special}
        self.fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` as little-endian unsigned 32-bit numbers."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def byte_tokens(path: str) -> ByteTokens:
    """The worker's encoder for this vocabulary file, kept from task to task."""
    if path not in _LOADED:
        _LOADED[path] = ByteTokens(path)
    return _LOADED[path]


def match_large(lengths: list[int], size: int) -> list[tuple[int, int | None]]:
    """Pair up pieces given in ascending length: each of the longest with the longest partner that fits."""
    pairs: list[tuple[int, int | None]] = []
    taken = [False] * len(lengths)
    fitting: list[int] = []  # pieces short enough to join the present one, the longest last
    shortest = 0
    for i in range(len(lengths) - 1, -1, -1):
        if taken[i]:
            continue
        taken[i] = True
        while shortest < i and lengths[shortest] + lengths[i] <= size:
            fitting.append(shortest)
            shortest += 1
        while fitting and taken[fitting[-1]]:
            fitting.pop()
        partner = fitting.pop() if fitting else None
        if partner is not None:
            taken[partner] = True
        pairs.append((i, partner))
    return pairs


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of each piece, and the number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(lengths, kind="stable")
    small = int(np.searchsorted(3 * lengths[order], size, "right"))
    large = order[small:].tolist()
    gaps: list[list[int]] = [[] for _ in range(size + 1)]  # open sequences by the room left
    some = 0  # bit n is set while a sequence with room n is open
    used = 0

    def leave(number: int, room: int) -> None:
        nonlocal some
        if room:
            gaps[room].append(number)
            some |= 1 << room

    for first, second in match_large(lengths[large].tolist(), size):
        room = size - int(lengths[large[first]])
        sequence[large[first]] = used
        if second is not None:
            sequence[large[second]], offset[large[second]] = used, size - room
            room -= int(lengths[large[second]])
        leave(used, room)
        used += 1
    for i in order[:small][::-1].tolist():
        n = int(lengths[i])
        enough = some >> n
        if enough:
            room = n + (enough & -enough).bit_length() - 1
            number = gaps[room].pop()
            if not gaps[room]:
                some ^= 1 << room
        else:
            number, room = used, size
            used += 1
        sequence[i], offset[i] = number, size - room
        leave(number, room - n)
    return sequence, offset, used


def pack_by_matching(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    size: int = 1024,
    end_id: int = 2,
    group_tokens: int = 16_000_000,
) -> DataFrame:
    """Pack every document's ids, closed by ``end_id``, into few sequences of at most ``size`` tokens.

    Only a document of more than ``size`` ids is cut: into whole sequences, with
    what is left over in front as its first piece.  Returns one row per piece:
    the key, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` (place in that sequence).  A null or empty text is a document of
    ``end_id`` alone.  Rows are independent: repeated or null keys give pieces
    of their own; an empty table gives none, and other columns are left out.
    ``group_tokens`` bounds what a task holds in memory, not what is packed.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = np.array([end_id], "<u4").tobytes()
    key_type = docs.schema[key].dataType.simpleString()
    names = [key, "piece", "start", "length", "ids", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(path)
        first = TaskContext.get().partitionId() << 33  # each task numbers its own sequences
        keys, numbers, starts, ids, held = [], [], [], [], 0
        kind = None

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            sequence, offset, used = pack_lengths(lengths, size)
            for a in range(0, len(ids), 10_000):
                part = slice(a, a + 10_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[part], kind), pa.array(numbers[part], pa.int32()), pa.array(starts[part], pa.int64()),
                     pa.array(lengths[part]), pa.array(ids[part], pa.binary()), pa.array(sequence[part] + first),
                     pa.array(offset[part])],
                    names=names,
                )
            first += used

        for batch in batches:
            kind = batch.column(0).type
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                whole = tokens.encode(t.as_py() or "") + end
                total = len(whole) // 4
                cuts = [0, *range(total % size or size, total + 1, size)] if total > size else [0, total]
                for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    keys.append(k)
                    numbers.append(number)
                    starts.append(a)
                    ids.append(whole[4 * a:4 * b])
                held += total
                if held >= group_tokens:
                    yield from packed()
                    keys, numbers, starts, ids, held = [], [], [], [], 0
        if ids:
            yield from packed()

    schema = f"`{key}` {key_type}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    return docs.select(key, text).mapInArrow(run, schema)
