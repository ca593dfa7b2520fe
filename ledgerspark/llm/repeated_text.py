"""Removing text that repeats an earlier passage of the corpus, byte by byte.

A byte goes if it lies in a string of ``size`` bytes that also starts earlier:
in a document with a smaller key, or further up in the same one.

Strings are routed by content.  The least hash among the short grams inside a
string is its anchor; equal strings have equal anchors, and neighbouring
strings mostly share theirs, so a document is a row of segments of a few dozen
string starts.  Anchors that occur once in the corpus need no further look.
Segments with a repeated anchor meet by anchor.  Equal segments are settled as
a whole.  Most others share no more than their anchor.  Where segments that
differ hold a string with the same hash, a suffix array over their text brings
equal strings side by side, and all but the first are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.suffixes import suffix_array
from ledgerspark.llm.tables import stage
from ledgerspark.llm.word_hashes import mixed

GRAM = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE = np.random.default_rng(30).integers(1, 2**63, 256, np.uint64)
_POWERS = {base: np.cumprod(np.full(1 << 16, base, np.uint64)) for base in (_BASE, _INVERSE)}  # enough for most texts


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of one of the two bases."""
    return _POWERS[base][:n] if n <= len(_POWERS[base]) else np.cumprod(np.full(n, base, np.uint64))


class Rolling:
    """Hashes of any stretch of a text from running sums."""

    def __init__(self, raw: np.ndarray):
        self.inverse = powers(_INVERSE, len(raw) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * powers(_BASE, len(raw)), dtype=np.uint64)))

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.inverse[begin])


def segments(raw: np.ndarray, size: int, part: int = 2_000_000) -> tuple[np.ndarray, ...]:
    """Anchor, hash, first start and number of starts of each segment of a text.

    A segment's strings have their least gram, the leftmost of equal ones, at
    one and the same place, so no string comes twice in a segment.
    """
    place = np.uint64((1 << 24) - 1)
    found = []
    for a in range(0, max(0, len(raw) - size + 1), part):
        own = raw[a:a + part + size - 1]
        roll = Rolling(own)
        at = np.arange(len(own) - GRAM + 1)
        grams = roll.of(at, at + GRAM)
        least, width = grams & ~place | at.astype(np.uint64), 1
        wanted = size - GRAM + 1
        while 2 * width <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < wanted:
            least = np.minimum(least[:width - wanted], least[wanted - width:])
        start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        n = np.diff(np.append(start, len(least)))
        found.append((grams[(least[start] & place).astype(np.int64)], roll.of(start, start + n + size - 1) + n.astype(np.uint64), start + a, n))
    return tuple(map(np.concatenate, zip(*found))) if found else tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, int, int))


def with_repeats(texts: list[bytes], size: int) -> list[int]:
    """Places of the texts that hold a string of ``size`` bytes whose hash comes more than once in all texts."""
    lengths = np.array([len(t) for t in texts], int)
    n = np.maximum(lengths - size + 1, 0)
    owner = np.repeat(np.arange(len(texts)), n)
    begin = np.arange(len(owner)) + np.repeat(np.cumsum(lengths - n) - lengths + n, n)
    hashes = Rolling(np.frombuffer(b"".join(texts), np.uint8)).of(begin, begin + size)
    ordered = np.sort(hashes)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return []
    at = np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)
    return np.unique(owner[repeated[at] == hashes]).tolist()


def later_starts(texts: list[bytes], size: int) -> list[np.ndarray]:
    """For texts in corpus order: the starts in each whose string of ``size`` bytes starts earlier, too."""
    found = [np.zeros(0, int)] * len(texts)
    places = with_repeats(texts, size)
    if not places:
        return found
    texts = [texts[i] for i in places]
    lengths = np.array([len(t) for t in texts])
    begins = np.cumsum(lengths + 1) - lengths - 1
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 1
    symbols[begins + lengths] = 0
    order = suffix_array(symbols)
    room = np.repeat(begins + lengths, lengths + 1) - np.arange(len(symbols))  # bytes up to the end of the text
    order = order[room[order] >= size]
    roll = Rolling((symbols - 1).astype(np.uint8))
    same = np.concatenate(([False], np.diff(roll.of(order, order + size)) == 0)) if len(order) else np.zeros(0, bool)
    first = np.minimum.reduceat(order, np.flatnonzero(~same)) if len(order) else order
    later = np.sort(order[order != first[np.cumsum(~same) - 1]]) if len(order) else order
    cuts = np.searchsorted(later, begins[1:])
    for i, own, begin in zip(places, np.split(later, cuts), begins):
        found[i] = own - begin
    return found


def runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """Successive numbers as (first, last)."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.append(0, cuts + 1)].tolist(), starts[np.append(cuts, len(starts) - 1)].tolist()))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for k, t in zip(batch.column("key").to_pylist(), batch.column("text")):
        yield k, np.frombuffer((t.as_py() or "").encode(), np.uint8)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 100, chunk_rows: int = 4_000) -> DataFrame:
    """One row per row of ``docs``: the key, ``n_bytes``, ``kept`` (binary, the bytes that stay), ``n_removed`` and ``n_spans``.

    Strings are judged on the input, not on what is left, and never reach over
    the end of a document.  A null text counts as empty.  Keys order the
    documents and must be unique; rows with a null key are kept whole.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    keyed = rows.where("key is not null")
    chunks = 1 + keyed.count() // chunk_rows
    keyed = keyed.withColumn("chunk", F.pmod(F.hash("key"), F.lit(chunks)))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(a, c) for (_, raw), c in zip(_texts(batch), batch.column("chunk").to_pylist()) for a in (segments(raw, size)[0],) if len(a)]
            if found:
                every = np.concatenate([a for a, _ in found])
                chunk = np.repeat([c for _, c in found], [len(a) for a, _ in found])
                order = np.lexsort((chunk, every))
                every, chunk = every[order], chunk[order]
                first = np.flatnonzero(np.concatenate(([True], (every[1:] != every[:-1]) | (chunk[1:] != chunk[:-1]))))
                n = np.diff(np.append(first, len(every)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(every[first].view(np.int64)), pa.array(chunk[first].astype(np.int32)), pa.array(n.astype(np.int32))],
                    names=["anchor", "chunk", "n"])

    seen = keyed.mapInArrow(anchors, "anchor long, chunk int, n int")
    repeated = seen.withColumn("all", F.sum("n").over(Window.partitionBy("anchor"))).where("all > 1").select("chunk", "anchor")

    def repeated_segments(texts: pa.Table, known: pa.Table) -> pa.Table:
        wanted = np.unique(known["anchor"].to_numpy()).view(np.uint64)
        wanted.sort()
        out = {c: [] for c in ("key", "start", "n", "anchor", "body")}
        held: set[tuple[int, int]] = set()
        for batch in texts.sort_by("key").to_batches():
            for k, raw in _texts(batch):
                anchor, whole, start, n = segments(raw, size)
                if not len(anchor) or not len(wanted):
                    continue
                at = np.minimum(np.searchsorted(wanted, anchor), len(wanted) - 1)
                for i in np.flatnonzero(wanted[at] == anchor).tolist():
                    name = (int(anchor[i]), int(whole[i]))
                    out["key"].append(k)
                    out["start"].append(start[i])
                    out["n"].append(n[i])
                    out["anchor"].append(anchor[i])
                    out["body"].append(None if name in held else raw[start[i]:start[i] + n[i] + size - 1].tobytes())
                    held.add(name)
        return pa.table({"key": pa.array(out["key"], pa.int64()), "start": pa.array(np.array(out["start"], np.int64)),
                         "n": pa.array(np.array(out["n"], np.int64)),
                         "anchor": pa.array(np.array(out["anchor"], np.uint64).view(np.int64)), "body": pa.array(out["body"], pa.binary())})

    met = stage(
        keyed.groupBy("chunk").cogroup(repeated.groupBy("chunk"))
        .applyInArrow(repeated_segments, "key long, start long, n long, anchor long, body binary"), "repeated-segments")
    # Without a body, an equal segment comes earlier in the same chunk: all its starts are later ones.
    settled = met.where("body is null").select("key", F.col("start").alias("a"), (F.col("start") + F.col("n") - 1).alias("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor, then corpus order; whole anchors are compared, several at a time."""

        def compared(table: pa.Table) -> pa.RecordBatch:
            anchor = table["anchor"].to_numpy()
            same = np.concatenate(([False], anchor[1:] == anchor[:-1], [False]))
            table = table.filter(pa.array(same[1:] | same[:-1]))  # an anchor's only segment has nothing to meet
            keys, starts = table["key"].to_pylist(), table["start"].to_pylist()
            found, first_of, fresh = [], set(), []
            for i, body in enumerate(table["body"].to_pylist()):
                if body in first_of:
                    found.append((keys[i], starts[i], starts[i] + len(body) - size))
                else:
                    first_of.add(body)
                    fresh.append((i, body))
            if fresh:
                for (i, _), later in zip(fresh, later_starts([b for _, b in fresh], size)):
                    found += [(keys[i], starts[i] + x, starts[i] + y) for x, y in runs(later)]
            k, a, b = zip(*found) if found else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (k, a, b)], names=["key", "a", "b"])

        held = None
        for batch in batches:
            own = pa.Table.from_batches([batch])
            held = own if held is None else pa.concat_tables([held, own])
            if held.nbytes > 8_000_000:
                last = held["anchor"][-1].as_py()
                cut = int(np.searchsorted(held["anchor"].to_numpy(), last))
                if cut:
                    yield compared(held.slice(0, cut).combine_chunks())
                    held = held.slice(cut)
        if held is not None and held.num_rows:
            yield compared(held.combine_chunks())

    open_ = met.where("body is not null").repartition("anchor").sortWithinPartitions("anchor", "key", "start")
    later = settled.union(open_.mapInArrow(compare, "key long, a long, b long"))
    marks = later.groupBy("key").agg(F.collect_list(F.struct("a", "b")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for (k, raw), marks in zip(_texts(batch), batch.column("marks").to_pylist()):
                edge = np.zeros(len(raw) + 1, np.int32)
                for m in marks or ():
                    edge[m["a"]] += 1
                    edge[m["b"] + size] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                out.append((k, len(raw), raw[~gone].tobytes(), int(gone.sum()), spans))
            columns = zip(*out) if out else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["key", "n_bytes", "kept", "n_removed", "n_spans"])

    made = rows.join(marks, "key", "left").mapInArrow(cut, "key long, n_bytes long, kept binary, n_removed long, n_spans long")
    return made.withColumnRenamed("key", key)
