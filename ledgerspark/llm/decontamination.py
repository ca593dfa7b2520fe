"""Finding benchmark passages in training documents.

Benchmark items are cut into windows of consecutive words.  Each task indexes
its own documents, a group at a time, with an FM-index, searches it for all
windows and merges the occurrences to spans.  Only stretches of a document made
of benchmark words alone can hold a window, so only those enter the index.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.llm.suffixes import PhraseIndex
from ledgerspark.llm.tables import stage

#: Bytes to words: A-Z become lower case, all ASCII but letters and digits becomes a space.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() and not chr(b).isupper() else ord(chr(b).lower()) if chr(b).isupper() else 0x20
    for b in range(256)
)
RESULT = "n_words long, hits array<struct<start:long,end:long>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Windows:
    """The windows of a set of benchmark items, as numbered words."""

    def __init__(self, items: list[tuple[str, str | None]], size: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - size + 1)) if words else ():
                owners[tuple(words[i:i + size])].add(item)
        self.by_length = defaultdict(list)
        for window, names in owners.items():
            self.by_length[len(window)].append((window, sorted(names)))
        self.shortest = min(self.by_length, default=0)


def find_windows(words: list[np.ndarray], windows: Windows) -> list[tuple[list, set[str]]]:
    """Per document (its word numbers, 0 for other words): merged spans of words, and the items found."""
    runs, sources, places, at = [], [], [], 0
    for d, numbers in enumerate(words):
        edges = np.flatnonzero(np.diff(np.concatenate(([0], numbers > 0, [0]))))
        for a, b in edges.reshape(-1, 2).tolist():
            if b - a >= windows.shortest:
                runs += [numbers[a:b], [0]]  # 0 ends a run, so no window reaches over it
                sources.append((d, a))
                places.append(at)
                at += b - a + 1
    found: list[tuple[list, set[str]]] = [([], set()) for _ in words]
    if not runs:
        return found
    index = PhraseIndex(np.concatenate(runs).astype(np.int64))
    for length, entries in windows.by_length.items():
        low, high = index.search(np.array([w for w, _ in entries], np.int64))
        for k in np.flatnonzero(high > low).tolist():
            positions = index.locate(np.arange(low[k], high[k]))
            for position, run in zip(positions.tolist(), (np.searchsorted(places, positions, "right") - 1).tolist()):
                d, a = sources[run]
                start = a + position - places[run]
                found[d][0].append((start, start + length))
                found[d][1].update(entries[k][1])
    return [(merged(spans), items) for spans, items in found]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, block_chars: int) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark in blocks of about ``block_chars`` characters, so that each can be sent to all tasks."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("item is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    for b in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b) if blocks > 1 else items
        yield [tuple(r) for r in part.collect()]


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = 13, group_bytes: int = 16_000_000, block_chars: int = 20_000_000,
) -> DataFrame:
    """Append ``n_words``, ``hits`` (merged spans of words, end exclusive) and ``items`` to each document.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window.  Documents and items without words match nothing, nor
    do items without an id.  Rows are judged one by one, so repeated rows agree.
    A benchmark of more than ``block_chars`` is searched for in several passes.
    """
    new = StructType.fromDDL(RESULT)
    kept = docs.drop(*[c for c in new.names if c != text])
    schema = StructType([*kept.schema.fields, *new.fields])
    passes = 0
    for items in benchmark_blocks(benchmark, item, item_text, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, earlier=passes > 0) -> Iterator[pa.RecordBatch]:
            from pyspark.sql.pandas.types import to_arrow_schema

            windows = Windows(shared.value, window)
            number = windows.vocabulary
            types = to_arrow_schema(new)
            for batch in batches:
                column = batch.column(text)
                at = 0
                while at < batch.num_rows:
                    first, size, words = at, 0, []
                    while at < batch.num_rows and size < group_bytes:
                        own = words_of(column[at].as_py())
                        words.append(np.fromiter((number.get(w, 0) for w in own), np.int32, len(own)))
                        size += 8 * len(own)
                        at += 1
                    found = find_windows(words, windows)
                    part = batch.slice(first, at - first)
                    spans, names = [s for s, _ in found], [i for _, i in found]
                    if earlier:
                        before = part.column("hits").to_pylist(), part.column("items").to_pylist()
                        spans = [merged(s + [(h["start"], h["end"]) for h in b]) for s, b in zip(spans, before[0])]
                        names = [n | set(b) for n, b in zip(names, before[1])]
                        part = part.drop_columns(new.names)
                    made = [[len(w) for w in words], [[{"start": a, "end": b} for a, b in s] for s in spans], [sorted(n) for n in names]]
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, *(pa.array(m, f.type) for m, f in zip(made, types))], names=schema.names
                    )

        kept = kept.mapInArrow(run, schema)
        passes += 1
        if passes > 1:
            kept = stage(kept, "benchmark-hits")
    return kept


def hit_words() -> Column:
    """Number of words inside the spans of ``hits``."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(share: int = 20) -> Column:
    """True where benchmark text makes up at least one word in ``share``."""
    return (hit_words() > 0) & (hit_words() * share >= F.col("n_words"))
