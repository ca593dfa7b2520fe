"""Document scores from a probabilistic suffix tree over words.

The tree predicts each word from the words before it.  A context, the last one,
two, three ... words, becomes a state if it is frequent and what follows it
differs clearly from what follows the next shorter state.  A word counts in a
state from its second occurrence on; the first ones of all words are the weight
of the shorter state's distribution.

Contexts grow for as long as a longer one could still pass that test, without a
greatest length: word by word up to eight, then in four steps to each doubling,
so that a text repeated with small changes has few contexts to judge at each of
its places.  One pass over the texts counts the contexts of several lengths.
Counts, tests and states are tables.  A document's score is the sum of its
words' values under plain word counts and of what each state changes about
them.  The values that are needed most (their number is bounded) are looked up
in memory; the rest meet their documents one after the other for each part of
the values, so that only one part's shuffle takes room at a time.

Counts and look-ups are shuffled as arrays, dealt out to buckets by their hashes,
and added up a bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import map_batches, stage, temporary_folder
from ledgerspark.llm.word_hashes import mixed, word_bounds, word_hashes
from ledgerspark.sources.tables import settings

BETWEEN = 0x5BD1E995C6A4A793  # stands between texts: what follows the last word, and what is in front of the first
MOST_SLOTS = 1 << 21  # of 64 marks each
GROUP = 500_000  # words handled at a time
BUCKET_WORDS = 250_000  # of all texts, for each bucket that counts are dealt out to
JUDGED_BUCKETS = 16  # of these are judged in one: buckets ask each other, so that few large ones send fewer and fuller lists
LOOK_UP_BUCKETS = 4  # of these have their look-ups in one, so that a text gets fewer sums to add up
ROW_BITS = 12  # 4,096 neighbouring texts get their sums together
MOST_PARTS = 4  # of the values that are joined
PART_WORDS = 4_000_000  # texts with fewer words in all need one part only
WORD_STORE = {"parquet.dictionary.page.size": str(8 << 20), "compression": "zstd"}  # a million distinct words fit
JOB_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",  # a task holds several copies of a batch
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",  # every job's result is stored, so its shuffle can go
}
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def text_groups(texts: pa.Array, group_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts a group at a time: lower-case bytes, begins and ends of the words, and each text's first word."""
    held, size = [], 0
    for i, value in enumerate(texts, 1):
        held.append((value.as_py() or "").encode().lower())
        size += len(held[-1])
        if size >= group_bytes or i == len(texts):
            raw = np.frombuffer(b"\n".join(held), np.uint8)
            begins, ends = word_bounds(raw)
            yield raw, begins, ends, np.searchsorted(begins, np.cumsum([0, *(len(t) + 1 for t in held)]))
            held, size = [], 0


def gathered(batches: Iterator[pa.RecordBatch], most: int = 500_000) -> Iterator[pa.Table]:
    """The same rows in tables of ``most`` rows or slightly more."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= most:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def marks(hashes: DataFrame, slots: int) -> np.ndarray:
    """64 bits in each of ``slots`` (a power of two), of which each hash ``h`` sets two; others may share them.

    A hash travels as 32 bits: its slot and, in the last eleven, the two bits.
    """

    def deal_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in gathered(batches):
            h = rows["h"].to_numpy().view(np.uint64)
            code = np.unique(((h & np.uint64(slots - 1)) << np.uint64(11) | h >> np.uint64(21) & np.uint64(2047)).astype(np.uint32))
            yield from deal(code >> np.uint32(24), {"code": code.view(np.int32)})

    def add_up(found: pa.Table) -> pa.Table:
        code = np.unique(dealt(found, "code")[0].view(np.uint32)).astype(np.uint64)
        slot = (code >> np.uint64(11)).astype(np.int32)
        first = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
        bits = np.uint64(1) << (code & np.uint64(63)) | np.uint64(1) << (code >> np.uint64(5) & np.uint64(63))
        return pa.table({"slot": slot[first], "bits": np.bitwise_or.reduceat(bits, first).view(np.int64)})

    rows = hashes.select("h").mapInArrow(deal_codes, "bucket long, code array<int>").groupBy("bucket").applyInArrow(add_up, "slot int, bits long").toArrow()
    out = np.zeros(slots, np.uint64)
    out[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are surely not among those that were marked."""
    own = bits[hashes & np.uint64(len(bits) - 1)]
    return (own >> (hashes >> np.uint64(21) & np.uint64(63)) & (own >> (hashes >> np.uint64(26) & np.uint64(63))) & np.uint64(1)).astype(bool)


def begins(known: np.ndarray) -> np.ndarray:
    """Where the sorted hashes ``known`` with each beginning start; there are about as many beginnings as hashes."""
    bits = max(1, len(known).bit_length())
    return np.searchsorted(known, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int32)


def places_in(known: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash in ``known``, or of one after it; the last of ``known`` is the greatest number there is."""
    at = starts[hashes >> np.uint64(65 - len(starts).bit_length())]
    less = np.flatnonzero(known[at] < hashes)
    while len(less):
        at[less] += 1
        less = less[known[at[less]] < hashes[less]]
    return at


def word_groups(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts a group at a time: the hashes of their words, and where each text begins and the last one ends."""
    edges = lists.offsets.to_numpy()
    values = lists.values.to_numpy().view(np.uint64)
    first = 0
    while first < len(lists):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + GROUP, "right")) - 1)
        yield values[edges[first]:edges[last]], edges[first:last + 1] - edges[first]
        first = last


def length_rounds() -> Iterator[list[int]]:
    """Lengths of contexts, in the groups that are counted together.

    Few of the contexts that go on at four words end soon after, so that more lengths then share a pass.
    """
    yield from ([1], [2], [3], [4, 5, 6, 7, 8])
    size = 8
    while True:
        yield [size * k // 4 for k in (5, 6, 7, 8, 10, 12, 14, 16, 20, 24, 28, 32, 40, 48, 56, 64)]
        size *= 16


class Places:
    """The places of a group of texts, and the hash of the words in front of each, for any number of words."""

    def __init__(self, words: np.ndarray, edges: np.ndarray):
        self.words = words
        self.row = np.append(np.uint64(BETWEEN), words)
        self.room = np.arange(1, len(self.row)) - np.repeat(edges[:-1], np.diff(edges))
        self.inverse = np.cumprod(np.full(len(self.row), _INVERSE, np.uint64))
        self.sums = np.append(np.uint64(0), np.cumsum(self.row * np.cumprod(np.full(len(self.row), _BASE, np.uint64)), dtype=np.uint64))

    def context(self, at: np.ndarray, length: int) -> np.ndarray:
        """The ``length`` words in front of each place; for 0, the word in front as it is named without a context."""
        if not length:
            return self.row[at]
        return mixed((self.sums[at + 1] - self.sums[at + 1 - length]) * self.inverse[at])

    def in_contexts(self, at: np.ndarray, lengths: list[int]) -> np.ndarray:
        """The word at each place in its context of the last of ``lengths``."""
        pair = self.words[at]
        for length in lengths:
            pair = pair ^ self.context(at, length)
        return pair

    def growing(self, marks_of_growing: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: places, their contexts, and the words in these; as long as the shorter context is marked."""
        at, pair, shorter = np.arange(len(self.words)), self.words, self.row[:-1]
        for length in chain.from_iterable(length_rounds()):
            on = np.flatnonzero(marked(marks_of_growing, shorter) & (self.room[at] >= length))
            if not len(on):
                return
            at = at[on]
            shorter = self.context(at, length)
            pair = pair[on] ^ shorter
            yield at, shorter, pair

    def next_round(self, judged: list[list[int]], lengths: list[int], known: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each of ``lengths``: contexts, and the words in the next shorter ones (0 for those that came only once there).

        Only places whose longest context in the ``judged`` rounds can grow have any.  A context that ends in a
        rarer run of words, as counted in the last round, is rare itself and left out.
        """
        growing, again, grew, frequent = known
        before = [length for group in judged for length in group]
        at = np.flatnonzero(self.room >= lengths[0])
        at = at[marked(growing, self.context(at, before[-1] if before else 0))]
        if before:
            counted = marked(grew, self.context(at - 1, judged[-2][-1] if len(judged) > 1 else 0))
            at = at[~counted | marked(frequent, self.in_contexts(at - 1, before))]
        pair = self.in_contexts(at, before)
        repeats = marked(again, pair)
        for length in lengths:
            on = np.flatnonzero(self.room[at] >= length)
            at, pair, repeats = at[on], pair[on], repeats[on]
            context = self.context(at, length)
            yield length, context, np.where(repeats, pair, np.uint64(0))
            pair = pair ^ context


def summed(keys: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of ``keys`` with the sums of ``n``; rows are told apart by a 64-bit hash."""
    row = keys[0]
    for k in keys[1:]:
        row = row * _BASE + k
    order = np.argsort(row)
    row = row[order]
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else order
    return [k[order[first]] for k in keys], np.add.reduceat(n[order], first, axis=0) if len(first) else n


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash; sorted hashes have sorted buckets."""
    return (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def deal(bucket: np.ndarray, columns: dict[str, np.ndarray], most: int = 250_000) -> Iterator[pa.RecordBatch]:
    """Columns as arrays with one row for each value of ``bucket``, which is sorted; ``most`` numbers of each at a time.

    Of a column ``row``, which is sorted in each bucket, an array has the first number and the steps from one to the next.
    """
    for a in range(0, len(bucket), most):
        own = bucket[a:a + most].astype(np.int64)
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        edges = pa.array(np.append(first, len(own)), pa.int32())
        lists = []
        for name, column in columns.items():
            part = column[a:a + most]
            if name == "row":
                part = np.diff(part, prepend=0)
                part[first] = column[a + first]
            lists.append(pa.ListArray.from_arrays(edges, pa.array(part.view(np.int64) if part.dtype == np.uint64 else part)))
        yield pa.RecordBatch.from_arrays([pa.array(own[first]), *lists], names=["bucket", *columns])


def dealt(table: pa.Table, *names: str) -> list[np.ndarray]:
    """All numbers of a bucket's columns."""
    out = []
    for name in names:
        numbers = pc.list_flatten(table.column(name)).to_numpy()
        if name == "row" and len(numbers):
            sizes = pc.list_value_length(table.column(name)).to_numpy()
            first = np.cumsum(sizes) - sizes
            sums = np.cumsum(numbers)
            numbers = sums - np.repeat(sums[first] - numbers[first], sizes)
        out.append(numbers)
    return out


def found_in(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``hashes`` are in ``known``, and where there."""
    if not len(known):
        return np.zeros(0, int), np.zeros(0, int)
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known, hashes, sorter=order), len(known) - 1)]
    hit = np.flatnonzero(known[at] == hashes)
    return hit, at[hit]


def count_rows(docs: DataFrame, rows_of, keys: list[str], sums: list[str], buckets: int) -> DataFrame:
    """Add up what ``rows_of`` makes of each batch (arrays of keys, and of numbers with one column per sum) within each task.

    The rows are dealt out by their last key.
    """
    names = [*keys, *sums]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> tuple[list[np.ndarray], np.ndarray]:
            return summed([np.concatenate(k) for k in zip(*(h[0] for h in held))], np.concatenate([h[1] for h in held]))

        def emitted(table: tuple[list[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
            order = np.argsort(table[0][-1])
            yield from deal(bucket_of(table[0][-1][order], buckets), dict(zip(names, [k[order] for k in (*table[0], *table[1].T)])))

        for batch in batches:
            for found in rows_of(batch):
                held.append(found)
                size += len(found[1])
                if size > 1_500_000:
                    held = [merged()]
                    size = len(held[0][1])
                    if size > 750_000:
                        yield from emitted(held.pop())
                        size = 0
        if held:
            yield from emitted(merged())

    return docs.mapInArrow(run, ", ".join(["bucket long", *(f"{c} array<long>" for c in names)]))


def count_words(hashed: DataFrame, buckets: int) -> DataFrame:
    """(h, n, n_learned) of every distinct word: its count in all and in learned documents."""

    def rows_of(batch: pa.RecordBatch) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        for learn in (True, False):
            for words, _ in word_groups(batch.filter(pc.equal(batch.column("_learned"), learn)).column("_words")):
                ones = np.ones(len(words), np.int64)
                (h,), n = summed([words], ones)
                yield [h], np.stack([n, n * learn], axis=1)

    def add_up(found: pa.Table) -> pa.Table:
        h, *n = dealt(found, "h", "n", "n_learned")
        (h,), n = summed([h.view(np.uint64)], np.stack(n, axis=1))
        return pa.table({"h": h.view(np.int64), "n": n[:, 0], "n_learned": n[:, 1]})

    found = count_rows(hashed.select("_words", "_learned"), rows_of, ["h"], ["n", "n_learned"], buckets)
    return found.groupBy("bucket").applyInArrow(add_up, "h long, n long, n_learned long")


def count_followers(learned: DataFrame, judged: list[list[int]], lengths: list[int], known: Broadcast, least_count: int, buckets: int) -> DataFrame:
    """(length, context, above, n, total, kinds): how often each word follows a context of one of ``lengths`` words.

    ``above`` is the word in the next shorter context.  Words that follow only
    once are left out, but count in the context's ``total`` and ``kinds``.
    ``known`` holds the marks that ``Places.next_round`` needs.
    """

    def rows_of(batch: pa.RecordBatch) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        for words, edges in word_groups(batch.column("_words")):
            for length, context, above in Places(words, edges).next_round(judged, lengths, known.value):
                yield summed([above, np.full(len(above), length, np.uint64), context], np.ones((len(above), 1), np.int64))

    def add_up(found: pa.Table) -> pa.Table:
        *keys, n = dealt(found, "above", "length", "context", "n")
        (above, length, context), n = summed([k.view(np.uint64) for k in keys], n)
        _, own = np.unique(context, return_inverse=True)
        total, kinds = (np.bincount(own, v)[own].astype(np.int64) for v in (n, np.where(above == 0, n, 1)))
        kept = (total >= least_count) & (n > 1) & (above != 0)
        columns = {"length": length, "context": context, "above": above, "n": n, "total": total, "kinds": kinds}
        return pa.table({c: v[kept].view(np.int64) for c, v in columns.items()})

    found = count_rows(learned.select("_words"), rows_of, ["above", "length", "context"], ["n"], buckets)
    return found.groupBy("bucket").applyInArrow(add_up, "length long, context long, above long, n long, total long, kinds long")


def judge_contexts(seen: DataFrame, above: DataFrame, least_gain: float, buckets: int) -> DataFrame:
    """(h, n, gain, p, state, open) of contexts of one length that are states or can grow, and of what follows them repeatedly.

    ``above`` has the probability ``p`` of each word ``h`` in the next shorter contexts.
    Contexts themselves have no ``p``.  Each bucket of contexts asks once for every
    probability that it needs.
    """
    columns = ["context", "above", "n", "total", "kinds"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in gathered(batches):
            context, h = (rows[c].to_numpy().view(np.uint64) for c in ("context", "above"))
            (h, asker), _ = summed([h, bucket_of(context, buckets)], np.ones(len(h), np.int64))
            bucket = bucket_of(h, buckets)
            order = np.lexsort((asker, bucket))
            yield from deal(bucket[order], {"h": h[order], "row": asker[order].view(np.int64)})

    def deal_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in gathered(batches):
            h = rows["h"].to_numpy().view(np.uint64)
            order = np.argsort(h)
            yield from deal(bucket_of(h[order], buckets), {"h": h[order], "p": rows["p"].to_numpy()[order]})

    def deal_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in gathered(batches):
            order = np.argsort(rows["context"].to_numpy().view(np.uint64))
            own = {c: rows[c].to_numpy()[order] for c in columns}
            yield from deal(bucket_of(own["context"].view(np.uint64), buckets), own)

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        h, asker = dealt(asked, "h", "row")
        known_h, p = dealt(known, "h", "p")
        hit, at = found_in(known_h, h)
        order = np.argsort(asker[hit], kind="stable")
        return pa.Table.from_batches(deal(asker[hit][order], {"h": h[hit][order], "p": p[at][order]}), answers)

    def judge(told: pa.Table, seen: pa.Table) -> pa.Table:
        known_h, known_p = dealt(told, "h", "p")
        context, h, n, total, kinds = dealt(seen, *columns)
        hit, at = found_in(known_h, h)
        p, n, h = known_p[at], n[hit], context[hit] ^ h[hit]
        context, first, own = np.unique(context[hit], return_index=True, return_inverse=True)
        total = total[hit][first]
        back = kinds[hit][first] / total
        after = (n - 1) / total[own] + back[own] * p
        gain = np.log(after / p / back[own])
        state = np.bincount(own, n * gain, len(context)) + total * np.log(back) >= least_gain
        p = np.where(state[own], after, p)
        open_ = np.bincount(own, -n * np.log(p), len(context)) >= least_gain
        kept = state | open_
        rows = {
            "h": (context, h), "n": (total, n), "gain": (np.log10(back), gain / np.log(10)), "p": (np.full(len(context), np.nan), p),
            "state": (state, state[own]), "open": (open_, open_[own]),
        }
        kept = np.append(kept, kept[own])
        return pa.table({c: pa.array(np.concatenate(v)[kept], from_pandas=True) for c, v in rows.items()})

    answers = pa.schema([("bucket", pa.int64()), ("h", pa.list_(pa.int64())), ("p", pa.list_(pa.float64()))])
    asked = seen.select("context", "above").mapInArrow(ask, "bucket long, h array<long>, row array<long>")
    known = above.select("h", "p").mapInArrow(deal_known, "bucket long, h array<long>, p array<double>")
    told = asked.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(answer, "bucket long, h array<long>, p array<double>")
    dealt_seen = seen.select(*columns).mapInArrow(deal_seen, ", ".join(["bucket long", *(f"{c} array<long>" for c in columns)]))
    return told.groupBy("bucket").cogroup(dealt_seen.groupBy("bucket")).applyInArrow(
        judge, "h long, n long, gain double, p double, state boolean, open boolean")


def grow_tree(
    learned: DataFrame, words: DataFrame, slots: int, least_count: int = 20, least_gain: float = 60.0, folder: str | None = None,
    buckets: int = 1,
) -> tuple[DataFrame | None, np.ndarray]:
    """All states' values, and marks of the contexts that longer ones were looked for.

    ``words`` has the count ``n`` and the probability ``p`` of each word ``h``.
    A context becomes a state if it occurs ``least_count`` times and knowing it
    makes what follows less surprising than in the next shorter state, by
    ``least_gain`` nats over all its occurrences.  Longer contexts are looked
    at while the words that follow repeatedly still surprise by as much: no
    longer context can gain more than that.

    The values (h, n, gain) are log10 changes: of every word after the state
    (``h`` is the context), and of a word that followed it repeatedly.  They
    are read from tables in ``folder``.
    """
    growing, above = marks(words.where(F.col("n") >= least_count), slots), words.where("n > 1").select("h", "p")
    repeated, values, judged = marks(above, slots), None, []
    grew = frequent = growing
    for lengths in length_rounds():
        if not (repeated.any() and growing.any()):
            break
        shared = learned.sparkSession.sparkContext.broadcast([growing, repeated, grew, frequent])
        seen = stage(count_followers(learned, judged, lengths, shared, least_count, buckets), "followers", folder)
        shared.destroy()
        further = None
        for length in lengths:
            found = stage(judge_contexts(seen.where(F.col("length") == length), above, least_gain, 1 + buckets // JUDGED_BUCKETS), "judged-followers", folder)
            own, open_ = found.where("state").select("h", "n", "gain"), found.where("open")
            values = own if values is None else values.unionAll(own)
            above = open_.where("p is not null").select("h", "p")
            contexts = open_.where("p is null").select("h")
            further = contexts if further is None else further.unionAll(contexts)
            if above.isEmpty():
                break
        judged = [*judged, lengths]
        often = seen.where((F.col("length") == lengths[-1]) & (F.col("n") >= least_count))
        frequent = marks(often.select(F.col("context").bitwiseXOR(F.col("above")).alias("h")), slots)
        grew, growing, repeated = growing, growing | marks(further, slots), marks(above, slots)
    return values, growing


def needed_most(values: DataFrame, most: int) -> Column:
    """True for the rows with the greatest ``n``, for ``most`` of them at most."""
    size = F.floor(F.log2("n") * 16)
    least, held = None, 0
    for row in sorted(values.groupBy(size.alias("size")).count().collect(), reverse=True):  # 16 rows for each doubling of n
        held += row["count"]
        if held > most:
            break
        least = row["size"]
    return F.lit(False) if least is None else size >= least


def sum_looked_up(asked: DataFrame, values: DataFrame, buckets: int) -> DataFrame:
    """(_row, base, known, gain): for each row of ``asked`` the sums of the values of its hashes ``h``, an array.

    Hashes without values add nothing; rows without any value may be missing.
    """
    sums = ["base", "known", "gain"]

    def deal_asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h = batch.column("h").flatten().to_numpy().view(np.uint64)
            row = np.repeat(batch.column("_row").to_numpy(), pc.list_value_length(batch.column("h")).to_numpy())
            bucket = bucket_of(h, buckets)
            order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
            yield from deal(bucket[order], {"h": h[order], "row": row[order]})

    def deal_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in gathered(batches):
            h = rows["h"].to_numpy().view(np.uint64)
            order = np.argsort(h)
            yield from deal(bucket_of(h[order], buckets), {"h": h[order], **{c: rows[c].to_numpy()[order] for c in sums}})

    def add_up(row: np.ndarray, found: list[np.ndarray]) -> dict[str, np.ndarray]:
        row, own = np.unique(row, return_inverse=True)
        return {"row": row, **{c: np.bincount(own, v, len(row)) for c, v in zip(sums, found)}}

    def look_up(asked: pa.Table, values: pa.Table) -> pa.Table:
        h, row = dealt(asked, "h", "row")
        known, *found = dealt(values, "h", *sums)
        hit, at = found_in(known, h)
        columns = add_up(row[hit], [v[at] for v in found])
        return pa.Table.from_batches(deal(columns["row"] >> ROW_BITS, columns), answer)

    def add_buckets(found: pa.Table) -> pa.Table:
        row, *found = dealt(found, "row", *sums)
        return pa.table(add_up(row, found)).rename_columns(["_row", *sums])

    answer = pa.schema([("bucket", pa.int64()), ("row", pa.list_(pa.int64())), *((c, pa.list_(pa.float64())) for c in sums)])
    doubles = ", ".join(f"{c} array<double>" for c in sums)
    questions = asked.mapInArrow(deal_asked, "bucket long, h array<long>, row array<long>")
    told = values.select("h", *(F.col(c).cast("double") for c in sums)).mapInArrow(deal_values, f"bucket long, h array<long>, {doubles}")
    found = questions.groupBy("bucket").cogroup(told.groupBy("bucket")).applyInArrow(look_up, f"bucket long, row array<long>, {doubles}")
    return found.groupBy("bucket").applyInArrow(add_buckets, "_row long, base double, known double, gain double")


def score_documents(
    docs: DataFrame, may_learn: Column, text: str = "text", known_words: int = 400_000, group_bytes: int = 4_000_000,
) -> DataFrame:
    """Learn from the rows where ``may_learn`` is true and score every row.

    Returns the input columns but the text, and: ``n_tokens`` (words and one end
    of text), ``n_known`` (those seen in learned rows), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word counts) and ``score``
    (under the suffix tree).  Null and empty texts have one token, their end.
    Rows are scored one by one; a null ``may_learn`` means no.  Words never
    seen share the probability of one unseen word.
    """

    def hash_texts(batch: pa.RecordBatch) -> dict:
        out: list[np.ndarray] = []
        for raw, begins, ends, edges in text_groups(batch.column(text), group_bytes):
            hashes = word_hashes(raw, begins, ends).view(np.int64)
            out.extend(np.append(hashes[a:b], BETWEEN) for a, b in zip(edges[:-1], edges[1:]))
        return {"_words": out, "n_tokens": [len(words) for words in out]}

    with settings(docs.sparkSession, JOB_SETTINGS), temporary_folder(docs.sparkSession, "word-lists") as word_lists:
        docs = docs.withColumn("_learned", F.coalesce(may_learn, F.lit(False)))
        hashed = stage(map_batches(docs, hash_texts, "_words array<long>, n_tokens long").drop(text), "hashed-words", word_lists, **WORD_STORE)
        everywhere = hashed.agg(F.sum("n_tokens")).first()[0] or 0
        buckets = 1 + everywhere // BUCKET_WORDS
        words = stage(count_words(hashed, buckets), "word-counts")
        sums = words.agg(F.sum("n_learned"), F.count(F.when(F.col("n_learned") > 0, 1))).first()
        tokens, distinct = sums[0] or 0, sums[1]
        room = tokens + 0.5 * (distinct + 1)
        learned_words = words.where("n_learned > 0").select("h", F.col("n_learned").alias("n"), ((F.col("n_learned") + 0.5) / room).alias("p"))
        slots = min(MOST_SLOTS, 1 << (everywhere // 64).bit_length())
        parts = min(MOST_PARTS, 1 + everywhere // PART_WORDS)
        zero = F.lit(0.0)
        with temporary_folder(docs.sparkSession, "suffix-tree") as folder:
            states, growing = grow_tree(hashed.where("_learned"), learned_words, slots, folder=folder, buckets=buckets)
            if states is not None:
                states = stage(states.select("h", "n", zero.alias("base"), F.lit(0).alias("known"), "gain"), "states")

        values = words.select("h", "n", F.log10(F.col("n_learned") + 0.5).alias("base"), (F.col("n_learned") > 0).cast("int").alias("known"), zero.alias("gain"))
        often = needed_most(words, known_words)
        top, rest = values.where(often), values.where(~often)
        stated = np.zeros(slots, np.uint64)
        if states is not None:
            stated = marks(states, min(MOST_SLOTS, 8 * slots))  # each hash that is marked by chance costs a look-up
            often = needed_most(states, known_words)
            top, rest = top.unionAll(states.where(often)), rest.unionAll(states.where(~often))
        table = top.select("h", "base", "known", "gain").toArrow()
        known_h = table["h"].to_numpy().view(np.uint64)
        order = np.argsort(known_h)
        known_h = np.append(known_h[order], np.uint64(2**64 - 1))
        found = [np.append(table[c].to_numpy()[order], 0.0) for c in ("base", "known", "gain")]
        shared = docs.sparkSession.sparkContext.broadcast((known_h, begins(known_h), found, growing, stated))
        del table, order, known_h, found

        def look_up(batch: pa.RecordBatch) -> dict:
            known_h, starts, known, on, some = shared.value
            out = {c: [] for c in ("_base", "_known", "_gain", *rare)}
            for own, edges in word_groups(batch.column("_words")):
                texts = len(edges) - 1
                places, hashes = [np.arange(len(own))], [own]
                for at, context, pair in Places(own, edges).growing(on):
                    for h in (context, pair):
                        there = np.flatnonzero(marked(some, h))
                        places.append(at[there])
                        hashes.append(h[there])
                h = np.concatenate(hashes)
                text_of = np.repeat(np.arange(texts), np.diff(edges))[np.concatenate(places)]
                at = places_in(known_h, starts, h)
                there = known_h[at] == h
                hit = np.flatnonzero(there)
                word, state = np.split(hit, [np.searchsorted(hit, len(own))])
                for name, v, some_hit in zip(("_base", "_known", "_gain"), known, (word, word, state)):
                    out[name].append(np.bincount(text_of[some_hit], v[at[some_hit]], texts))
                missed = np.flatnonzero(~there)
                h = h[missed].view(np.int64)
                cell = h % parts * texts + text_of[missed]
                order = np.argsort(cell.astype(np.uint16) if parts * texts <= 1 << 16 else cell, kind="stable")
                lists = np.split(h[order], np.cumsum(np.bincount(cell, minlength=parts * texts))[:-1])
                for part, name in enumerate(rare):
                    out[name].extend(lists[part * texts:(part + 1) * texts])
            return {c: v if c in rare or not v else np.concatenate(v) for c, v in out.items()}

        rare = [f"_rare{part}" for part in range(parts)]
        columns = ["_base double", "_known double", "_gain double", *(f"{c} array<long>" for c in rare)]
        found = map_batches(hashed, look_up, ", ".join(columns))
        rows = stage(found.drop("_words", "_learned").withColumn("_row", F.monotonically_increasing_id()), "frequent-words")

    with settings(docs.sparkSession, JOB_SETTINGS):  # the word lists are gone by now, which leaves their room to the shuffles
        joined = [
            sum_looked_up(rows.select("_row", F.col(c).alias("h")), rest.where(F.pmod("h", F.lit(parts)) == part), 1 + buckets // (LOOK_UP_BUCKETS * parts))
            for part, c in enumerate(rare)
        ]
        if parts > 1:
            joined = [stage(found, "rare-words") for found in joined]
    rare_sums = reduce(DataFrame.unionAll, joined).groupBy("_row").agg(*(F.sum(c).alias(f"_{c}2") for c in ("base", "known", "gain")))
    both = {c: F.col(f"_{c}") + F.coalesce(f"_{c}2", zero) for c in ("base", "known", "gain")}
    base_score = both["base"] - F.col("n_tokens") * F.log10(F.lit(float(room)))
    return rows.join(rare_sums, "_row", "left").select(
        *(c for c in rows.columns if c[0] != "_" and c not in ("n_tokens", "n_known", "train_tokens", "base_score", "score")),
        "n_tokens",
        both["known"].cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + both["gain"]).alias("score"),
    )
