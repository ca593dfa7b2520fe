"""Hard negatives: rows of another label that score almost as high as a positive.

Anchors go to all tasks in blocks of bounded size.  A task multiplies tiles of
anchors and rows in whole numbers, by Strassen's recursion, and keeps a small
heap per anchor.  A first pass finds each anchor's positives, a second one fills
a heap for every positive with the best negatives in the window below its
score.  Heaps of different tasks merge into the same result in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import stage

#: Matrices with a side of at most this are multiplied directly.
LEAF = 32
LEAST, LAST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices from seven half-sized ones; exact wherever it fits 64 bits."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        most = [max(abs(int(x.max())), abs(int(x.min()))) if x.size else 0 for x in (a, b)]
        if most[0] * most[1] * a.shape[1] < 2**53:  # whole numbers of this size are exact in floating point too
            return (a.astype(float) @ b.astype(float)).astype(np.int64)
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a, b = (np.pad(x, [(0, n % 2) for n in x.shape]) for x in (a, b))
    m, d, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :d], a[:m, d:], a[m:, :d], a[m:, d:]
    b11, b12, b21, b22 = b[:d, :n], b[:d, n:], b[d:, :n], b[d:, n:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * m, 2 * n), np.int64)
    out[:m, :n], out[:m, n:] = p1 + p4 - p5 + p7, p3 + p5
    out[m:, :n], out[m:, n:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:rows, :columns]


class Heaps:
    """The k best (score, id) of each of ``n`` questions: higher scores first, ties to the smaller id."""

    def __init__(self, n: int, k: int):
        self.score = np.full((n, k), LEAST)
        self.id = np.full((n, k), LAST)
        self.filled = np.zeros(n, np.int64)

    def improves(self, at: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which of these entries would enter their heap now."""
        worst = self.score[at, -1]
        return (score > worst) | ((score == worst) & (ids < self.id[at, -1])) | (self.filled[at] < self.score.shape[1])

    def add(self, at: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(at):
            return
        k = self.score.shape[1]
        touched = np.unique(at)
        held = np.arange(k) < self.filled[touched][:, None]
        at = np.concatenate((np.repeat(touched, self.filled[touched]), at))
        score = np.concatenate((self.score[touched][held], score))
        ids = np.concatenate((self.id[touched][held], ids))
        order = np.lexsort((ids, ~score, at))  # ~x falls as x rises and never overflows
        at, score, ids = at[order], score[order], ids[order]
        begins = np.flatnonzero(np.diff(at, prepend=-1))
        rank = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
        kept = rank < k
        self.score[at[kept], rank[kept]], self.id[at[kept], rank[kept]] = score[kept], ids[kept]
        self.filled[touched] = np.minimum(np.diff(np.append(begins, len(at))), k)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, rank = np.nonzero(np.arange(self.score.shape[1]) < self.filled[:, None])
        return at, self.id[at, rank], self.score[at, rank]


def tiles(anchors: int, rows: int, most: int = 1024) -> Iterator[tuple[slice, slice]]:
    """Tiles of anchors and rows; the first rows come in narrow ones, which gives the heaps a bound early."""
    begin, width = 0, 64
    while begin < rows:
        for a in range(0, anchors, most):
            yield slice(a, a + most), slice(begin, begin + width)
        begin, width = begin + width, min(2 * width, 4 * most)


class Anchors:
    """Anchors of one vector length, in ascending order of label."""

    def __init__(self, rows: list[tuple]):
        rows = sorted(rows, key=lambda r: r[1])
        self.id = np.array([r[0] for r in rows], np.int64)
        self.label = np.array([r[1] for r in rows], np.int64)
        self.vector = np.array([r[2] for r in rows], np.int64).reshape(len(rows), -1)
        # The scores of each anchor's positives, if known; missing ones allow nothing.
        positives = [r[3] or [] for r in rows]
        self.positives = max(map(len, positives), default=0)
        self.upper = np.full((len(rows), self.positives), LEAST)
        for i, own in enumerate(positives):
            self.upper[i, :len(own)] = own


def find_positives(anchors: Anchors, heaps: Heaps, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Add rows of the anchors' own labels to one heap per anchor."""
    for label in np.intersect1d(anchors.label, labels):
        first, end = np.searchsorted(anchors.label, [label, label + 1])
        own = np.flatnonzero(labels == label)
        for a, r in tiles(end - first, len(own)):
            score = multiply(anchors.vector[first:end][a], vectors[own[r]].T)
            at, column = np.nonzero(score >= heaps.score[first:end][a][:, -1:])
            score, found, at = score[at, column], ids[own[r]][column], at + first + a.start
            good = (anchors.id[at] != found) & heaps.improves(at, score, found)
            heaps.add(at[good], score[good], found[good])


def find_negatives(anchors: Anchors, heaps: Heaps, percent: int, ids: np.ndarray, labels: np.ndarray,
                   vectors: np.ndarray) -> None:
    """Add rows of other labels to one heap per anchor and positive, if they score within its window."""
    whole, part = np.divmod(anchors.upper, 100)
    lower = whole * percent + -(-part * percent // 100)  # percent/100 of the positive's score, rounded up
    for a, r in tiles(len(anchors.id), len(ids)):
        score = multiply(anchors.vector[a], vectors[r].T)
        for p in range(anchors.positives):
            own = np.arange(len(anchors.id))[a] * anchors.positives + p
            least = np.maximum(lower[a, p], heaps.score[own, -1])
            at, column = np.nonzero((score >= least[:, None]) & (score <= anchors.upper[a, p][:, None]))
            value, found, heap = score[at, column], ids[r][column], own[at]
            good = (anchors.label[a][at] != labels[r][column]) & (anchors.id[a][at] != found)
            good &= heaps.improves(heap, value, found)
            heaps.add(heap[good], value[good], found[good])


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "vector", label: str = "label",
    positives: int = 5, negatives: int = 5, percent: int = 80, block: int = 16_384,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` scoring slightly lower.

    The score is the inner product of the whole-number vectors and must fit 64
    bits.  An anchor's positives are the rows of its label with the highest
    scores; negatives have another label and at least ``percent`` per cent of
    the positive's score, and never more than it.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores.

    Ties go to the smaller key.  An anchor's own key never answers it; rows that
    repeat a key answer repeatedly, and an anchor that repeats one counts once
    (its smallest label and vector).  Rows with a null key, label or vector take
    no part, nor do vectors of another length than the anchor's.  Other columns
    are left out.  An anchor without positives, or a window without rows, gives
    no rows.  ``block`` bounds the anchors that are with the tasks at one time.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                         F.col(vector).cast("array<long>").alias("vector"))
        return rows.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")

    rows = usable(vectors)
    asked = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    blocks = max(1, -(-asked.count() // block))
    spark, results = vectors.sparkSession, None
    for b in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b)
        heaps, shared = _ask(rows, part.withColumn("scores", F.lit(None).cast("array<long>")), positives)
        best = stage(_merged(heaps, positives).select("anchor_id", "rank", "id", "score"), "positives")
        shared.unpersist()
        known = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("p"))
        part = part.join(known, part["id"] == known["anchor_id"]).select("id", "label", "vector", F.col("p.score").alias("scores"))
        heaps, shared = _ask(rows, part, negatives, percent)
        names = best.select("anchor_id", F.col("rank").alias("positive"), F.col("id").alias("positive_id"),
                            F.col("score").alias("positive_score"))
        found = stage(_merged(heaps, negatives).join(names, ["anchor_id", "positive"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives")
        shared.unpersist()
        results = found if results is None else results.unionByName(found)
    return results


def _merged(heaps: DataFrame, k: int) -> DataFrame:
    """The best ``k`` over the heaps of all tasks."""
    order = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "id")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _ask(rows: DataFrame, anchors: DataFrame, k: int, percent: int | None = None) -> tuple[DataFrame, Broadcast]:
    """Each task's heaps: the anchors' positives, or with ``percent`` the negatives of each of their positives.

    Also returns what was sent to the tasks, to be freed once the heaps are stored.
    """
    table: dict[int, list] = {}
    for i, own_label, v, scores in zip(*(c.to_pylist() for c in anchors.toArrow().columns)):
        table.setdefault(len(v), []).append((i, own_label, v, scores))
    shared = rows.sparkSession.sparkContext.broadcast({d: Anchors(a) for d, a in table.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        heaps = {d: Heaps(len(a.id) * (a.positives if percent else 1), k) for d, a in asked.items()}
        for batch in batches:
            ids, labels, column = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
            size = column.value_lengths().to_numpy()
            begins, values = np.cumsum(size) - size, column.flatten().to_numpy()
            for d in set(size.tolist()) & asked.keys():
                own = np.flatnonzero(size == d)
                given = ids[own], labels[own], values[begins[own][:, None] + np.arange(d)]
                if percent is None:
                    find_positives(asked[d], heaps[d], *given)
                else:
                    find_negatives(asked[d], heaps[d], percent, *given)
        for d, heap in heaps.items():
            at, ids, score = heap.entries()
            per_anchor = asked[d].positives if percent else 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(asked[d].id[at // per_anchor]), pa.array((at % per_anchor + 1).astype(np.int32)), pa.array(ids),
                 pa.array(score)], names=["anchor_id", "positive", "id", "score"])

    return rows.mapInArrow(run, "anchor_id long, positive int, id long, score long"), shared
