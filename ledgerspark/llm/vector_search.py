"""Exact search for the largest inner products.

Each task groups its vectors by length.  Going from the longest group down, a
query's k-th best product so far, over the lengths of the query and the group,
is the least cosine that can still matter there.  Past 1 the rest is skipped;
where it is high, the query's strongest coordinate bounds which vectors can
reach it; else only too short vectors are left out.  What remains is multiplied.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: From this cosine on, one coordinate leaves few enough vectors to look at them query by query.
COORDINATE_COSINE = 0.9


class Best:
    """The k best products of every query so far: higher first, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.rows = np.zeros((2, 0))  # query and product
        self.ids = np.zeros(0, np.int64)
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, product: np.ndarray, ids: np.ndarray) -> None:
        query = np.concatenate((self.rows[0], query))
        product = np.concatenate((self.rows[1], product))
        ids = np.concatenate((self.ids, ids))
        order = np.lexsort((ids, -product, query))
        query, product, ids = query[order], product[order], ids[order]
        begins = np.flatnonzero(np.diff(query, prepend=-1))
        rank = np.arange(len(query)) - np.repeat(begins, np.diff(np.append(begins, len(query))))
        kept = rank < self.k
        last = rank == self.k - 1
        self.least[query[last].astype(int)] = product[last]
        self.rows, self.ids = np.stack((query[kept], product[kept])), ids[kept]


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, best: Best, rows: int = 1024) -> None:
    """Bring ``best`` up to date with ``vectors``."""
    length, query_length = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    order = np.argsort(-length, kind="stable")
    vectors, ids, length = vectors[order], ids[order], length[order]
    begin = 0
    while begin < len(vectors):
        top = length[begin]
        end = min(begin + rows, int(np.searchsorted(-length, -0.9 * top, "right")))
        group, group_ids = vectors[begin:end], ids[begin:end]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(best.least / (query_length * top), nan=-1, posinf=2, neginf=-1)
        # A hair below the bound, so that rounding never drops a tie.
        focused = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1 + 1e-9))
        for q in focused.tolist():
            strongest = int(np.argmax(np.abs(queries[q])))
            own, c = queries[q, strongest] / query_length[q], min(1.0, cosine[q] - 1e-9)
            spread = np.sqrt((1 - c * c) * max(0.0, 1 - own * own)) + 1e-6
            share = group[:, strongest] / np.maximum(length[begin:end], 1e-300)
            reach = share * np.sign(own) >= abs(own) * c - spread
            near = np.flatnonzero(reach & (group_ids != query_ids[q]))
            product = group[near] @ queries[q]
            good = product >= best.least[q]
            best.add(np.full(good.sum(), q), product[good], group_ids[near[good]])
        wide = np.flatnonzero(cosine < COORDINATE_COSINE)
        if len(wide):
            with np.errstate(divide="ignore", invalid="ignore"):
                needed = np.nan_to_num((best.least[wide] / query_length[wide]).min(), nan=-np.inf)
            long_enough = length[begin:end] >= needed * (1 - 1e-9)
            near, near_ids = group[long_enough], group_ids[long_enough]
            product = queries[wide] @ near.T
            product[query_ids[wide][:, None] == near_ids[None, :]] = -np.inf
            floor = best.least[wide]
            if near.shape[0] > best.k:
                floor = np.maximum(floor, np.partition(product, -best.k, axis=1)[:, -best.k])
            at, column = np.nonzero((product >= floor[:, None]) & (product > -np.inf))
            best.add(wide[at], product[at, column], near_ids[column])
        begin = end


def usable(vector: Column) -> Column:
    """True for vectors that are there and hold only finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite


def largest_products(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "vector", k: int = 5, block: int = 4_096,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, the key and ``score`` (double, exact
    for whole numbers up to 2**53).  A query's own id never answers it, ties go
    to the smaller id, and repeated rows answer repeatedly.  Only vectors of the
    query's dimension are compared; rows with a null key or an unusable vector
    take no part.  Queries are sent to all tasks in blocks of about ``block``.
    """
    vectors = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(key, vector)
    queries = queries.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(key, vector).dropDuplicates([key])
    blocks = max(1, -(-queries.count() // block))
    found = None
    for b in range(blocks):
        part = queries.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == b) if blocks > 1 else queries
        table = part.toArrow()
        asked = defaultdict(list)
        for i, v in zip(table[key].to_pylist(), table[vector].to_pylist()):
            asked[len(v)].append((i, v))
        shared = vectors.sparkSession.sparkContext.broadcast(dict(asked))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query = {d: (np.array([v for _, v in a], float).reshape(len(a), d), np.array([i for i, _ in a], np.int64))
                     for d, a in shared.value.items()}
            best = {d: Best(len(i), k) for d, (_, i) in query.items()}
            for batch in batches:
                column, ids = batch.column(vector), batch.column(key).to_numpy()
                size = column.value_lengths().to_numpy()
                begins = np.cumsum(size) - size
                values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
                for d in set(size.tolist()) & query.keys():
                    own = np.flatnonzero(size == d)
                    search(values[begins[own][:, None] + np.arange(d)], ids[own], *query[d], best[d])
            for d, b in best.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[d][1][b.rows[0].astype(int)]), pa.array(b.ids), pa.array(b.rows[1])],
                    names=["query_id", key, "score"],
                )

        local = vectors.mapInArrow(run, f"query_id long, `{key}` long, score double")
        found = local if found is None else found.union(local)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
