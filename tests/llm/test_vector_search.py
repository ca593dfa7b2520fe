"""Largest inner products against multiplying everything."""

from __future__ import annotations

import numpy as np

from ledgerspark.llm import queries
from ledgerspark.llm.vector_search import Best, largest_products, search


def multiply_all(rows, k=5):
    """rows: (id, vector); queries are the ids divisible by 50."""
    rows = [(i, np.floor(np.array(v, float) * 256)) for i, v in rows if i is not None and v is not None
            and all(x is not None and np.isfinite(x) for x in v)]
    for i, v in rows:
        if i % 50 == 0:
            scores = sorted((-int(v @ w), j) for j, w in rows if j != i and len(w) == len(v))
            for rank, (s, j) in enumerate(scores[:k], 1):
                yield i, rank, j, -s


def test_table_against_multiplying_all(spark, data_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()]
    assert sorted(map(tuple, queries.nearest_vectors(spark, data_dir).collect())) == sorted(multiply_all(rows))


def test_lengths_ties_and_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(3)
    near = rng.normal(size=6)
    rows = [(i, (near + rng.normal(size=6) * 0.05) * rng.choice([0.01, 1, 30])) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 900)]  # one vector many times
    rows += [(i, rng.normal(size=6) * 5) for i in range(900, 1500)]
    rows = [(i, [float(x) for x in v]) for i, v in rows]
    rows += [(1500, None), (1550, [1.0, None, 2.0, 0.0, 0.0, 1.0]), (1600, [float("nan")] * 6), (1650, [float("inf")] * 6),
             (None, [9.0] * 6), (1700, [0.0] * 6), (1750, [1.0, 2.0]), (1751, [1.0, 2.0]), (1800, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, queries.nearest_vectors(spark, str(tmp_path)).collect())) == sorted(multiply_all(rows))
    vectors = table.selectExpr("vec_id", "embedding as vector")
    assert largest_products(vectors.limit(0), vectors.limit(0)).count() == 0
    asked = vectors.where("vec_id % 10 = 0")
    whole, blocks = (largest_products(vectors, asked, block=n).collect() for n in (4096, 20))
    assert sorted(whole) == sorted(blocks)


def test_groups_in_any_order_agree():
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(3000, 4)) * rng.lognormal(0, 1.5, (3000, 1)) * 50)
    ids, asked = np.arange(3000), np.arange(0, 3000, 40)
    best = Best(len(asked), 3)
    for part in np.array_split(rng.permutation(3000), 7):
        search(vectors[part], ids[part], vectors[asked], asked, best, rows=64)
    for q, i in enumerate(asked):
        product = vectors @ vectors[i]
        product[i] = -np.inf
        assert best.ids[best.rows[0] == q].tolist() == np.lexsort((ids, -product))[:3].tolist()
