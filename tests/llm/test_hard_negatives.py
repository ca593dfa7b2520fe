"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np

from ledgerspark.llm import queries
from ledgerspark.llm.hard_negatives import Heaps, mine_hard_negatives, multiply


def test_product_equals_plain_multiplication():
    rng = np.random.default_rng(3)
    for m, d, n in ((1, 1, 1), (33, 65, 40), (70, 64, 129), (100, 37, 99), (64, 0, 64)):
        for size in (10, 2**28):  # the second does not fit a double
            a, b = rng.integers(-size, size, (m, d)), rng.integers(-size, size, (d, n))
            assert (multiply(a, b) == a.astype(object) @ b.astype(object)).all() if d else not multiply(a, b).any()


def test_heaps_merge_in_any_order():
    rng = random.Random(1)
    entries = [(rng.randrange(3), rng.choice([-5, 0, 7, np.iinfo(np.int64).min]), i) for i in range(60)]
    expected = {q: sorted(((s, i) for a, s, i in entries if a == q), key=lambda e: (-e[0], e[1]))[:4] for q in range(3)}
    for _ in range(5):
        rng.shuffle(entries)
        heaps = Heaps(3, 4)
        for part in (entries[:2], entries[2:30], entries[30:]):
            heaps.add(*(np.array(c, np.int64) for c in zip(*part)))
        got = {q: [] for q in range(3)}
        for q, i, s in zip(*(x.tolist() for x in heaps.entries())):
            got[q].append((s, i))
        assert got == expected


def plain_search(rows, anchors, positives=5, negatives=5, percent=80):
    out = []
    for a, label, v in anchors:
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, own) for i, own, w in rows if i != a and len(w) == len(v))
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            window = [(-n, j) for n, j, own in scored if own != label and -percent * p <= -100 * n <= -100 * p][:negatives]
            out += [(a, i, r, j, -p, n) for r, (n, j) in enumerate(window, 1)]
    return sorted(out)


def test_ties_nulls_and_odd_vectors(spark):
    rng = random.Random(2)
    # Made-up rows with many ties, a row that repeats, another vector length, and nulls of every kind.
    rows = [(i, rng.randrange(3), [rng.randint(-2, 3) for _ in range(3)]) for i in range(300)]
    rows += [(301, 0, [3, 3, 3]), (301, 0, [3, 3, 3]), (302, 1, [1]), (303, 1, [2]), (304, 2, [2]), (305, 0, [])]
    odd = [(None, 1, [1, 1, 1]), (306, None, [1, 1, 1]), (307, 1, None), (308, 1, [1, None, 1])]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, vector array<long>, id string").repartition(5)
    asked = df.where("vec_id % 10 = 1 or vec_id > 300 or vec_id is null")
    expected = plain_search(rows, [r for r in dict((r[0], r) for r in rows).values() if r[0] % 10 == 1 or r[0] > 300])
    for block in (16_384, 9):
        assert sorted(map(tuple, mine_hard_negatives(df, asked, block=block).collect())) == expected
    assert mine_hard_negatives(df.limit(0), asked).count() == 0
    assert mine_hard_negatives(df, asked.limit(0)).count() == 0


def test_query_over_the_whole_table(spark, data_dir):
    rows = []
    for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").collect():
        v = r.embedding
        if r.label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            rows.append((r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in v]))
    got = queries.hard_negatives_of_vectors(spark, data_dir)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain_search(rows, [r for r in rows if r[0] % 100 == 0])
