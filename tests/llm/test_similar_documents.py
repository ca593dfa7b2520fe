"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re

from ledgerspark.llm import queries
from ledgerspark.llm.components import connected
from ledgerspark.llm.similar_documents import group_similar


def compare_all(rows, words=3, percent=90):
    sets = {}
    for key, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    root = {k: k for k in sets}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets, key=lambda k: len(sets[k]))
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if len(sets[a]) * 100 < percent * len(sets[b]):
                break
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return sorted((k, len(s), top(k)) for k, s in sets.items())


def edited_copies(n=150, seed=4):
    """Made-up texts: one long base with a few words changed in each copy, so that only some pairs are close."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10_000)}" for _ in range(300)]
    for i in range(n):
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(300)] = f"x{rng.randrange(10**6)}"
        yield i, " ".join(words)


def test_table_against_all_pairs(spark, data_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    expected = compare_all(rows)
    assert len({c for _, _, c in expected}) < len(rows)
    assert sorted(map(tuple, queries.similar_documents(spark, data_dir).collect())) == expected


def test_edited_copies_and_odd_rows_in_any_blocks(spark):
    rows = [*edited_copies(), (900, None), (901, ""), (902, "one"), (903, "ONE\n"), (904, "one two"), (905, " \t"),
            (906, "ab " * 5000), (907, "ab ab ab"), (908, "É b c"), (909, "é b c"), (910, "z" * 9000), (911, "z" * 9001)]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_shingles", "2 as root")
    expected = compare_all(rows)
    for block in (500_000, 7_000):
        got = group_similar(table, words=3, percent=90, block_tokens=block)
        assert sorted(map(tuple, got.collect())) == expected
    keyless = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in group_similar(keyless).collect()) == [(0, None), (5, 5), (5, 5)]
    assert group_similar(table.limit(0)).count() == 0


def test_few_long_documents_in_many_blocks(spark):
    base = [f"w{i}" for i in range(3000)]
    rows = [(1, " ".join(base)), (2, " ".join([*base[:-5], "x"])), (3, " ".join(base[::-1]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (4_000, 500):  # some blocks hold no document
        got = group_similar(table, words=3, percent=90, block_tokens=block)
        assert sorted(map(tuple, got.collect())) == compare_all(rows)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(10, 200)] + [(500, 300), (300, 400), (7, 7)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 201)}, 300: 300, 400: 300, 500: 300}
