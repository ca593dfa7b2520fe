"""Benchmark passages against a plain search, and the phrase index against direct counting."""

from __future__ import annotations

import hashlib

import numpy as np

from ledgerspark.llm import queries
from ledgerspark.llm.decontamination import find_benchmark_text, words_of
from ledgerspark.llm.suffixes import PhraseIndex, suffix_array


def plain_search(docs, items, size=13):
    windows = {}
    for item, text in items:
        words = tuple(words_of(text))
        for i in range(max(1, len(words) - size + 1)) if words else ():
            windows.setdefault(words[i:i + size], set()).add(str(item))
    lengths = {len(w) for w in windows}
    for key, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= own
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        yield key, len(words), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(words)


def test_suffix_order_and_phrase_search():
    rng = np.random.default_rng(1)
    for symbols in (rng.integers(0, 4, 400), np.zeros(50, int), np.tile([1, 2, 1], 40), np.array([3])):
        text = symbols.tolist()
        assert suffix_array(symbols).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        index = PhraseIndex(symbols)
        for n in (1, 2, 5):
            phrases = rng.integers(0, 5, (30, n))
            low, high = index.search(phrases)
            for p, a, b in zip(phrases.tolist(), low, high):
                where = [i for i in range(len(text)) if text[i:i + n] == p]
                assert sorted(index.locate(np.arange(a, b)).tolist()) == where


def test_table_against_plain_search(spark, data_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()]
    expected = sorted(plain_search(docs, items))
    assert any(r[5] for r in expected)
    assert sorted(tuple(r) for r in queries.benchmark_contamination(spark, data_dir).collect()) == expected


def test_odd_rows_and_several_passes(spark):
    # Made-up items: a short one, a repeated one, one without words, one without id.
    items = [(1, "Alpha beta-gamma"), (2, "alpha BETA gamma"), (3, "..."), (None, "delta"), (4, None), (10, "é x y")]
    docs = [(1, "say alpha, beta gamma alpha beta"), (1, "say alpha, beta gamma alpha beta"), (None, None), (3, ""),
            (4, "É x y é X-Y"), (5, "alpha beta gamma " * 3000), (6, "delta")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'kept' as other", "1 as Items")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (20_000_000, 10):
        got = find_benchmark_text(table, benchmark, block_chars=block)
        assert got.columns == ["doc_id", "text", "other", "n_words", "hits", "items"]
        rows = {r.doc_id: r for r in got.collect()}
        assert rows[1].hits == [(1, 4)] and rows[1]["items"] == ["1", "2"]
        assert rows[4].hits == [(3, 6)] and rows[5].hits == [(0, 9000)]
        assert rows[None].n_words == 0 and rows[3].hits == [] and rows[6].hits == []
        assert got.count() == 7
    assert find_benchmark_text(table, benchmark.limit(0)).where("size(hits) > 0").count() == 0
    assert find_benchmark_text(table.limit(0), benchmark).count() == 0
