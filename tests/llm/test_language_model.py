"""Word statistics against plain counting, and the suffix tree on held-out documents."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import language_model, queries
from ledgerspark.llm.language_model import score_documents
from ledgerspark.llm.word_hashes import hashed_words
from ledgerspark.sources.tables import work_dir


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scores(docs):
    held = {k: zlib.crc32(str(k).encode()) % 5 == 1 for k, _ in docs}
    seen = Counter(w for k, t in docs if not held[k] for w in [*words_of(t), None])
    n, v = sum(seen.values()), len(seen)
    for k, t in docs:
        tokens = [*words_of(t), None]
        yield k, held[k], len(tokens), sum(w in seen for w in tokens), n, sum(
            math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)


def test_table_against_plain_counts(spark, data_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    got = sorted(map(tuple, queries.language_model_scores(spark, data_dir).collect()))
    expected = sorted(plain_scores(docs))
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    assert [g[5] for g in got] == pytest.approx([e[5] for e in expected], rel=1e-9)
    # On documents it has not seen, the tree is less surprised than the word counts.
    held = [g for g in got if g[1]]
    assert sum(g[6] for g in held) > sum(g[5] for g in held)


def test_odd_rows_and_rare_words(spark):
    rows = [(1, None), (2, ""), (3, "A a\tb"), (3, "A a\tb"), (None, "c"), (5, "é" * 3000 + " x"), (6, "zz " * 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'k' as other", "1 as score")
    for known in (400_000, 1):
        got = score_documents(docs, F.col("doc_id") != 6, known_words=known)
        assert got.columns == ["doc_id", "other", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        out = {r.doc_id: r for r in got.collect()}
        assert [out[k].n_tokens for k in (1, 2, 3, None, 5, 6)] == [1, 1, 4, 2, 3, 4001]
        assert [out[k].n_known for k in (1, 3, None, 6)] == [1, 4, 1, 1] and out[1].train_tokens == 13
        assert all(math.isfinite(r.score) and r.score < 0 for r in out.values()) and got.count() == 7
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_rare_values_join_in_parts_and_counts_are_removed(spark, data_dir, monkeypatch):
    work = Path(work_dir(spark))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    whole = {r.doc_id: r for r in score_documents(docs, F.lit(True), known_words=100).collect()}
    monkeypatch.setattr(language_model, "PART_WORDS", 100_000)
    parts = score_documents(docs, F.lit(True), known_words=100).collect()
    assert len(list((work / "rare-words").iterdir())) > 1
    assert not list((work / "suffix-tree").iterdir())
    assert len(parts) == len(whole) and all(r.n_known == whole[r.doc_id].n_known for r in parts)
    assert [r.score for r in parts] == pytest.approx([whole[r.doc_id].score for r in parts], rel=1e-9)


def test_word_lists_are_gone_before_rare_words_are_looked_up(spark, monkeypatch):
    work, left, look_up = Path(work_dir(spark)), [], language_model.sum_looked_up

    def watched(*args):
        left.extend([*(work / "word-lists").iterdir()])
        return look_up(*args)

    monkeypatch.setattr(language_model, "sum_looked_up", watched)
    docs = spark.createDataFrame([(1, "a b"), (2, "b c")], "doc_id long, text string")
    assert {r.doc_id: r.n_known for r in score_documents(docs, F.lit(True), known_words=1).collect()} == {1: 3, 2: 3}
    assert (work / "word-lists").exists() and not left


def test_dealt_numbers_come_back():
    rng = np.random.default_rng(7)
    bucket, row = np.sort(rng.integers(0, 5, 1000)), rng.integers(0, 2**40, 1000)
    table = pa.Table.from_batches(language_model.deal(bucket, {"h": row.view(np.uint64), "row": row}, most=300))
    for got in language_model.dealt(table, "h", "row"):
        assert got.tolist() == row.tolist()


def test_look_ups_in_buckets_against_plain_sums(spark):
    rng = np.random.default_rng(5)
    hashes = rng.integers(-2**63, 2**63 - 1, 300)
    asked = {k << 11: [int(h) for h in rng.choice(hashes, rng.integers(0, 40))] for k in range(50)}
    values = {int(h): (float(i), i % 2, -0.5 * i) for i, h in enumerate(hashes[:200])}
    rows = spark.createDataFrame([*asked.items()], "_row long, h array<long>").repartition(3)
    told = spark.createDataFrame([(h, *v) for h, v in values.items()], "h long, base double, known int, gain double")
    for buckets in (1, 7):
        got = {r._row: r[1:] for r in language_model.sum_looked_up(rows, told, buckets).collect()}
        for row, wanted in asked.items():
            found = [values[h] for h in wanted if h in values]
            assert got.get(row, (0, 0, 0)) == pytest.approx([sum(v[i] for v in found) for i in range(3)])
        assert not any(language_model.sum_looked_up(rows, told.limit(0), buckets).collect())


def test_index_finds_what_a_search_finds():
    rng = np.random.default_rng(6)
    for n in (0, 1, 1000):
        known = np.append(np.sort(rng.integers(0, 2**64 - 1, n, np.uint64)), np.uint64(2**64 - 1))
        hashes = np.concatenate([known, rng.integers(0, 2**64 - 1, 1000, np.uint64)])
        found = language_model.places_in(known, language_model.begins(known), hashes)
        assert found.tolist() == np.searchsorted(known, hashes).tolist()


LENGTHS = [1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 14, 16, 20, 24, 28, 32, 40, 48, 56, 64]


def plain_tree(docs, least_count=20, least_gain=60.0):
    """The suffix tree in plain Python: a function from the words before and a word to its probability."""
    texts = [[None, *words_of(t), None] for t in docs]
    words = Counter(w for t in texts for w in t[1:])
    room = sum(words.values()) + 0.5 * (len(words) + 1)
    states, growing, shorter = {}, {()}, 0

    def probability(before, word, longest=None):
        p = (words[word] + 0.5) / room
        for k in range(1, len(before) + 1 if longest is None else longest + 1):
            if before[-k:] in states:
                n = states[before[-k:]]
                p = (max(0, n[word] - 1) + len(n) * p) / sum(n.values())
        return p

    for length in LENGTHS:
        seen = defaultdict(Counter)
        for t in texts:
            for i in range(length, len(t)):
                if tuple(t[i - shorter:i]) in growing:
                    seen[tuple(t[i - length:i])][t[i]] += 1
        growing, shorter = set(), length
        for context, n in seen.items():
            total = sum(n.values())
            if total < least_count:
                continue
            old = {w: probability(context, w, length - 1) for w in n}
            new = {w: (c - 1 + len(n) * old[w]) / total for w, c in n.items()}
            # A word's only occurrence tells nothing about it.
            if sum(c * math.log(new[w] / old[w] if c > 1 else len(n) / total) for w, c in n.items()) >= least_gain:
                states[context] = n
                old = new
            if -sum(c * math.log(old[w]) for w, c in n.items() if c > 1) >= least_gain:
                growing.add(context)
    assert not growing
    return states, words, probability


def phrases(n=400, seed=3, phrase="six rare words in a row"):
    """Made-up texts: the word after a phrase of rare words depends only on the word in front of the phrase."""
    rng = random.Random(seed)
    for i in range(n):
        noise = [f"n{rng.randrange(300)}" for _ in range(30)]
        first, last = rng.choice([("left", "red"), ("right", "blue")])
        yield i, " ".join([*noise[:15], first, phrase, last, *noise[15:]])


def test_long_contexts_over_real_words_against_plain_tree(spark):
    rows = [*phrases(), (1000, "left six rare words in a row red"), (1001, "left six rare words in a row blue"), (1002, "new words")]
    learned = [t for k, t in rows if k < 1000]
    states, words, probability = plain_tree(learned)
    assert max(map(len, states)) == 7
    for context in [*states][:50]:
        unseen = probability(context, "never seen")
        assert sum(probability(context, w) for w in words) + unseen == pytest.approx(1)
    for known in (400_000, 1):
        got = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 1000, known_words=known).collect()}
        for k, t in [*rows[:5], *rows[-3:]]:
            t = (None, *words_of(t), None)
            assert got[k].score == pytest.approx(sum(math.log10(probability(t[:i], t[i])) for i in range(1, len(t))), rel=1e-9)
        assert got[1000].score > got[1001].score + 1


def test_contexts_beyond_eight_words_against_plain_tree(spark):
    rows = [*phrases(phrase="eleven rare words in a row that always come like this")]
    states, _, probability = plain_tree([t for _, t in rows])
    assert max(map(len, states)) == 12
    got = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()}
    for k, t in rows[:5]:
        t = (None, *words_of(t), None)
        assert got[k] == pytest.approx(sum(math.log10(probability(t[:i], t[i])) for i in range(1, len(t))), rel=1e-9)


def test_word_hashes_do_not_depend_on_place():
    long = "w" * 10_000 + " " + "ab " * 2_000_000 + "W" * 10_000
    h = hashed_words(long)
    assert len(h) == 2_000_002 and h[0] == h[-1] and len(np.unique(h)) == 2
    assert hashed_words("ab")[0] == h[5] and len(hashed_words(" \n")) == 0
