"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerspark.llm import queries
from ledgerspark.llm.collocations import TILE, count_pairs, mine_collocations

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least=100, longest=5, top=2000):
    n, f = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and candidates[p[i:j]] <= a}
        found = []
        for p, a in candidates.items():
            if p not in inside:
                cuts = [(1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (s, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -s))
    return sorted(out)


def test_pairs_in_tiles_equal_plain_counts():
    rng = np.random.default_rng(4)
    # Made up so that some tiles are crowded and most symbols are rare.
    numbers = np.concatenate((rng.integers(0, TILE * 2, 900_000), rng.integers(0, 50_000, 100_000))).astype(np.uint64)
    left, right = numbers, rng.permutation(numbers)
    got = {(a, b): n for a, b, n in zip(*(x.tolist() for x in count_pairs(left, right)))}
    assert got == Counter(zip(left.tolist(), right.tolist()))
    assert all(len(x) == 0 for x in count_pairs(left[:0], right[:0]))


def test_odd_texts(spark):
    rng = random.Random(6)
    vocabulary = ["New", "york", "new", "city", "Éa", "éa", "x\tb", "a\x00", "漢字", "of", "the"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", "\n", "\r\n", "?!", ";", "\x1c"]
    # Made-up texts over few words, with nulls, empty texts, a repeated row and clashing columns.
    rows = [(rng.choice(["en", "fr", None, "und", ""]), "".join(w + rng.choice(marks) for w in rng.choices(vocabulary, k=rng.randint(0, 60))))
            for _ in range(300)]
    rows += [("en", None), (None, None), ("en", ""), ("de", "in New york city")] + [("en", "in New york city of the")] * 40
    docs = spark.createDataFrame([(*r, "z", 1) for r in rows], "lang string, text string, phrase string, count int").repartition(4)
    for least, longest, top in ((5, 5, 2000), (2, 3, 7), (30, 2, 3)):
        expected = plain_collocations(rows, least, longest, top)
        assert expected
        for chunk, bits in ((16_000_000, 28), (500, 15)):
            got = mine_collocations(docs, least=least, longest=longest, top=top, chunk=chunk, table_bits=bits)
            assert sorted(map(tuple, got.collect())) == expected
    assert mine_collocations(docs.limit(0)).count() == 0
    assert mine_collocations(docs, least=10**6).count() == 0


def test_query_over_the_whole_table(spark, data_dir):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text").collect()]
    got = queries.phrase_collocations(spark, data_dir)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows)
