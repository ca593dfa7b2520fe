"""Token counts and packing against the tokenizer library itself."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerspark.llm import packing, queries, token_counts
from ledgerspark.llm.wordpieces import load_tokenizer, word_pieces

# Made-up texts with odd spaces, case changes, special strings and combining marks.
ODD_TEXTS = [
    None, "", "   ", "\n\n", "It's DON'T  we'll.", "a b c\x1cd\x85e", "İstanbul, İ, ΑΣ. ΑΣ", "été, café!",
    "x<|endoftext|>y <|startoftext|>.", "<|endoftext|", "1,234.5 №5 ½ 漢字かな 👩‍👩‍👧 ***that***", "ed&&& ré### ñ$$$ ß%%% | a|b|",
    " ́combining first", "ﬁne ŉ Ǆ ǅ", "tab\tin\rword\x0bhere", "﻿bom​zero",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_lookup_equals_the_tokenizer(tokenizer_file, spark, tiny_dir):
    whole = load_tokenizer(tokenizer_file)
    texts = [r.text for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()]
    for text in [*ODD_TEXTS, *texts]:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert list(np.frombuffer(word_pieces(tokenizer_file).encode(text or ""), "<u4")) == ids, text


def test_chunked_counts_equal_whole_counts(tokenizer_file, spark, tiny_dir):
    whole = load_tokenizer(tokenizer_file)
    text = " ".join(r.text or "" for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").limit(20).collect())
    # Made up: a run without any space that is longer than several chunks.
    unbroken = text[:3000] + " " + "ab1," * 900 + " " + text[:2500]
    for t in (text[:20_000], unbroken, "ab1," * 1500, " " * 5000 + "end", text[:1001]):
        expected = len(whole.encode(t, add_special_tokens=False).ids)
        for chunk, overlap in ((1000, 50), (700, 1), (997, 2000)):
            assert token_counts.count_in_chunks(t, whole, chunk, overlap) == expected


def test_count_columns_and_odd_rows(spark, tokenizer_file):
    whole = load_tokenizer(tokenizer_file)
    rows = [(i if i else None, t, 7) for i, t in enumerate([*ODD_TEXTS, ODD_TEXTS[4]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_TOKENS int")
    got = token_counts.count_tokens(docs, limit=5)
    assert got.columns == ["doc_id", "text", "n_bytes", "n_tokens", "over_limit"]
    for r in got.collect():
        n = len(whole.encode(r.text or "", add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((r.text or "").encode()), n, n > 5)
    assert token_counts.count_tokens(docs.limit(0)).count() == 0


def test_packing_is_gapless_and_whole(spark, tiny_dir, tokenizer_file):
    whole = load_tokenizer(tokenizer_file)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, tiny_dir).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    assert pieces.keys() == docs.keys()
    for key, own in pieces.items():
        ids = np.array([*whole.encode(docs[key] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    used = 0
    for own in windows.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
        used += at
    assert used > 0.97 * 2048 * (len(windows) - 1)


def test_best_fit_takes_the_tightest_room():
    sequence, offset, used = packing.best_fit(np.array([6, 5, 4, 3, 2, 10]), 10)
    assert used == 3
    assert sequence.tolist() == [1, 2, 1, 2, 2, 0] and offset.tolist() == [0, 0, 6, 5, 8, 0]


def test_packing_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, "same"), (1, "same"), (2, "")], "doc_id long, text string")
    got = packing.pack_documents(docs.coalesce(1), size=8).collect()
    assert sorted((r.doc_id or 0, r.length) for r in got)[0] == (0, 1) and len(got) == 4
    assert packing.pack_documents(docs.limit(0)).count() == 0
