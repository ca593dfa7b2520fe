"""Packing by matching large pieces, against the tokenizer library and a plain search."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerspark.llm import queries
from ledgerspark.llm.large_item_packing import ByteTokens, match_large, pack_by_matching, pack_lengths


@pytest.fixture(scope="module")
def tokens():
    return ByteTokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


# Made-up texts with special strings, odd spaces, contractions and scripts.
ODD_TEXTS = [
    "", " ", "\n\n  x", "It's they'LL  we've", "a<|endoftext|> b<|endoftext|>", "<|endoftext|", "漢字 ½ №5 👩‍👩‍👧", "tab\t\tend ",
    "x\r\n\x1c\x85 y", "1,234.5 --- ***", "é é ŉ", " " * 3_000_000 + "end",
]


def test_ids_equal_the_tokenizer(tokens, spark, tiny_dir):
    texts = [r.text or "" for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("text").collect()]
    for text in [*ODD_TEXTS, *texts]:
        ids = tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert list(np.frombuffer(tokens.encode(text), "<u4")) == ids, text[:100]


def fewest_pairs(lengths: list[int], size: int) -> int:
    """Fewest sequences for large pieces, by trying every set of pairs."""
    if not lengths:
        return 0
    rest = lengths[1:]
    tries = [rest] + [rest[:i] + rest[i + 1:] for i, n in enumerate(rest) if n + lengths[0] <= size]
    return 1 + min(fewest_pairs(t, size) for t in tries)


def test_matching_is_the_best_possible():
    rng = random.Random(5)
    for _ in range(300):
        lengths = sorted(rng.randint(34, 100) for _ in range(rng.randint(0, 8)))
        pairs = match_large(lengths, 100)
        assert sorted(i for i in itertools.chain(*pairs) if i is not None) == list(range(len(lengths)))
        assert all(b is None or lengths[a] + lengths[b] <= 100 for a, b in pairs)
        assert len(pairs) == fewest_pairs(lengths, 100)


def test_small_pieces_take_the_tightest_gap():
    sequence, offset, used = pack_lengths(np.array([60, 70, 35, 5, 30, 10]), 100)
    assert used == 3 or used == 2
    assert sequence[0] == sequence[2] and sequence[3] == sequence[0]  # 60 + 35 + 5
    assert sequence[1] == sequence[4] and offset[4] == 70  # 70 + 30
    assert used == 3 and sequence[5] not in (sequence[0], sequence[1])


def check_pieces(rows, texts, tokens, size, end_id):
    """Every id in one piece, pieces cut as promised, sequences gapless; returns the number of sequences."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts.keys()
    for key, own in pieces.items():
        ids = np.array([*tokens.tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, end_id], "<u4")
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and len(own) == -(-len(ids) // size)
        at = 0
        for r in own:
            assert r.start == at and (r.length == size or r.piece == 0)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size
    return len(sequences)


def test_whole_table_is_packed_tightly(spark, tiny_dir, tokens):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    rows = queries.matched_packing(spark, tiny_dir).collect()
    n = check_pieces(rows, texts, tokens, 1024, 2)
    # No packing can do with fewer than the tokens need.
    assert n <= 1.03 * -(-sum(r.length for r in rows) // 1024) + 1


def test_odd_rows(spark):
    # Made-up rows: a null key and text, a repeated row, an empty text, and a column named like a new one.
    docs = spark.createDataFrame(
        [(None, None, 1), (1, "same words", 1), (1, "same words", 1), (2, "", 1)], "doc_id long, text string, piece int"
    )
    got = pack_by_matching(docs.coalesce(1), size=2).collect()
    assert sorted((r.doc_id or 0, r.piece, r.length) for r in got) == [
        (0, 0, 1), (1, 0, 1), (1, 0, 1), (1, 1, 2), (1, 1, 2), (2, 0, 1)]
    assert pack_by_matching(docs.limit(0)).count() == 0
