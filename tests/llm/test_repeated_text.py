"""Removed passages against remembering every string."""

from __future__ import annotations

import hashlib
import random

from ledgerspark.llm import queries, repeated_text
from ledgerspark.llm.repeated_text import remove_repeats


def remember_all(docs, size=100):
    seen = set()
    for key, text in sorted(docs):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - size + 1):
            own = raw[i:i + size]
            if own in seen:
                gone[i:i + size] = b"\1" * size
            seen.add(own)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield key, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def test_table_against_remembering_all(spark, data_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    expected = sorted(remember_all(docs))
    assert sum(r[2] > 0 for r in expected) > 10
    assert sorted(map(tuple, queries.repeated_text(spark, data_dir).collect())) == expected


def test_shifted_edited_and_odd_texts(spark):
    rng = random.Random(8)
    base = "".join(rng.choice("abcdefgh ") for _ in range(900))  # made up
    rows = [(i, base[rng.randrange(300):][:rng.randrange(99, 600)] + str(i) + base[rng.randrange(800):]) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "x" * 99), (203, "x" * 100), (204, "x" * 500), (205, "é" * 130), (206, "ab\0c" * 80),
             (207, base), (-5, base), (208, base + base)]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_bytes").repartition(5)
    expected = sorted(remember_all(rows))
    for chunk_rows in (4_000, 20):
        got = remove_repeats(table, chunk_rows=chunk_rows).collect()
        assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got) == expected
    keyless = spark.createDataFrame([(None, base), (None, base)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(keyless).collect()] == [0, 0]
    assert remove_repeats(table.limit(0)).count() == 0


def test_only_texts_with_a_repeated_string_are_sorted(monkeypatch):
    rng = random.Random(9)
    made_up = ["".join(rng.choice("abcdefgh ") for _ in range(300)).encode() for _ in range(200)]
    texts = [*made_up, b"", b"x" * 99, b"new start " + made_up[3][50:170], b"y" * 130]
    sorted_sizes = []
    build = repeated_text.suffix_array
    monkeypatch.setattr(repeated_text, "suffix_array", lambda symbols: sorted_sizes.append(len(symbols)) or build(symbols))
    found = repeated_text.later_starts(texts, 100)
    assert {i: x.tolist() for i, x in enumerate(found) if len(x)} == {202: [*range(10, 31)], 203: [*range(1, 31)]}
    assert sum(sorted_sizes) < 1_000
