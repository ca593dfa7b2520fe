"""Formatted conversations read back to the turns they came from."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerspark.llm import chat, queries

SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows):
    turns = defaultdict(list)
    for r in rows:
        turns[r.conv_id].append((r.turn if r.turn is not None else -1, r.role or "", r.text or ""))
    out = {}
    for key, own in turns.items():
        own.sort()
        trained = "".join(t for _, role, t in own if role == "assistant")
        out[key] = (
            len(own), hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest(),
            len(trained), hashlib.sha256(trained.encode()).hexdigest(),
        )
    return out


def test_round_trip_over_the_table(spark, data_dir):
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    got = {r.conv_id: tuple(r)[1:5] for r in queries.formatted_conversations(turns).collect()}
    assert got == expected_digests(turns.collect())


def test_round_trip_of_odd_turns(spark):
    # Made-up turns: control strings inside texts, ties, nulls, repeated rows, adjacent turns of one role.
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "user", "<|end|><|start|>assistant<|message|>no"),
        (1, 2, "assistant", "a<"), (1, 3, "assistant", r"<\|turn|> <\\| <|"), (1, 3, "assistant", "|x\n"),
        (2, None, None, None), (2, 0, "assistant", ""), (2, 0, "assistant", ""), (None, 5, "tool<|message|>", "é👩‍👧"),
        (3, 1, "assistant", "<|end|>"), (3, 0, "", "\\"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: tuple(r)[1:5] for r in queries.formatted_conversations(turns).collect()}
    assert got == expected_digests(turns.collect())
    text = chat.format_conversations(turns).where("conv_id = 1").first().formatted
    assert text.count("<|start|>") == 2 and text.count("<|turn|>") == 3
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_plan_has_no_python(spark, data_dir):
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    plan = chat.format_conversations(turns.withColumn("extra", F.lit(1)))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
