"""Chat turns as one training text per conversation, in Spark expressions only.

Template: ``<|start|>role<|message|>text<|end|>``.  Adjacent turns of one role
share a block, with ``<|turn|>`` between their texts.  A text that holds ``<|``
itself gets a backslash there (``<\\|``), and one more for each that it already
has, so control strings never come from a text and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, TURN, END = "<|start|>", "<|message|>", "<|turn|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: the key, ``formatted`` and ``segments``.

    ``segments`` cuts ``formatted`` into pieces with a flag ``trained``: true
    for exactly the texts of ``trained_role``, which are the ones under the loss
    mask.  Turns are ordered by turn, then role and text, so ties and repeated
    rows have a fixed place and all are kept.  Null roles and texts count as
    empty, null turns come first, and rows without a key form one conversation.
    """
    said = turns.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(
            F.coalesce(F.col(turn).cast("double"), F.lit(float("-inf"))).alias("turn"),
            F.coalesce(role, F.lit("")).alias("role"),
            F.coalesce(text, F.lit("")).alias("text"),
        ))).alias("_said")
    )
    # The places where a block of one role begins, and behind the last turn.
    begins = F.filter(
        F.sequence(F.lit(1), F.size("_said") + 1),
        lambda i: (i == 1) | (i == F.size("_said") + 1) | (F.get("_said", i - 1)["role"] != F.get("_said", i - 2)["role"]),
    )
    blocks = F.transform(
        F.slice("_begins", 1, F.size("_begins") - 1),
        lambda first, i: F.slice("_said", first, F.get("_begins", i + 1) - first),
    )

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def written(block: Column) -> Column:
        name = F.get(block, F.lit(0))["role"]
        texts = F.flatten(F.transform(block, lambda t, i: F.array(
            segment(F.when(i == 0, F.concat(F.lit(START), escape(name), F.lit(MESSAGE))).otherwise(F.lit(TURN)), F.lit(False)),
            segment(escape(t["text"]), name == trained_role),
        )))
        return F.concat(texts, F.array(segment(F.lit(END), F.lit(False))))

    return (
        said.withColumn("_begins", begins)
        .withColumn("_blocks", blocks)
        .select(key, F.flatten(F.transform("_blocks", written)).alias("segments"))
        .select(key, F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|start\|>"), lambda _, i: i > 0)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, MESSAGE, 1)
        body = F.regexp_replace(F.substring(block, F.length(role) + len(MESSAGE) + 1, F.length(block)), r"<\|end\|>\z", "")
        return F.transform(F.split(body, r"<\|turn\|>"), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))
