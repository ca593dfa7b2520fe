"""Groups of near-duplicate documents by the Jaccard similarity of their word runs.

1. Documents with equal sets are one class and go on as one.
2. Min-hashes, banded, bring similar classes together: whoever shares a band
   belongs to one neighbourhood.  A pair at the wanted similarity shares none
   with a probability below 1e-9.
3. Inside a neighbourhood, documents are cut into small groups of similar ones.
   A matrix of tokens against groups holds each group's token union; a document
   is compared with a group's members only if enough of its tokens are in there.
   Large neighbourhoods are dealt out as pairs of blocks.

Only links that join something new leave a task, so copies never become pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected
from ledgerspark.llm.tables import map_batches, stage
from ledgerspark.llm.word_hashes import mixed, shingles

BAND = 3  # min-hashes in a band
GROUP = 32  # documents in a group
SKETCHED = 50_000  # tokens min-hashed at a time


def signatures(sets: list[np.ndarray], seeds: np.ndarray) -> Iterator[list[int]]:
    """For each set, one number per band of min-hashes."""
    tokens, begins = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    least = np.empty((len(sets), len(seeds)), np.uint64)
    for k, seed in enumerate(seeds):
        hashed = tokens * seed
        hashed ^= hashed >> np.uint64(32)
        least[:, k] = np.minimum.reduceat(hashed, begins)
    bands = mixed(least.reshape(len(sets), -1, BAND) * np.array([1, 3, 5], np.uint64)[:BAND]).sum(axis=2, dtype=np.uint64)
    yield from mixed(bands + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64).tolist()


def linked(sets: list[np.ndarray], asking: np.ndarray, asked: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest place that links lead to, over all links between ``asking`` and ``asked``."""
    root = np.arange(len(sets))
    if not len(asking) or not len(asked):  # few, long documents leave some blocks empty
        return root
    size = np.array([len(s) for s in sets])
    asked = asked[np.lexsort([[int(sets[i][min(k, size[i] - 1)]) for i in asked] for k in (1, 0)])]
    words = np.unique(np.concatenate([sets[i] for i in asked]))
    known = []
    for i in asking:
        at = np.searchsorted(words, sets[i])
        at[at == len(words)] = 0
        known.append(at[words[at] == sets[i]])
    in_asked = {int(i): np.searchsorted(words, sets[i]) for i in asked}
    asking, known = zip(*((i, k) for i, k in zip(asking.tolist(), known) if len(k))) if any(map(len, known)) else ((), ())
    if not asking:
        return root
    asking, found = np.array(asking), np.concatenate(known)
    begins = np.cumsum([0, *map(len, known)])[:-1]
    needed = -(-percent * size[asking] // 100)
    groups = [asked[g:g + GROUP] for g in range(0, len(asked), GROUP)]
    for first in range(0, len(groups), GROUP):
        some = groups[first:first + GROUP]
        union = np.zeros((len(words), len(some)), np.uint8)
        for g, members in enumerate(some):
            for i in members:
                union[in_asked[int(i)], g] = 1
        overlap = np.add.reduceat(union[found], begins, dtype=np.int32)
        for g, members in enumerate(some):
            opened = np.flatnonzero(overlap[:, g] >= needed)
            if len(np.unique(root[members])) == 1:  # documents that are joined with all members have nothing to add
                opened = opened[root[asking[opened]] != root[members[0]]]
            if not len(opened):
                continue
            held = np.zeros((len(words), len(members)), np.uint8)
            for m, i in enumerate(members):
                held[in_asked[int(i)], m] = 1
            own = [known[o] for o in opened]
            shared = np.add.reduceat(held[np.concatenate(own)], np.cumsum([0, *map(len, own)])[:-1], dtype=np.int32)
            whole = size[asking[opened]][:, None] + size[members] - shared
            close = 100 * shared.astype(np.int64) >= percent * whole
            for m, i in enumerate(members):
                joined = np.append(asking[opened[close[:, m]]], i)
                tops = np.unique(root[joined])
                if len(tops) > 1:
                    root[np.isin(root, tops)] = tops[0]
    return root


def group_similar(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, block_tokens: int = 500_000,
) -> DataFrame:
    """One row per row of ``docs``: the key, ``n_shingles`` and ``component_id``.

    Two documents are linked when the intersection of their sets of ``words``
    words in a row is at least ``percent`` of the union; ``component_id`` is the
    smallest key that links lead to.  Documents without words are linked with
    nothing.  Rows without a key keep a null component and link nothing;
    repeated keys and texts share a component.
    """
    bands = math.ceil(math.log(1e-9) / math.log(1 - (percent / 100) ** BAND))
    seeds = np.random.default_rng(11).integers(1, 2**62, bands * BAND, np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batch: pa.RecordBatch) -> dict:
        made = {"n_shingles": [], "_set": [], "_bands": []}
        held: list[np.ndarray] = []
        size = 0
        texts = batch.column("_text")
        for i, value in enumerate(texts, 1):
            tokens = shingles(value.as_py(), words)
            made["n_shingles"].append(len(tokens))
            made["_set"].append(mixed(tokens).sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(tokens).tobytes() if len(tokens) else None)
            held.append(tokens)
            size += len(tokens)
            if i == len(texts) or size > SKETCHED:
                some = signatures([t for t in held if len(t)], seeds) if size else iter(())
                made["_bands"].extend(next(some) if len(t) else None for t in held)
                held, size = [], 0
        return made

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    sketched = stage(map_batches(rows, sketch, "n_shingles long, _set binary, _bands array<long>").drop("_text"), "sketches")
    keyed = sketched.where("_key is not null and _set is not null")
    classes = keyed.groupBy("_set").agg(F.min(F.struct("_key", "n_shingles", "_bands")).alias("c")).select("_set", "c.*")
    shared = classes.select("_key", F.explode("_bands").alias("band"))
    leaders = shared.groupBy("band").agg(F.min("_key").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = connected(shared.join(leaders, "band").select(F.col("_key").alias("a"), "b"))

    sizes = near.join(classes.select(F.col("_key").alias("node"), "n_shingles"), "node")
    blocks = sizes.groupBy("root").agg(F.ceil(F.sum("n_shingles") / block_tokens).cast("int").alias("blocks"))
    dealt = near.join(blocks, "root").withColumn("block", F.pmod(F.hash("node"), "blocks"))

    def tokens_of(batch: pa.RecordBatch) -> dict:
        return {"tokens": [shingles(t.as_py(), words).tobytes() for t in batch.column("_text")]}

    once = rows.join(dealt, F.col("_key") == F.col("node")).drop("_key")
    sets = map_batches(once, tokens_of, "tokens binary").drop("_text")
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", "node", "tokens", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        sets = [np.frombuffer(t.as_py(), np.uint64) for t in table["tokens"]]
        node, block = table["node"].to_numpy(), table["block"].to_numpy()
        one, two = table["one"][0].as_py(), table["two"][0].as_py()
        root = linked(sets, np.flatnonzero(block == one), np.flatnonzero(block == two), percent)
        joined = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(node[joined]), pa.array(node[root[joined]])], names=["a", "b"])

    links = pairs.groupBy("root", "one", "two").applyInArrow(lambda t: pa.Table.from_batches(link(t.to_batches())), "a long, b long")
    found = connected(links)
    member = classes.join(found, F.col("_key") == F.col("node")).select("_set", "root")
    alone = classes.select("_set", F.col("_key").alias("_first"))
    component = alone.join(member, "_set", "left").select("_set", F.coalesce("root", "_first").alias("_component"))
    return sketched.join(component, "_set", "left").select(
        F.col("_key").alias(key), "n_shingles",
        F.when(F.col("_key").isNotNull(), F.coalesce("_component", "_key")).alias("component_id"),
    )
