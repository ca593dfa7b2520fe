"""Each text operator over the tables of one folder, with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (
    chat,
    collocations,
    decontamination,
    hard_negatives,
    language_model,
    large_item_packing,
    packing,
    token_counts,
    toxicity,
    vector_search,
)
from ledgerspark.llm import personal_data as pii
from ledgerspark.llm import repeated_text as repeats
from ledgerspark.llm import similar_documents as groups
from ledgerspark.llm.tables import read_table


def fold(key: str, folds: int) -> Column:
    """A row's fold by its key; rows without a key are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document, with its place in a training sequence of 2,048 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every formatted conversation: its turns as read back, and the text that is trained on."""
    texts = chat.format_conversations(turns)
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: chat.unescape(s["text"]))
    return (
        texts.withColumn("_turns", chat.read_turns(F.col("formatted")))
        .withColumn("_trained", F.array_join(trained, ""))
        .select(
            "conv_id",
            F.size("_turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
            .alias("turns_sha256"),
            F.length("_trained").cast("long").alias("loss_chars"),
            F.sha2("_trained", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark text in every document: words hit, items found, and the verdict."""
    found = decontamination.find_benchmark_text(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", decontamination.hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels, the held-out fold, is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    judged = toxicity.judge_documents(docs, read_table(spark, data_dir, "labels"), fold("doc_id", 3) != 1, keep=["doc_id"])
    return judged.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.DECISION).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest integer inner products for every fiftieth vector, against all others."""
    table = read_table(spark, data_dir, "embeddings").where(vector_search.usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = table.select("vec_id", whole.alias("vector"))
    found = vector_search.largest_products(vectors, vectors.where("vec_id % 50 = 0"))
    return found.withColumn("score", F.col("score").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans found by rule, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, keep_text=False)
    written = {
        name: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
        for name, spans in (("base", F.filter("spans", lambda s: s["kind"] != pii.ADDED)), ("all", F.col("spans")))
    }
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in pii.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(written["base"], 256).alias("base_sha256"), written["all"].alias("spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups: documents that share nine tenths of their three-word runs."""
    return groups.group_similar(read_table(spark, data_dir, "documents"), words=3, percent=90)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 5) == 1).alias("held_out"))
    return language_model.score_documents(docs, ~F.col("held_out"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of 100 bytes or more that appear earlier."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def matched_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document, with its place in one of few training sequences of 1,024 tokens."""
    pieces = large_item_packing.pack_by_matching(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def hard_negatives_of_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, against all others.

    A seventh of the labels is moved on by one, so that close rows with another label exist.
    """
    table = read_table(spark, data_dir, "embeddings").where(vector_search.usable(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.select("vec_id", label.alias("label"), whole.alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, from phrases with at least 100 occurrences."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))
