"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes the session, the documents that
the step before kept, and the folder of the source tables.  All but the last
return documents with the same columns; ``run`` stores each step's result
before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import decontamination, packing, personal_data, similar_documents, toxicity
from ledgerspark.llm.tables import read_table, stage


def own_names(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with neutral names for all columns but the ``used`` ones, and the columns that restore it.

    A stage's own columns then never meet an input column of the same name.
    """
    names = {c: f"_column{i}" for i, c in enumerate(docs.columns) if c not in used}
    return docs.withColumnsRenamed(names), [F.col(names.get(c, c)).alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents at or above the toxicity threshold of their language.

    The classifier learns from the labelled ones among ``docs``; without labels nothing is rejected.
    """
    renamed, columns = own_names(docs, "doc_id", "text", "lang")
    return toxicity.judge_documents(renamed, read_table(spark, data_dir, "labels")).where(~F.col("toxic")).select(columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group (five-word runs, similarity 0.8): the one with the smallest id.

    Rows are told apart by a number of their own, so repeated and missing ids do no harm; rows with an id go
    before those without.  Documents without words are no one's duplicates and stay.
    """
    renamed, columns = own_names(docs, "doc_id", "text")
    rows = stage(renamed.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_documents.group_similar(rows, key="_row", words=5, percent=80).select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = rows.select("doc_id", "_row").join(groups, "_row").groupBy("component_id").agg(first.alias("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").select(columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents of which at least a twentieth of the words repeats benchmark passages."""
    renamed, columns = own_names(docs, "doc_id", "text")
    found = decontamination.find_benchmark_text(renamed, read_table(spark, data_dir, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select(columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind in brackets; all documents stay."""
    renamed, columns = own_names(docs, "doc_id", "text")
    masked = personal_data.mask_personal_data(personal_data.find_personal_data(renamed)).select(columns)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack all documents into sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
