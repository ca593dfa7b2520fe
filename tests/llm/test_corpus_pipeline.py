"""Steps of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from corpus_pipeline import keep_one_of_similar


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(7, one), (2, one), (2, one), (7, two), (None, three), (9, three), (None, ""), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0), r.text) for r in keep_one_of_similar(spark, docs, "").collect())
    assert got == sorted([(2, one), (7, two), (9, three), (0, ""), (0, "")])


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    """Made-up tables: toxic documents say "grobian", one document repeats a benchmark passage, one holds an address."""
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(60)) for _ in range(240)]
    toxic = {i for i in range(0, 240, 3)}
    texts = [f"{t} grobian grobian" if i in toxic else t for i, t in enumerate(texts)]
    passage = " ".join(f"p{i}" for i in range(30))
    texts += [passage, f"{texts[1]} mail to someone@example.org", None, "", texts[2], texts[2]]
    ids = [*range(len(texts) - 1), len(texts) - 2, None]
    texts.append(texts[4])
    # Columns named like those that the stages work with.
    columns = "doc_id long, text string, lang string, toxic int, toxicity string, n_words int, hits int, items int, spans int, _row int, n_chars int"
    rows = [(i, t, None if k % 7 == 0 else "en", k, "as it was", k, k, k, k, k, len(t or "")) for k, (i, t) in enumerate(zip(ids, texts))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(0, 240)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b", passage), ("c", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, toxic


def test_stages_keep_clean_documents_and_foreign_columns(spark, sources):
    folder, toxic = sources
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed = []
    for name, step in corpus_pipeline.STAGES[:-1]:
        before = {r["_row"]: r for r in docs.collect()}
        docs = corpus_pipeline.stage(step(spark, docs, folder), "test")
        after = {r["_row"]: r for r in docs.collect()}
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        same = [c for c in docs.columns if c not in ("text", "n_chars")]
        assert all([after[k][c] for c in same] == [before[k][c] for c in same] for k in after)
        removed.append(before.keys() - after.keys())
    assert removed[0] == toxic and removed[2] == {240} and not removed[3]
    assert len(removed[1]) == 4 and {242, 243}.isdisjoint(removed[1])  # copies of 1, 2 and 4; texts without words stay
    assert not any("someone@example.org" in (r["text"] or "") for r in after.values())
    assert all(r["n_chars"] == len(r["text"] or "") or r["text"] is None for r in after.values())


def test_whole_run_and_empty_tables(spark, sources, tmp_path):
    folder, toxic = sources
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.select("doc_id").where("doc_id is not null").distinct().count() > 150
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
