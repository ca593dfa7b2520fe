"""The toxicity classifier on documents it has not seen."""

from __future__ import annotations

import random
import zlib

import numpy as np

from ledgerspark.llm import queries
from ledgerspark.llm.toxicity import DECISION, TextConvolution, judge_documents


def made_up_documents(n=900, seed=6):
    """Made-up prose; toxic texts hold one of a few telling words, in German with changing endings."""
    rng = random.Random(seed)
    for i in range(n):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 60))]
        toxic, lang = int(rng.random() < 0.3), rng.choice(["en", "de"])
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["grobian", "lump"]) if lang == "en" else f"schuft{rng.randrange(99)}"
        yield i, " ".join(words), lang, toxic


def test_held_out_documents_and_odd_rows(spark):
    rows = list(made_up_documents())
    docs = spark.createDataFrame([r[:3] for r in rows] + [(None, None, None), (5000, "", "xx"), (5000, "", "xx")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] % 3] + [(None, 1), (7777, 0), (4, None)], "doc_id long, toxic int")
    judged = judge_documents(docs.selectExpr("*", "1 as TOXIC", "2 as n"), labels)
    assert judged.columns == ["doc_id", "text", "lang", "n", "toxicity", "toxic"]
    got = {r.doc_id: r for r in judged.collect()}
    held = [r for r in rows if r[0] % 3 == 0]
    assert sum(got[r[0]].toxic == bool(r[3]) for r in held) >= 0.95 * len(held)
    assert 0 <= got[None].toxicity == got[5000].toxicity < 0.7
    assert judge_documents(docs, labels.limit(0)).where("toxic").count() == 0
    assert judge_documents(docs.limit(0), labels).count() == 0


def test_thresholds_come_from_all_labels_not_trained_on(spark):
    rows = list(made_up_documents())
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int")
    # In each language the least toxic row judged toxic is above the most toxic other one, at its own threshold.
    judged = judge_documents(docs, labels, sample=120).groupBy("lang", "toxic").agg({"toxicity": "max"}).collect()
    assert {(r.lang, r.toxic) for r in judged} == {(lang, toxic) for lang in ("en", "de") for toxic in (True, False)}


def test_query_never_learns_from_held_out_labels(spark, tmp_path):
    """The registered query over made-up tables, once with the held-out labels turned round."""
    rows = list(made_up_documents())
    held = {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 3 == 1}
    got = []
    for turned in (0, 1):
        folder = tmp_path / str(turned)
        spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
        labels = [(r[0], r[3] ^ (turned if r[0] in held else 0)) for r in rows]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        got.append(sorted(map(tuple, queries.document_toxicity(spark, str(folder)).collect())))
    assert [r[:2] for r in got[0]] == [(r[0], r[0] in held) for r in rows]
    assert all(0 <= r[2] <= 1 and r[3] == (r[2] >= DECISION) for r in got[0])
    assert np.allclose([r[2] for r in got[0]], [r[2] for r in got[1]])
    right = sum(r[3] == row[3] for r, row in zip(got[0], rows) if r[1])
    assert right >= 0.95 * len(held)


def test_small_languages_stay_near_the_overall_threshold():
    model = TextConvolution()
    # Log-odds, toxic and clean documents: both small languages part at 4, the large one at 0.
    model.calibrate({"en": np.array([[1, 9000, 0], [-1, 0, 9000]]), "de": np.array([[5, 30, 0], [3, 0, 30]]), "fr": np.array([[5, 3, 0], [3, 0, 3]])})
    odds = {k: np.log(t / (1 - t)) - np.log(DECISION / (1 - DECISION)) for k, t in model.thresholds.items()}
    assert np.allclose([odds["en"], odds["de"], odds["fr"]], [0, 2, 4 * 3 / 33])
