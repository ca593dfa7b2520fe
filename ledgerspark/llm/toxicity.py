"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings; filters over one, two and three words slide
over the whole text, and the strongest response of each filter feeds a logistic
output.  The network is trained in numpy on a bounded sample of labelled
documents and then scores all documents in parallel.  Only the words of a text
enter its score; languages get their own decision thresholds afterwards, from
all labelled documents that the network was not trained on.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.decontamination import words_of
from ledgerspark.llm.tables import map_batches, stage

WIDTHS = (1, 2, 3)
DECISION = 0.7


class WordBuckets(dict):
    """Word to its two hash buckets: of the whole word, and of its first four letters, which inflected forms share.

    Both count from 1 and are held in one number, the second times 2**32; 0 is the space between documents.
    """

    def __init__(self, buckets: int, limit: int = 500_000):
        super().__init__()
        self.buckets, self.limit = buckets, limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        stem = b"^" + word.decode(errors="replace")[:4].encode()
        whole, start = (1 + zlib.crc32(x) % (self.buckets - 1) for x in (word, stem))
        self[word] = both = start << 32 | whole
        return both

    def of(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def side_by_side(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All words in a row with spaces between the texts, and where each text begins."""
    gap = np.zeros(max(WIDTHS), np.int64)
    begins = np.cumsum([0, *(len(t) + len(gap) for t in texts)])[:-1]
    return np.concatenate([x for t in texts for x in (t, gap)]), begins


def parts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the words and of their beginnings."""
    return words & 0xFFFFFFFF, words >> 32


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class TextConvolution:
    buckets: int = 1 << 16
    dimensions: int = 8
    filters: int = 8
    seed: int = 7
    shift: float = 0.0  # moves the best decision threshold to DECISION
    thresholds: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.embedding = rng.normal(0, 0.05, (self.buckets, self.dimensions)).astype(np.float32)
        self.kernels = {w: rng.normal(0, 0.2, (w, self.dimensions, self.filters)).astype(np.float32) for w in WIDTHS}
        for w in WIDTHS:
            self.kernels[w][:, 0, : self.filters // 2] += 1.0 / w  # start from how telling each word is by itself
        self.bias = {w: np.zeros(self.filters, np.float32) for w in WIDTHS}
        self.weights = np.full(len(WIDTHS) * self.filters, 0.3, np.float32)
        self.intercept = -1.0

    def responses(self, words: np.ndarray, width: int, tables: list[np.ndarray] | None = None) -> np.ndarray:
        n = len(words) - width + 1
        tables = tables or [self.embedding @ k for k in self.kernels[width]]
        whole, stem = parts(words)
        out = tables[0][whole[:n]] + tables[0][stem[:n]]
        for k in range(1, width):
            out += tables[k][whole[k:n + k]]
            out += tables[k][stem[k:n + k]]
        return out + self.bias[width]

    def score(self, texts: list[np.ndarray], tables: dict | None = None) -> np.ndarray:
        """Log-odds of each text."""
        words, begins = side_by_side(texts)
        pooled = [np.maximum.reduceat(np.maximum(self.responses(words, w, tables and tables[w]), 0), begins) for w in WIDTHS]
        return np.concatenate(pooled, axis=1) @ self.weights + self.intercept

    def tables(self) -> dict:
        """Each filter's response to each bucket, so that scoring only looks up and adds."""
        return {w: [self.embedding @ k for k in self.kernels[w]] for w in WIDTHS}

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.02) -> None:
        self._start_from_counts(texts, labels)
        rng = np.random.default_rng(self.seed)
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
        for _ in range(epochs):
            mixed = rng.permutation(len(texts))
            for i in range(0, len(mixed), batch):
                rows = mixed[i:i + batch]
                self._step([texts[r] for r in rows], labels[rows], weight[rows], rate)

    def _start_from_counts(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """First embedding dimension: log-odds of the documents that hold the word, shrunk where they are few."""
        held = np.zeros((2, self.buckets))
        for t, y in zip(texts, labels):
            held[int(y), np.unique(np.concatenate(parts(t)))] += 1
        total = np.array([[(labels == 0).sum()], [(labels == 1).sum()]]) + 1
        odds = np.diff(np.log((held + 0.5) / total), axis=0)[0]
        n = held.sum(axis=0)
        self.embedding[:, 0] = odds * n / (n + 4)
        self.embedding[0] = 0

    def _step(self, texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, rate: float) -> None:
        words, begins = side_by_side(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(np.append(begins, len(words))))
        out, pooled = {}, []
        for w in WIDTHS:
            out[w] = np.maximum(self.responses(words, w), 0)
            pooled.append(np.maximum.reduceat(out[w], begins))
        features = np.concatenate(pooled, axis=1)
        error = ((sigmoid(features @ self.weights + self.intercept) - labels) * weight / len(texts)).astype(np.float32)
        back = error[:, None] * self.weights
        self.weights -= rate * 5 * (error @ features + 1e-4 * self.weights)
        self.intercept -= rate * 5 * float(error.sum())
        change = np.zeros_like(self.embedding)
        for i, w in enumerate(WIDTHS):
            best = pooled[i]
            at, column = np.nonzero((out[w] > 0) & (out[w] == best[owner[: len(out[w])]]))
            push = back[owner[at], i * self.filters + column]
            self.bias[w] -= rate * np.bincount(column, push, self.filters).astype(np.float32)
            for k in range(w):
                whole, stem = parts(words[at + k])
                grown = push[:, None] * self.kernels[w][k][:, column].T
                np.add.at(change, whole, grown)
                np.add.at(change, stem, grown)
                turn = np.zeros((self.filters, self.dimensions), np.float32)
                np.add.at(turn, column, push[:, None] * (self.embedding[whole] + self.embedding[stem]))
                self.kernels[w][k] -= rate * turn.T
        change[0] = 0
        self.embedding -= rate * change

    def calibrate(self, counts: dict[str | None, np.ndarray], clean_weight: float = 1.0, shrink: float = 30.0) -> None:
        """Move the best overall threshold to DECISION, then set one for each language.

        ``counts`` has rows of log-odds, toxic and clean documents per language.
        ``clean_weight`` is how many clean documents each counted one stands for,
        against the toxic ones.  The fewer documents of its rarer label a language
        has, the closer its threshold is to the overall one; ``shrink`` go halfway.
        """
        centre = float(np.log(DECISION / (1 - DECISION)))
        overall = best_threshold(np.concatenate([*counts.values()]), clean_weight)
        self.shift = centre - overall
        for language, own in counts.items():
            rarer = own[:, 1:].sum(axis=0).min()
            if language is not None and rarer:
                away = (best_threshold(own, clean_weight) - overall) * rarer / (rarer + shrink)
                self.thresholds[language] = float(sigmoid(centre + away))


    def threshold(self, language: str) -> Column:
        """The least toxicity at which a row with this language column is toxic."""
        if not self.thresholds:
            return F.lit(DECISION)
        table = F.create_map(*[F.lit(x) for pair in sorted(self.thresholds.items()) for x in pair])
        return F.coalesce(F.try_element_at(table, F.coalesce(F.col(language), F.lit(""))), F.lit(DECISION))


def best_threshold(counts: np.ndarray, clean_weight: float) -> float:
    """The log-odds that part the labels with the highest F1, in the middle of the gap around it."""
    scores, back = np.unique(-counts[:, 0], return_inverse=True)
    toxic, clean = (np.bincount(back, counts[:, k]) for k in (1, 2))
    f1 = 2 * np.cumsum(toxic) / (np.cumsum(toxic + clean_weight * clean) + max(toxic.sum(), 1))
    cut = int(np.argmax(f1))
    below = scores[cut + 1] if cut + 1 < len(scores) else scores[cut] + 1
    return -float((scores[cut] + below) / 2)


def judge_documents(
    docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, keep: list[str] | None = None,
    key: str = "doc_id", text: str = "text", label: str = "toxic", language: str = "lang", sample: int = 6_000,
    longest: int = 100_000, seed: int = 7,
) -> DataFrame:
    """Learn from the labelled documents and append ``toxicity`` (0 to 1) and ``toxic`` to all of ``docs``.

    At most ``sample`` labelled documents of up to ``longest`` characters, half of
    them toxic if there are enough, train the network.  It then scores every
    document once, where its text is read.  The scores of all labelled documents
    that were not trained on set the thresholds, so no text is moved to its label.

    ``may_learn`` filters the labels by their columns.  Labels other than 0 and 1
    and labels without a document are left out; without both labels nothing is
    toxic.  Null and empty texts get the score of a text without telling words,
    repeated rows are scored alike, and a language without a threshold of its own
    uses 0.7.  ``keep`` names the columns to return (all, if None); input columns
    named like the two new ones are replaced.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    if may_learn is not None:
        usable = usable.where(may_learn)
    usable = usable.select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    model, trained = _train(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), usable, sample, longest, seed)
    spoken = F.col(language) if language in docs.columns else F.lit(None)
    columns = [c for c in keep or docs.columns if c.lower() not in ("toxicity", "toxic")]
    score = log_odds(docs.sparkSession, model, text, "_odds")
    scored = map_batches(docs.withColumns({"_key": F.col(key), "_lang": spoken.cast("string")}), score, "_odds double")
    scored = stage(scored.select(*columns, "_key", "_lang", "_odds"), "toxicity")
    if trained is None:
        model.shift = -20.0
    else:
        _set_thresholds(model, scored.select("_key", "_lang", "_odds"), usable, trained)
    toxicity = 1 / (1 + F.exp(-(F.col("_odds") + F.lit(float(model.shift)))))
    return scored.withColumn("toxicity", toxicity).withColumn("toxic", F.col("toxicity") >= model.threshold("_lang")).select(
        *columns, "toxicity", "toxic")


def _train(texts: DataFrame, usable: DataFrame, sample: int, longest: int, seed: int) -> tuple[TextConvolution, DataFrame | None]:
    """The network, and the keys it was trained on (None if it could not be)."""
    mixed = F.xxhash64(F.col("_key"), F.lit(seed))
    chosen = [usable.where(F.col("_label") == y).orderBy(mixed, "_key").limit(sample // 2) for y in (0, 1)]
    aside = F.pmod(F.xxhash64(F.col("_key"), F.lit(seed + 1)), F.lit(4)) == 0  # not trained on, however few labels there are
    picked = F.broadcast(chosen[0].union(chosen[1]).withColumn("_aside", aside))  # at most ``sample`` rows
    model = TextConvolution(seed=seed)
    buckets = WordBuckets(model.buckets)

    def hashed(batch: pa.RecordBatch) -> dict:
        return {"_words": [buckets.of(t.as_py()) for t in batch.column("_text")]}

    short = texts.where(F.coalesce(F.length("_text"), F.lit(0)) <= longest)
    table = map_batches(short.join(picked, "_key"), hashed, "_words array<long>").select("_words", "_aside", "_label").toArrow()
    y = table["_label"].to_numpy().astype(int)
    if len(set(y)) < 2:
        return model, None
    words = [np.asarray(w.values, np.int64) for w in table["_words"]]
    learn, trained = ~table["_aside"].to_numpy(), picked.where("not _aside").select("_key")
    if len(set(y[~learn])) < 2 or len(set(y[learn])) < 2:  # too few to leave any aside
        learn, trained = np.ones(len(y), bool), trained.limit(0)
    # The same order whatever the order of the rows.
    order = sorted(np.flatnonzero(learn), key=lambda i: (y[i], words[i].tobytes()))
    model.fit([words[i] for i in order], y[order])
    return model, trained


def _set_thresholds(model: TextConvolution, scored: DataFrame, usable: DataFrame, trained: DataFrame) -> None:
    """Calibrate on the scores of all labelled documents but the ``trained`` ones."""
    others = scored.join(usable.join(trained, "_key", "left_anti"), "_key")
    seen = others.groupBy("_lang", "_label", F.round("_odds", 2).alias("_odds")).count().collect()
    counts: dict[str | None, list] = {}
    for r in seen:
        counts.setdefault(r["_lang"], []).append((r["_odds"], r["count"] * r["_label"], r["count"] * (1 - r["_label"])))
    there = {r["_label"]: r["count"] for r in usable.groupBy("_label").count().collect()}
    left = [sum(r["count"] for r in seen if r["_label"] == k) for k in (0, 1)]
    model.calibrate({k: np.array(v, float) for k, v in counts.items()}, (there[0] / left[0]) / (there[1] / left[1]))


def log_odds(spark: SparkSession, model: TextConvolution, text: str, name: str) -> Callable[[pa.RecordBatch], dict]:
    """A function that scores the texts of a batch."""
    shared = spark.sparkContext.broadcast(model)
    ready: dict = {}

    def score(batch: pa.RecordBatch) -> dict:
        net = shared.value
        if not ready:
            ready.update(tables=net.tables(), buckets=WordBuckets(net.buckets))
        scores, held, size = [], [], 0
        for t in batch.column(text):
            held.append(ready["buckets"].of(t.as_py()))
            size += len(held[-1])
            if size > 200_000:
                scores.append(net.score(held, ready["tables"]))
                held, size = [], 0
        if held:
            scores.append(net.score(held, ready["tables"]))
        return {name: np.concatenate([*scores, np.zeros(0)]).astype(float)}

    return score
