"""Phrases whose words occur together far more often than chance would have it.

Phrases grow by one word per pass.  A frequent phrase is a symbol, and two
neighbouring symbols that overlap in all but one word are the next longer
phrase, so each pass only counts pairs.  A task ranks its symbols by frequency
and divides the table of all pairs into square tiles: crowded ones are counted
in a dense array, the rest as sorted coordinates.  Spark adds up the counts.

Symbols are 64-bit hashes of language and words.  Which of them were frequent in
the pass before is sent along as a bit table of bounded size: a full table lets
more pairs through to be counted, and never leaves out any.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import map_batches, stage
from ledgerspark.llm.word_hashes import mixed, word_bounds, word_hashes

#: Lower case for A-Z, one line per piece: marks and control characters that end a piece become line ends.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Side of a tile, and how many tiles of the most frequent symbols are looked at along each side.
TILE, TILES = 1024, 8
_BUCKET = 32_768  # bits in one aggregated bitmap


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The symbol of the phrase that two overlapping phrases make."""
    return mixed((left * _BASE) ^ right)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs."""
    symbols, place, count = np.unique(np.concatenate((left, right)), return_inverse=True, return_counts=True)
    by_rank = np.argsort(-count, kind="stable")
    rank = np.empty(len(symbols), np.int64)
    rank[by_rank] = np.arange(len(symbols))
    x, y = rank[place].reshape(2, -1)
    tile = np.where((x < TILE * TILES) & (y < TILE * TILES), x // TILE * TILES + y // TILE, TILES * TILES)
    crowded = np.bincount(tile, minlength=TILES * TILES + 1) >= TILE * TILE // 8
    crowded[-1] = False
    found = []
    for t in np.flatnonzero(crowded):
        own = tile == t
        cells = np.bincount(x[own] % TILE * TILE + y[own] % TILE)
        at = np.flatnonzero(cells)
        found.append((at // TILE + t // TILES * TILE, at % TILE + t % TILES * TILE, cells[at]))
    rest = ~crowded[tile]
    at, number = np.unique(x[rest] * len(symbols) + y[rest], return_counts=True)
    found.append((at // max(1, len(symbols)), at % max(1, len(symbols)), number))
    x, y, number = (np.concatenate(c) for c in zip(*found))
    return symbols[by_rank[x]], symbols[by_rank[y]], number


class Frequent:
    """A bit per hashed symbol: set for every frequent one, and by chance for some others."""

    def __init__(self, size: int, buckets: list[tuple[int, bytes]]):
        self.shift = np.uint64(64 - size)
        self.bits = np.zeros(1 << size >> 3, np.uint8)
        for number, bits in buckets:
            self.bits[number * _BUCKET // 8:(number + 1) * _BUCKET // 8] = np.frombuffer(bits, np.uint8)

    def has(self, symbols: np.ndarray) -> np.ndarray:
        at = symbols >> self.shift
        return self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def bit_table(symbols: DataFrame, most: int) -> Frequent:
    """Bits for the column ``symbol``: sixteen for each, and never more than 2**``most`` in all."""
    size = min(most, max(15, (16 * symbols.count()).bit_length()))
    at = F.shiftrightunsigned("symbol", 64 - size)
    buckets = symbols.groupBy(F.floor(at / _BUCKET).alias("number")).agg(F.bitmap_construct_agg(at % _BUCKET).alias("bits"))
    return Frequent(size, [(r["number"], bytes(r["bits"])) for r in buckets.collect()])


def _language_texts(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[str, np.ndarray]]:
    """Language and joined texts, as bytes of one piece a line; ``most`` bytes or one text more at a time."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            plain = (text.as_py() or "").encode().translate(_PLAIN)
            held[lang].append(plain)
            size += len(plain)
            if size >= most:
                yield from ((k, np.frombuffer(b"\n".join(v), np.uint8)) for k, v in held.items())
                held, size = defaultdict(list), 0
    yield from ((k, np.frombuffer(b"\n".join(v), np.uint8)) for k, v in held.items())


def _words(lang: str, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbol, begin and end of every word."""
    begins, ends = word_bounds(raw)
    seed = np.frombuffer(blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
    return mixed(word_hashes(raw, begins, ends) ^ seed), begins, ends


def _count_words(texts: DataFrame, chunk: int) -> DataFrame:
    """Occurrences of every word per language, and of all words together under a null word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, raw in _language_texts(batches, chunk):
            symbols, begins, ends = _words(lang, raw)
            distinct, first, count = np.unique(symbols, return_index=True, return_counts=True)
            whole = raw.tobytes()
            words = [whole[a:b] for a, b in zip(begins[first].tolist(), ends[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(words) + 1), pa.string()), pa.array([*words, None], pa.binary()).cast(pa.string()),
                 pa.array(np.append(distinct, np.uint64(0)).view(np.int64)), pa.array(np.append(count, len(symbols)))],
                names=["lang", "phrase", "symbol", "count"])

    counted = texts.mapInArrow(run, "lang string, phrase string, symbol long, count long")
    return counted.groupBy("lang", "phrase").agg(F.first("symbol").alias("symbol"), F.sum("count").alias("count"))


def _count_longer(texts: DataFrame, known: list[Frequent], chunk: int) -> DataFrame:
    """Occurrences of phrases one word longer than the last of ``known``, as pairs of frequent ones."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, raw in _language_texts(batches, chunk):
            symbols, begins, _ = _words(lang, raw)
            piece = np.cumsum(raw == 10, dtype=np.int32)[begins]
            at = np.flatnonzero(shared.value[0].has(symbols))
            symbols, piece = symbols[at], piece[at]
            for frequent in [*shared.value[1:], None]:
                next_to = np.flatnonzero((np.diff(at) == 1) & (piece[1:] == piece[:-1]))
                left, right = symbols[next_to], symbols[next_to + 1]
                if frequent:
                    symbols = joined(left, right)
                    kept = frequent.has(symbols)
                    symbols, at, piece = symbols[kept], at[next_to][kept], piece[next_to][kept]
            left, right, count = count_pairs(left, right)
            yield pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(count)],
                                             names=["first", "last", "count"])

    counted = texts.mapInArrow(run, "first long, last long, count long")
    return counted.groupBy("first", "last").agg(F.sum("count").alias("count"))


def _part(phrase: str, words: Column) -> Column:
    """The first ``words`` of a phrase, or the last if the number is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), words.cast("int"))


def frequent_phrases(texts: DataFrame, least: int, longest: int, chunk: int, table_bits: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with at least ``least`` occurrences, and each language's number of words."""
    counts = stage(_count_words(texts, chunk).where((F.col("count") >= least) | F.col("phrase").isNull()), "frequent-words")
    totals = counts.where("phrase is null").select("lang", F.col("count").alias("n"))
    level = counts.where("phrase is not null")
    levels, known = [level], []
    for _ in range(longest - 1):
        known.append(bit_table(level, table_bits))
        pairs = _count_longer(texts, known, chunk).where(F.col("count") >= least)
        a = level.select("lang", F.col("phrase").alias("a"), F.col("symbol").alias("first"))
        b = level.select(F.col("phrase").alias("b"), F.col("symbol").alias("last"))
        named = pairs.join(a, "first").join(b, "last").withColumn("phrase", F.concat_ws(" ", "a", _part("b", F.lit(-1))))

        def symbol(batch: pa.RecordBatch) -> dict:
            left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("first", "last"))
            return {"symbol": joined(left, right).view(np.int64)}

        level = stage(map_batches(named, symbol, "symbol long").select("lang", "phrase", "symbol", "count"), "frequent-phrases")
        levels.append(level)
    phrases = levels[0]
    for longer in levels[1:]:
        phrases = phrases.unionByName(longer)
    return phrases.select("lang", "phrase", F.col("count").alias("f")), totals


def _exact(c: str) -> Column:
    return F.col(c).cast("decimal(19,0)")


def mine_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5, top: int = 2_000,
    chunk: int = 16_000_000, table_bits: int = 28,
) -> DataFrame:
    """The ``top`` phrases of each language whose parts go together most exclusively.

    Words are what lies between blanks, in lower case for A-Z; phrases of 2 to
    ``longest`` words never cross a punctuation mark or line end and occur at
    least ``least`` times.  With ``a`` occurrences of the phrase, ``l`` and ``r``
    of the parts before and after a cut, and ``n`` words in all, the score is
    1000 * a * n / (l * r), rounded down, at the weakest cut.  A phrase that
    never occurs outside a longer frequent one is left out.

    Returns ``lang``, ``rank`` from 1 (ties: more occurrences, then text order),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  A null text has no
    words, a null language is ``und``.  Repeated rows count each time; other
    columns don't matter; without frequent phrases the result is empty.
    ``chunk`` (bytes) bounds what a task counts at once and ``table_bits`` the
    table of frequent symbols; neither changes the result.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    phrases, totals = frequent_phrases(texts, least, longest, chunk, table_bits)
    words = F.size(F.split("phrase", " "))
    inner = F.array(_part("phrase", words - 1), _part("phrase", 1 - words))
    # One word more is enough to look at: counts never rise as a phrase grows.
    around = phrases.where(words > 2).select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(
        F.max("f").alias("within"))
    kept = phrases.where(words > 1).join(around, ["lang", "phrase"], "left").where("within is null or within < f")
    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), words - 1)).alias("cut"), words.alias("w"))
    cuts = cuts.withColumns({"before": _part("phrase", F.col("cut")),
                             "after": _part("phrase", F.col("cut") - F.col("w"))})
    for part, number in (("before", "l"), ("after", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("f").alias(number)), ["lang", part])
    cuts = cuts.join(totals, "lang").withColumns(
        {"_over": F.lit(1000).cast("decimal(4,0)") * _exact("a") * _exact("n"), "_under": _exact("l") * _exact("r")})
    scored = cuts.withColumn("score", F.expr("_over div _under")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("s"))
    order = Window.partitionBy("lang").orderBy(F.desc("s.score"), F.desc("s.a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "s.a", "s.l", "s.r", "s.n", "s.score")
