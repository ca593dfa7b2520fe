"""Token counts of whole documents, however long.

Documents up to ``chunk`` characters are encoded at once.  A longer one is
encoded in overlapping chunks, with the offsets of the tokens: two neighbouring
chunks are joined at the first place in their overlap where both start a token
behind white space.  The tokenizer starts afresh there, so the tokens on either
side are those of the whole text.  If an overlap has no such place, the chunk
is encoded again with a wider one.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerspark.llm.tables import map_batches
from ledgerspark.llm.wordpieces import word_pieces


def count_in_chunks(text: str, tokenizer, chunk: int, overlap: int) -> int:
    """Number of tokens of ``text``, of which at most a chunk with its overlap is encoded at a time."""

    def starts(begin: int, end: int) -> np.ndarray:
        offsets = tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
        return np.array([a for a, _ in offsets], np.int64) + begin

    total, begin, counted_to = 0, 0, 0
    tokens = starts(0, chunk + overlap)
    while begin + chunk < len(text):
        following = begin + chunk
        after = starts(following, following + chunk + overlap)
        width = overlap
        while True:
            shared = np.intersect1d(tokens[tokens > max(following, counted_to)], after)
            place = next((int(p) for p in shared if text[p - 1].isspace()), None)
            if place is not None or following + width >= len(text):
                break
            width *= 2
            tokens = starts(begin, following + width)
            if following + width > following + chunk + overlap:
                after = starts(following, following + width)
        if place is None:  # the rest is one unbroken run and was encoded whole
            return total + int((tokens >= counted_to).sum())
        total += int(((tokens >= counted_to) & (tokens < place)).sum())
        begin, counted_to, tokens = following, place, after
    return total + int((tokens >= counted_to).sum())


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    text: str = "text",
    limit: int = 2048,
    chunk: int = 65_536,
    overlap: int = 1_024,
) -> DataFrame:
    """Append ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each row.

    A null text counts as empty.  Rows are independent, so repeated rows and
    keys are each counted; columns named like the new ones are replaced.  The
    tokenizer file must be readable on every node.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def count(batch: pa.RecordBatch) -> dict:
        pieces = word_pieces(path)
        n_bytes, n_tokens = [], []
        for value in batch.column(text):
            t = value.as_py() or ""
            n_bytes.append(len(t.encode()))
            if len(t) > chunk:
                n_tokens.append(count_in_chunks(t, pieces.tokenizer, chunk, overlap))
            else:
                n_tokens.append(len(pieces.encode(t)) // 4)
        return {"n_bytes": n_bytes, "n_tokens": n_tokens, "over_limit": [n > limit for n in n_tokens]}

    return map_batches(docs, count, "n_bytes long, n_tokens long, over_limit boolean")
