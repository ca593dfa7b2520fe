"""64-bit hashes of the words of a text, computed for all its bytes at once.

Words are what lies between white space (space and bytes 9 to 13), with A-Z in
lower case.  Two different words share a hash about once in 2**64 pairs.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTE[_SPACE] = 0
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 4096
_PART = 4_000_000  # bytes hashed at a time, which bounds the memory
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(_BLOCK, _BASE, np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every word in the bytes of a text."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[raw], [True]))))
    return edges[::2], edges[1::2]


def word_hashes(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word of lower-case bytes ``raw``; long texts go a part at a time."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    part = (begins - begins[0]) // _PART
    cuts = np.flatnonzero(np.diff(part)) + 1
    return np.concatenate([_hash_part(raw[:e[-1]], b, e) for b, e in zip(np.split(begins, cuts), np.split(ends, cuts))])


def _hash_part(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    place = np.arange(begins[0], len(raw)) - np.repeat(begins, np.diff(np.append(begins, len(raw))))
    values = _BYTE[raw[begins[0]:]] * _POWERS[place % _BLOCK]
    if (ends - begins).max() > _BLOCK:
        values *= mixed((place // _BLOCK).astype(np.uint64)) | np.uint64(1)
    return mixed(np.add.reduceat(values, begins - begins[0]))


def hashed_words(text: str | None) -> np.ndarray:
    raw = np.frombuffer((text or "").encode().lower(), np.uint8)
    return word_hashes(raw, *word_bounds(raw))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, as sorted hashes; a shorter text is one run, one without words has none."""
    words = hashed_words(text)
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    out = np.full(n, min(size, len(words)), np.uint64)
    for k in range(min(size, len(words))):
        out = (out * _BASE) ^ words[k:k + n]
        out = out * _MIX + (out >> np.uint64(31))
    return np.unique(mixed(out))
