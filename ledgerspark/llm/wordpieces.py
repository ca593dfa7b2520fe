"""Token ids of texts, looked up word by word.

The vocabulary this serves (a lower-casing BPE with word ends) drops white
space before it splits a text and never merges across it.  So the ids of a text
are the ids of its space-separated words in a row, and a word needs the
tokenizer only when it is first seen.
"""

from __future__ import annotations

import os
import unicodedata

import numpy as np

#: A word's closing punctuation is a token run of its own.
CLOSING = ".,;:!?%&*$#|"

_LOADED: dict[str, "WordPieces"] = {}


def load_tokenizer(path: str):
    """The library's tokenizer, with its own threads off: Spark runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordPieces(dict):
    """Maps a word to its ids, packed as little-endian unsigned 32-bit numbers.

    ``limit`` bounds the words kept in memory; past it the table starts anew.
    """

    def __init__(self, path: str, limit: int = 600_000):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        self.limit = limit
        self._letters: dict[str, str] = {}

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(CLOSING)
        if core != word and core and core[-1].lower()[-1].isalpha():
            ids = self[core] + self[word[len(core):]]
        elif word.isalpha() and max(word) < "ɐ" and "İ" not in word and unicodedata.is_normalized("NFC", word):
            ids = self._run_of_letters(word.lower())
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids

    def _run_of_letters(self, word: str) -> bytes:
        """One run of Latin letters is one unit for the model; only its bytes need their stand-in letters."""
        if not word.isascii():
            for c in set(word) - self._letters.keys():
                self._letters[c] = self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
            word = "".join([self._letters[c] for c in word])
        return np.array([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of ``text``, packed."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def word_pieces(path: str) -> WordPieces:
    """The worker's table for this vocabulary file, kept from task to task."""
    if path not in _LOADED:
        _LOADED[path] = WordPieces(path)
    return _LOADED[path]
