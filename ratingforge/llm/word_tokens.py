"""Token ids of whole texts by a word-level BPE file of the tokenizers library.

Such a vocabulary lower-cases texts and drops white space, so a text's ids are the ids
of its space-separated words, one after another. Words repeat, and looking one up is
far cheaper than encoding it, so each Python worker keeps the words it has met.
"""

from __future__ import annotations

import functools
import re

import numpy as np
from tokenizers import Tokenizer

#: Words that one worker keeps, about 200 bytes each; beyond it they are encoded every time.
KEPT_WORDS = 1 << 20
#: Longer words are too rare to be worth keeping.
KEPT_LENGTH = 40

#: What the vocabulary's own split makes of a lower-case word of printable ASCII.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordIds(dict):
    """Word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # in a text, their strings are plain text
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            # The library's normalising and splitting cost more than the merges themselves.
            ids = [token.id for piece in ASCII_PIECES.findall(word.lower())
                   for token in self.model.tokenize(piece)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = np.array(ids, "<u4").tobytes()
        if len(word) <= KEPT_LENGTH and len(self) < KEPT_WORDS:
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, without special tokens; none for a null text."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.cache
def word_ids(path: str) -> WordIds:
    """The vocabulary of a file, loaded once in each Python process."""
    return WordIds(path)
