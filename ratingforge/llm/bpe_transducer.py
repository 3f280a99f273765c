"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A sequence of tokens is what the merges make of a text exactly if each two neighbours
are what the merges make of their joined bytes. So a machine that reads bytes and
follows all tokens in progress knows the right tokens as soon as the others have died
out, at most a token's length later. Its states are sets of such guesses. They are
worked out when a text first leads to them and then looked up.
"""

from __future__ import annotations

import base64
import functools
import gc
import hashlib
import os
import re
from array import array

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingforge.llm.storage import read_table

#: How the vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States that one worker keeps, about a kilobyte each, and words, about 200 bytes each.
KEPT_STATES, KEPT_WORDS, KEPT_LENGTH = 1 << 17, 1 << 19, 40


class MergeTransducer:
    """Bytes in, token ids out, for one rank file (token in base64 and its rank per line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._grow_tree()
        self.fits: dict[int, bool] = {}  # by both token ids
        self.split: dict[bytes, tuple[bytes, bytes]] = {}
        self._restart()

    def _grow_tree(self) -> None:
        """Number the beginnings of all tokens: 0 is none, ``nodes`` leads from one by a byte to the next."""
        self.nodes: dict[int, int] = {}
        self.whole: list[int | None] = [None]  # the token that a beginning is itself
        self.goes_on = [True]
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                self.goes_on[node] = True
                node = self.nodes.setdefault(node << 8 | byte, len(self.whole))
                if node == len(self.whole):
                    self.whole.append(None)
                    self.goes_on.append(False)
            self.whole[node] = rank

    def _restart(self) -> None:
        # A guess: the last whole token, the ids not yet put out, the beginning of the token in progress.
        # Those begun first come first; the last one has no token in progress.
        start = ((None, (), 0),)
        self.numbers, self.guesses = {start: 0}, [start]
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}  # by state and byte
        self.endings: list[tuple[int, ...]] = [()]

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes a token of several bytes."""
        if token not in self.split:
            parts, own = [token[i:i + 1] for i in range(len(token))], self.ranks[token]
            while len(parts) > 2:
                joined = [self.ranks.get(a + b, own) for a, b in zip(parts, parts[1:])]
                at = joined.index(min(joined))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.split[token] = parts[0], parts[1]
        return self.split[token]

    def may_follow(self, last: int | None, token: int) -> bool:
        """Whether the merges leave two tokens apart that stand side by side.

        Merges are made in order of rank, and of equal ones the left one first. So this
        goes back through the parts that met at the border, latest first, and looks for
        two that would have merged before either went into its own token.
        """
        if last is None:
            return True
        pair = last << 32 | token
        found = self.fits.get(pair)
        if found is None:
            if len(self.fits) > 4 * KEPT_STATES:
                self.fits.clear()
            found = self.fits[pair] = self._stay_apart(self.tokens[last], self.tokens[token])
        return found

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        rank = self.ranks.get
        left_until = right_until = never = len(self.ranks)
        while True:
            across = rank(left + right, never)
            if across < left_until and across <= right_until:
                return False
            left_made = self.ranks[left] if len(left) > 1 else -1
            right_made = self.ranks[right] if len(right) > 1 else -1
            if left_made > right_made:
                left, left_until = self.halves(left)[1], left_made
            elif right_made >= 0:
                right, right_until = self.halves(right)[0], right_made
            else:
                return True

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Work out where a byte leads from a state, and the ids that are then certain."""
        guesses, whole = [], None
        for last, waiting, node in self.guesses[state]:
            node = self.nodes.get(node << 8 | byte)
            if node is None:
                continue
            if self.goes_on[node]:
                guesses.append((last, waiting, node))
            if whole is None:  # the bytes so far have one right sequence of tokens only
                token = self.whole[node]
                if token is not None and self.may_follow(last, token):
                    whole = token, (*waiting, token), 0
        guesses.append(whole)
        first, certain = guesses[0][1], ()
        if first and first[0] == whole[1][0]:
            certain = os.path.commonprefix([waiting for _, waiting, _ in guesses])
            if certain:
                guesses = [(last, waiting[len(certain):], node) for last, waiting, node in guesses]
        after = tuple(guesses)
        number = self.numbers.setdefault(after, len(self.guesses))
        if number == len(self.guesses):
            self.guesses.append(after)
            self.endings.append(after[-1][1])
        self.moves[state << 8 | byte] = found = number, certain
        return found

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one piece of the split text."""
        if len(self.guesses) > KEPT_STATES:
            self._restart()
        state, ids, moves = 0, [], self.moves
        for byte in data:
            state, certain = moves.get(state << 8 | byte) or self._move(state, byte)
            if certain:
                ids += certain
        ids += self.endings[state]
        return ids


class TextIds(dict):
    """Word (with the space before it) to its ids as unsigned 32-bit integers."""

    SPACE = "\t-\r \x85\xa0  -     　"
    #: Coarser than the pattern, whose pieces never reach over these borders.
    WORDS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
    PIECES = regex.compile(PATTERN.replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]")
                           .replace(rf"[^[{SPACE}]", rf"[^{SPACE}"))

    def __init__(self, path: str):
        super().__init__()
        self.transducer = MergeTransducer(path)

    def __missing__(self, word: str) -> bytes:
        # Letters with at most a space before them are one piece of the pattern.
        pieces = () if word.lstrip(" ").isalpha() and word[1:].isalpha() else self.PIECES.findall(word)
        if len(pieces) < 2:
            found = array("I", self.transducer.encode(word.encode())).tobytes()
        else:
            found = b"".join(map(self.__getitem__, pieces))
        if len(word) <= KEPT_LENGTH and len(self) < KEPT_WORDS:
            self[word] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.WORDS.findall(text or ""))), np.int32)


#: Valid second bytes after the first bytes that restrict them.
SECOND_BYTES = {0xE0: (0xA0, 0xBF), 0xED: (0x80, 0x9F), 0xF0: (0x90, 0xBF), 0xF4: (0x80, 0x8F)}


def utf8_step(begun: bytes, byte: int) -> tuple[str, bytes]:
    """Text that is complete after one more byte, and the bytes of the character then begun.

    A byte that cannot go on with what has begun ends it as a replacement character.
    """
    if begun:
        low, high = SECOND_BYTES.get(begun[0], (0x80, 0xBF)) if len(begun) == 1 else (0x80, 0xBF)
        if not low <= byte <= high:
            text, begun = utf8_step(b"", byte)
            return "�" + text, begun
        begun += bytes([byte])
        size = 2 + (begun[0] >= 0xE0) + (begun[0] >= 0xF0)
        return (begun.decode(), b"") if len(begun) == size else ("", begun)
    if byte < 0x80:
        return chr(byte), b""
    return ("", bytes([byte])) if 0xC2 <= byte <= 0xF4 else ("�", b"")


class DecodeState(dict):
    """Token id to the text it completes and the state after it, worked out at first use."""

    def __init__(self, tokens: dict[int, bytes], begun: bytes = b"", states: dict | None = None):
        super().__init__()
        self.tokens, self.begun = tokens, begun
        self.states = {} if states is None else states
        self.states[begun] = self

    def __missing__(self, token: int) -> tuple[str, DecodeState]:
        text, begun = "", self.begun
        for byte in self.tokens[token]:
            more, begun = utf8_step(begun, byte)
            text += more
        self[token] = found = text, self.states.get(begun) or DecodeState(self.tokens, begun, self.states)
        return found

    def decode(self, ids) -> str:
        """Text of the ids; bytes left over at the end become a replacement character."""
        state, pieces = self, []
        for token in ids:
            text, state = state[token]
            pieces.append(text)
        return "".join(pieces) + "�" * bool(state.begun)


@functools.cache
def text_ids(path: str) -> TextIds:
    """The encoder of a rank file, made once in each Python process."""
    return TextIds(path)


@functools.cache
def decoder(path: str) -> DecodeState:
    return DecodeState(text_ids(path).transducer.tokens)


def encode_column(text: str, path: str) -> Column:
    """Token ids of whole texts as array<int>; none for a null text. Executors read ``path``."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([text_ids(path).encode(t) for t in texts], dtype=object)

    return encode(text)


def decode_column(ids: str, path: str) -> Column:
    """Text of arrays of token ids."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([decoder(path).decode(r.tolist()) for r in rows], dtype=object)

    return decode(ids)


def round_trip_digests(text: str, path: str) -> Column:
    """Encode whole texts and decode their ids: a struct of n_tokens, ids_sha256 and decoded_sha256.

    A worker holds the ids of one text at a time and sends only their digests on.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        rows = []
        gc.disable()  # the states stay; looking for garbage among them takes longer each time
        try:
            for one in texts:
                ids = text_ids(path).encode(one).tolist()
                rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(decoder(path).decode(ids).encode()).hexdigest()))
        finally:
            gc.freeze()
            gc.enable()
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return round_trip(text)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", round_trip_digests("text", path).alias("made")).select("doc_id", "made.*")
