"""The BPE transducer against the tiktoken library, and streaming UTF-8 against Python's own."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from ratingforge.llm import bpe_transducer
from ratingforge.llm.bpe_transducer import (PATTERN, DecodeState, MergeTransducer, decode_column, encode_column,
                                            encoded_documents, text_ids)
from ratingforge.llm.storage import read_table


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=text_ids(path).transducer.ranks,
                             special_tokens={})


def test_same_ids_as_the_library(path, library, odd_texts):
    rng = random.Random(6)
    signs = " \n\t\x1c\x85　'stlaeinABé̈ßΣ9½٣.,-<|>汉🙂\x00"
    texts = [t or "" for t in odd_texts] + ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(5000)]
    for text in texts:
        assert text_ids(path).encode(text).tolist() == library.encode_ordinary(text), repr(text)[:200]


def test_states_may_be_forgotten(path, library, monkeypatch):
    monkeypatch.setattr(bpe_transducer, "KEPT_STATES", 50)
    machine, rng = MergeTransducer(path), random.Random(7)
    for _ in range(3000):
        word = "".join(rng.choices("aeinorstlhé", k=rng.randint(1, 30)))
        assert machine.encode(word.encode()) == library.encode_ordinary(word)


def test_decoding_is_incremental():
    rng = random.Random(8)
    for _ in range(3000):
        data = bytes(rng.choices([0x41, 0x80, 0x9F, 0xA0, 0xBF, 0xC1, 0xC3, 0xE0, 0xE2, 0xED, 0xF0, 0xF4, 0xF5], k=9))
        if rng.random() < 0.5:
            data = "aé汉🙂߿￿".encode()
        cuts = sorted(rng.choices(range(len(data) + 1), k=3))
        pieces = dict(enumerate(data[a:b] for a, b in zip([0, *cuts], [*cuts, len(data)])))
        assert DecodeState(pieces).decode(pieces) == data.decode("utf-8", "replace")


def test_whole_documents_round_trip(spark, sf001, make_docs, path, library, odd_texts):
    rows = {r.doc_id: r for r in encoded_documents(spark, sf001).collect()}
    for doc in read_table(spark, sf001, "documents").collect():
        ids, found = library.encode_ordinary(doc.text or ""), rows.pop(doc.doc_id)
        assert found.n_tokens == len(ids)
        assert found.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found.decoded_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()
    assert not rows
    docs = make_docs([*enumerate(odd_texts), (None, "a"), (1, "b")]).withColumn("ids", encode_column("text", path))
    assert all(r.back == (r.text or "") for r in docs.withColumn("back", decode_column("ids", path)).collect())
    assert docs.limit(0).withColumn("back", decode_column("ids", path)).count() == 0
