"""Word-level token ids, their stored codes, and packing, against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratingforge.llm import direct_codes, packing
from ratingforge.llm.direct_codes import DirectCodes, read_codes, write_codes
from ratingforge.llm.packing import pack_documents, plan_slots, sequences
from ratingforge.llm.storage import read_table
from ratingforge.llm.word_tokens import word_ids
from ratingforge.session import work_dir


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_give_the_ids_of_the_whole_text(spark, sf001, path, plain, odd_texts):
    rng = random.Random(4)
    signs = "aB'sz9.,-é̈İſΣ \n\t\x1c\x7f<|>汉½"
    texts = odd_texts + ["".join(rng.choices(signs, k=30)) for _ in range(2000)]
    texts += [r.text for r in read_table(spark, sf001, "documents").select("text").collect()]
    for text in texts:
        assert np.frombuffer(word_ids(path).encode(text), "<u4").tolist() == plain(text), repr(text)[:200]


def test_codes_can_be_read_at_any_position():
    rng = np.random.default_rng(1)
    ids = rng.choice([3, 200, 256, 40000, 70000, 2**32 - 1], 5000).astype("<u4")
    codes = DirectCodes(*DirectCodes.encode(ids))
    assert [codes[i] for i in range(0, 5000, 7)] == ids[::7].tolist()
    for a, b in [(0, 5000), (0, 0), (17, 18), (511, 513), (1000, 4321), (4999, 5000)]:
        assert codes.read(a, b).tolist() == ids[a:b].tolist()
    assert len(DirectCodes(*DirectCodes.encode(ids[:0]))) == 0


def test_stored_ids_come_back_in_doc_id_order(spark, make_docs, path, plain, odd_texts, monkeypatch):
    monkeypatch.setattr(direct_codes, "SEGMENT_IDS", 100)
    texts = dict(enumerate(odd_texts * 3))
    order = sorted(texts, key=lambda i: i * 7 % 51)
    out = work_dir(spark, "codes")
    write_codes(make_docs((i, texts[i]) for i in order), out, path)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_codes(spark, out).collect()}
    start = 0
    for i in sorted(texts):
        ids = [*plain(texts[i]), 1]
        assert found[i] == (start, len(ids), crc(ids))
        start += len(ids)
    assert len(found) == len(texts)


def test_stored_odd_tables(spark, make_docs, path):
    for rows, n in (([], 0), ([(None, "a"), (3, None), (3, None)], 3)):
        out = work_dir(spark, "codes")
        write_codes(make_docs(rows), out, path)
        assert read_codes(spark, out).count() == n


def plain_best_fit(lengths, capacity) -> int:
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_plan_fills_sequences_like_best_fit(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([rng.randint(1, 100), rng.randint(1, 12), 50]) for _ in range(rng.randint(1, 400))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    taken: dict[int, set] = {}
    runs = plan_slots(counts, 100)
    for n, many in counts.items():
        own = sorted(r[1:] for r in runs.tolist() if r[0] == n)
        for rank in range(many):
            first, each, sequence, offset = max(r for r in own if r[0] <= rank)
            at = offset + (rank - first) % each * n
            places = set(range(at, at + n))
            used = taken.setdefault(sequence + (rank - first) // each, set())
            assert not used & places and max(places) < 100
            used |= places
    assert all(used == set(range(len(used))) for used in taken.values())
    assert len(taken) <= plain_best_fit(lengths, 100) * 1.02 + 1


@pytest.mark.parametrize("chars", [1 << 23, 50])
def test_packed_pieces_hold_every_id_once(make_docs, path, plain, odd_texts, monkeypatch, chars):
    monkeypatch.setattr(packing, "OUTPUT_CHARS", chars)
    texts = dict(enumerate(odd_texts * 4))
    packed = pack_documents(make_docs(texts), path, capacity=64, keep_ids=True).cache()
    rows = packed.collect()
    for i, text in texts.items():
        ids = [*plain(text), 0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == list(range(0, len(ids), 64))
        assert [x for r in own for x in r.ids] == ids
        assert all(r.ids_crc32 == crc(r.ids) and r.length == len(r.ids) for r in own)
    full = sequences(packed).collect()
    assert sum(len(s.ids) for s in full) == sum(r.length for r in rows)
    assert max(len(s.ids) for s in full) <= 64
    spans = sorted((r.sequence_id, r["offset"], r.length) for r in rows)
    for (s, at, n), (t, after, _) in zip(spans, spans[1:]):
        assert after == (at + n if s == t else 0)


def test_packing_odd_tables(make_docs, path):
    assert pack_documents(make_docs({}), path).count() == 0
    rows = pack_documents(make_docs([(None, None), (1, ""), (1, "")]), path).collect()
    assert [(r.length, r.sequence_id) for r in rows] == [(1, 0)] * 3
