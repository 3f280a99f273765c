"""Column-only fingerprints and their search against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from ratingforge.llm.fingerprints import compare_edits, simhash, within_radius


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def plain_simhash(text: str) -> int:
    words = text.split()
    votes, total = [0] * 64, 0
    for a, b in zip(words, [*words[1:], None]):
        term = xxhash.xxh64_intdigest(a.encode(), 42)
        if b is not None:  # the hash of several columns goes on from that of the first
            term = xxhash.xxh64_intdigest(b.encode(), term)
        total += 1
        votes = [v + (term >> i & 1) for i, v in enumerate(votes)]
    return signed(sum(1 << i for i, v in enumerate(votes) if 2 * v > total))


def test_fingerprint_is_the_majority_of_term_hashes(make_docs):
    rng = random.Random(3)
    texts = ["", None, "one", " two  words\n", *(" ".join(rng.choices("ab cd efg Ü 汉字 x".split(), k=k)) for k in (3, 50, 3000))]
    rows = make_docs(dict(enumerate(texts))).select("text", simhash(F.col("text")).alias("f")).collect()
    assert [(r.text, r.f) for r in rows] == [(t, plain_simhash(t or "")) for t in texts]


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_search_finds_all_within_the_radius(spark, radius):
    rng = random.Random(4)
    codes = [rng.getrandbits(64) for _ in range(60)]
    for code in codes[:60]:
        for bits in range(1, 6):
            codes.append(code ^ sum(1 << b for b in rng.sample(range(64), bits)))
    table = spark.createDataFrame([(signed(c),) for c in codes] + [(None,), (signed(codes[0]),)], "fingerprint long")
    wanted = table.limit(60)
    found = within_radius(wanted, table, radius).collect()
    want = {(signed(a), signed(b)) for a in codes[:60] for b in codes if (a ^ b).bit_count() <= radius}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_edited_texts_stay_alike(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    texts = {i: " ".join(rng.choices(words, k=200)) for i in range(40)}
    rows = [(i, t, t[:-len(t) // 4] + texts[(i + 1) % 40][:len(t) // 4], (i + 1) % 40, 0) for i, t in texts.items()]
    rows += [(100, None, None, None, 0), (120, "", "", 100, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_id long, fingerprint int")
    found = {r.doc_id: r for r in compare_edits(table).collect()}
    assert len(found) == len(rows)
    for i, text, edited, *_ in rows[:40]:
        assert found[i].n_chars == len(text) and found[i].near_edited > found[i].near_next
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[100].near_next is None and found[120].near_next == found[100].near_edited == 1
    assert {i: r.near_texts for i, r in found.items() if i % 20 == 0} == {0: 1, 20: 1, 100: 1, 120: 1}
    assert found[1].near_texts is None and compare_edits(table.limit(0)).count() == 0
