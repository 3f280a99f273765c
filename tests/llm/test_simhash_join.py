"""SimHash groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from ratingforge.llm import simhash_join
from ratingforge.llm.components import connected_components
from ratingforge.llm.simhash_join import (drop_near_duplicates, near_duplicates, near_links, simhash,
                                          trie_links)


def plain_simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def clustered_codes(seed: int, n: int) -> list[int]:
    rng = random.Random(seed)
    codes = set()
    while len(codes) < n:
        code = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 1, 6])):
            codes.add(code)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                code ^= 1 << bit
    return sorted(codes)


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "ÀB ab\x0bcd À", "a b c d a b c", "x\x1cy z " * 50])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash(text) == plain_simhash(text)


def test_long_text_is_read_in_blocks(monkeypatch):
    text = " ".join(random.Random(1).choices(["ab", "c", "DEF", "g\nh"], k=2000))
    monkeypatch.setattr(simhash_join, "TEXT_BLOCK", 97)
    assert simhash(text) == plain_simhash(text)


def test_trie_walk_finds_every_near_pair(monkeypatch):
    codes = clustered_codes(3, 1500)
    near = {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes))
            if (codes[i] ^ codes[j]).bit_count() <= 3}
    monkeypatch.setattr(simhash_join, "PAIR_BLOCK", 500)
    found = [(min(i, j), max(i, j)) for a, b in trie_links(np.array(codes, np.uint64), 0, 3)
             for i, j in zip(a.tolist(), b.tolist())]
    assert len(found) == len(set(found)) and set(found) == near


@pytest.mark.parametrize("subtree_rows", [1 << 18, 40])
def test_links_hold_groups_together(spark, subtree_rows):
    codes = clustered_codes(5, 400)
    codes += [codes[0] ^ (b << 20) for b in range(1, 300)]  # one crowded subtree
    codes = sorted(set(codes))
    signed = [(c - (1 << 64) if c >> 63 else c, n) for n, c in enumerate(codes)]
    links = near_links(spark.createDataFrame(signed, "code long, node long"), 3, subtree_rows).collect()
    near = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    assert groups(range(len(codes)), links) == groups(range(len(codes)), near)


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (None, 3), (8, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = groups([*range(100, 161), *range(7, 40)], [x for x in links if None not in x and x[0] != x[1]])
    assert sorted(map(tuple, found)) == sorted(want.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_share_a_group_and_one_stays(make_docs):
    rng = random.Random(2)
    base = [f"w{rng.randint(0, 999)}" for _ in range(400)]
    near = next(t for t in (base + [f"added{i}"] for i in range(999))
                if 0 < (simhash(" ".join(t)) ^ simhash(" ".join(base))).bit_count() <= 3)
    docs = make_docs([(9, " ".join(base)), (4, " ".join(near)), (6, " ".join(base).upper()), (30, None),
                      (31, ""), (2, "something else entirely here"), (2, "something else entirely here"),
                      (None, " ".join(base)), (None, None)])
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: r.component_id for r in rows} == {9: 4, 4: 4, 6: 4, 30: 30, 31: 30, 2: 2, None: None}
    assert {r.fingerprint for r in rows if r.doc_id in (30, 31)} == {"0" * 16}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in left.collect()) == [-1, -1, 2, 4, 30]


def test_empty_table(make_docs):
    assert near_duplicates(make_docs({})).count() == 0
    assert drop_near_duplicates(make_docs({})).count() == 0
