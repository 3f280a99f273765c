"""Patterns against plain regular expressions, message passing against all labellings, and what the field adds.

All addresses and numbers are made up.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from ratingforge.llm import personal_data
from ratingforge.llm.personal_data import KINDS, find_personal_data, marginals, pattern_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for label, kind in enumerate(KINDS, 1):
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m.group())
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), label, m.end()))
    return sorted(found)


def test_patterns_equal_plain_expressions():
    rng = random.Random(4)
    pieces = ["a", "b.c", "@", "@", ".", "-", "_", "%", "+", "+1", "1", "22", "255", "256", "0001", " ", "  ", "(", ")",
              "é", "\n", "４", "4111111111111111", "4111 1111-1111 1111", "10.0.0.1", "+1 (555) 555-0100", "x@y.z"]
    found = 0
    for _ in range(20000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert pattern_spans(text) == plain_spans(text), text
        found += len(pattern_spans(text))
    assert found > 5000


@pytest.mark.parametrize("links", [[], [(0, 1), (1, 2), (1, 3)], [(0, 1), (2, 3)]])
def test_messages_equal_the_sum_over_all_labellings(links):
    rng = np.random.default_rng(len(links))
    evidence, shared = rng.normal(size=(4, 3)), rng.normal(size=(len(links), 3, 3))
    single, both = np.zeros((4, 3)), np.zeros((len(links), 3, 3))
    for labels in itertools.product(range(3), repeat=4):
        weight = np.exp(evidence[range(4), labels].sum() + sum(shared[i, labels[a], labels[b]] for i, (a, b) in enumerate(links)))
        single[range(4), labels] += weight
        for i, (a, b) in enumerate(links):
            both[i, labels[a], labels[b]] += weight
    found = marginals(evidence, np.array(links, int).reshape(-1, 2), shared)
    assert found[0] == pytest.approx(single / single[0].sum(), abs=1e-4)
    if links:
        assert found[1] == pytest.approx(both / both[0].sum(), abs=1e-4)


@pytest.fixture(scope="module")
def corpus():
    """Texts with numbers that are no personal data, and some that are."""
    rng = random.Random(8)
    texts = {}
    for i in range(400):
        words = rng.choices(["the", "of", "and", "then,", "said", "for"], k=30)
        words[5] = str(rng.randint(1, 99999))
        if i % 3 == 0:
            words[9] = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        if i % 4 == 0:
            words[15] = f"name.{i}@mail.example.com"
        texts[i] = " ".join(words)
    return texts


def test_the_same_number_without_its_prefix_is_found(spark, make_docs, corpus):
    again = "Call +1 (743) 555-3824 today. Later, (743) 555-3824 is busy. 12 of 400 people"
    texts = corpus | {1000: again, 1001: "no 12 data 345", 1002: "", 1003: None, None: "a@b.cd"}
    rows = find_personal_data(make_docs(texts)).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts)
    start = again.index("(743)", 20)
    assert found[1000].pattern_spans == "phone:5:22"
    assert found[1000].spans == f"phone:5:22,phone:{start}:{start + 14}"
    assert (found[1001].spans, found[1002].spans, found[1003].spans, found[None].spans) == ("", "", "", "email:0:6")
    assert [sum(r[f"n_{kind}"] for r in rows) for kind in KINDS] == [101, 0, 0, 135]
    assert all(found[i].spans == found[i].pattern_spans for i in corpus)


def test_odd_and_long_texts(spark, make_docs, odd_texts):
    texts = dict(enumerate([*odd_texts, "9" * 50000, "a" * 50000 + "@", "10.0.0.1 " * 5000, "1-" * 20000, "+1" + " " * 50000]))
    found = {r.doc_id: r for r in find_personal_data(make_docs(texts)).collect()}
    for i, text in texts.items():
        assert found[i].pattern_spans == personal_data.written(pattern_spans(text or ""))
    assert found[len(odd_texts) + 2].n_ip == 5000
    assert find_personal_data(make_docs({})).count() == 0
