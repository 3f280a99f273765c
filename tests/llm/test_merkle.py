"""The hash tree against one built level by level in plain loops."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ratingforge.llm.merkle import check_documents

DOCS = "doc_id long, source string, lang string, n_chars long, text string, received_text string, tree string"


def plain_leaf(doc_id, source, lang, n_chars, text):
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf its siblings as pairs of what stands before and after, from the leaf up."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, i in enumerate(at):
            run = i // 16 * 16
            paths[leaf].append(("".join(level[run:i]), "".join(level[i + 1:run + 16])))
            at[leaf] = i // 16
        level = [sha256("".join(level[i:i + 16]).encode()).hexdigest() for i in range(0, len(level), 16)]
    return level[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault((row[1] is not None, (row[1] or "").encode()), []).append(row)
    groups = [sorted(groups[key], key=lambda r: (r[0] is not None, r[0], plain_leaf(*r[:5]))) for key in sorted(groups)]
    trees = [plain_tree([plain_leaf(*r[:5]) for r in group]) for group in groups]
    root, above = plain_tree([subroot for subroot, _ in trees])
    for group, (subroot, paths), top in zip(groups, trees, above):
        for row, path in zip(group, paths):
            reached = plain_leaf(*row[:4], row[5])
            for before, after in path + top:
                reached = sha256((before + reached + after).encode()).hexdigest()
            proof = sha256("".join(b + a for b, a in path + top).encode()).hexdigest()
            yield row[0], plain_leaf(*row[:5]), subroot, root, proof, reached, reached == root


def check(spark, rows):
    found = check_documents(spark.createDataFrame(rows, DOCS).repartition(3))
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(expected(rows), key=key)


def test_equals_a_tree_built_in_plain_loops(spark):
    # Trees of 1, 16, 17, 256, 257 and 4113 leaves, and 18 single documents, so that the upper tree has two levels.
    sizes = {None: 17, "": 1, "Z": 16, "a": 256, "ä": 257, "big": 4113} | {f"s{i}": 1 for i in range(18)}
    rows, doc_id = [], 2**53
    for source, size in sizes.items():
        for i in range(size):
            doc_id += 1
            text = None if i % 50 == 7 else "" if i % 50 == 8 else f"Text ü {i}"
            copy = text.lower() if text and i % 5 == 0 else text
            rows.append((doc_id, source, None if i % 3 else "de", len(text or ""), text, copy, "x"))
    check(spark, rows)


def test_repeated_rows_and_missing_ids(spark):
    check(spark, [(1, "a", "de", 1, "x", "x", None)] * 20 + [(None, "a", None, None, None, None, None)] * 2
          + [(1, "a", "de", 1, "y", "y", None), (2, None, "de", 300000, "long " * 60000, "Long " * 60000, None)])


@pytest.mark.parametrize("rows", [[], [(5, None, None, None, None, "not null any more", None)]])
def test_no_or_one_document(spark, rows):
    assert check_documents(spark.createDataFrame([], DOCS)).count() == 0
    if rows:
        check(spark, rows)
