"""A hash tree over documents that shows whether a single document is still the same.

Every document is a leaf. Up to ARITY neighbouring digests together make the digest above
them, first within each source and then over the tops of all sources, up to one root. Only
every STORED_LEVELS-th level is kept. To prove a document, the levels in between are worked
out again, for one aligned subtree of SPAN kept nodes at a time, and dropped afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratingforge.llm.storage import stored
from ratingforge.operators.keys import with_dense_index

#: Digests under one node, levels from one stored level to the next, and nodes of a subtree between two.
ARITY, STORED_LEVELS = 16, 2
SPAN = ARITY ** STORED_LEVELS

CHECKED = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """Digest of one document's values, each with its length, so that none can run into the next."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


def levels(nodes: list[str], total: int) -> list[list[str]]:
    """The levels of one subtree, from its stored nodes to its top. The tree has ``total`` nodes as low as these."""
    found = [list(nodes)]
    for height in range(STORED_LEVELS):
        if total > ARITY ** height:
            below = found[-1]
            found.append([digest("".join(below[at:at + ARITY])) for at in range(0, len(below), ARITY)])
    return found


def siblings(found: list[list[str]], at: int) -> list[str]:
    """What stands before and after node ``at`` in its run, and the same for each node above it, up to the top."""
    path = []
    for level in found[:-1]:
        start = at - at % ARITY
        path += ["".join(level[start:at]), "".join(level[at + 1:start + ARITY])]
        at //= ARITY
    return path


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf and the siblings on its way up lead to."""
    for before, after in zip(path[::2], path[1::2]):
        leaf = digest(before + leaf + after)
    return leaf


@F.pandas_udf(StringType())
def top(nodes: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series([levels(n, t)[-1][0] for n, t in zip(nodes, total)], dtype=object)


def build(nodes: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Store every STORED_LEVELS-th level of some trees.

    ``nodes`` holds the leaves: tree, total (leaves of the tree), pos (from 0), digest, and
    columns to keep with them. Returns the stored levels, lowest first, with one row for each
    subtree, and the root of every tree.
    """
    most, layers, roots = nodes.agg(F.max("total")).first()[0] or 0, [], []
    while True:
        kept = [c for c in nodes.columns if c not in ("tree", "total", "pos")]
        subtrees = nodes.groupBy("tree", "total", F.floor(F.col("pos") / SPAN).alias("subtree")) \
            .agg(F.sort_array(F.collect_list(F.struct("pos", *kept))).alias("nodes")) \
            .select("tree", "total", "subtree", *[F.col(f"nodes.{c}").alias(c) for c in kept])
        layers.append(stored(subtrees, f"{name}_{len(layers) * STORED_LEVELS}"))
        tops = layers[-1].select("tree", "total", "subtree", top("digest", "total").alias("digest"))
        roots.append(tops.where(F.col("total") <= SPAN).select("tree", "digest"))
        if most <= SPAN:
            return layers, stored(reduce(DataFrame.unionByName, roots), f"{name}_roots")
        nodes = tops.where(F.col("total") > SPAN).select(
            "tree", F.ceil(F.col("total") / SPAN).alias("total"), F.col("subtree").alias("pos"), "digest")
        most = -(-most // SPAN)


def paths_below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every node of some subtrees, the siblings on its way to the root of all.

    The node's place in its level names the subtree below it.
    """
    for batch in batches:
        for tree, total, subtree, nodes, path in batch.itertuples(index=False):
            found = levels(nodes, total)
            yield pd.DataFrame({"tree": tree, "subtree": range(subtree * SPAN, subtree * SPAN + len(nodes)),
                                "path": [siblings(found, at) + list(path) for at in range(len(nodes))]})


def paths_down(subtrees: DataFrame) -> DataFrame:
    return subtrees.select("tree", "total", "subtree", "digest", "path") \
        .mapInPandas(paths_below, "tree long, subtree long, path array<string>")


def with_paths(layers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The subtrees of the lowest level, each with the siblings on the way from its top to the root of all.

    ``roots`` holds the path of every tree's root, and columns to hand down.
    """
    handed, below = [c for c in roots.columns if c not in ("tree", "path")], None
    for number, layer in reversed(list(enumerate(layers))):
        found = layer.where(F.col("total") <= SPAN).join(roots, "tree")
        if below is not None:
            found = found.unionByName(layer.where(F.col("total") > SPAN).join(below, ["tree", "subtree"])
                                      .join(roots.select("tree", *handed), "tree"))
        if number:
            below = paths_down(found)
    return found


def check_documents(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Build the tree over ``docs`` and check a received copy of every text against its root.

    ``docs`` holds doc_id, source, lang, n_chars, text and the column ``received``. Returns
    doc_id, the document's leaf, the subroot of its source, the root, the digest of its proof
    (all siblings, from the leaf up), the root that the received copy leads to with this proof,
    and whether that is the root.

    Each row is a leaf of its own, rows with a repeated or null doc_id as well; null ids and
    the null source come first. An empty table gives no rows.
    """
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select("source", "doc_id", leaf_digest(*rest, F.col("text")).alias("digest"),
                       leaf_digest(*rest, F.col(received)).alias("received"))
    leaves = with_dense_index(rows, ["source", "doc_id", "digest", "received"], "place", start=0)
    sources = leaves.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("total"))
    sources = stored(with_dense_index(sources, ["first"], "tree", start=0)
                     .select(F.col("source").alias("of"), "first", "total", "tree"), "sources")
    nodes = leaves.join(sources, F.col("source").eqNullSafe(F.col("of"))) \
        .select("tree", "total", (F.col("place") - F.col("first")).alias("pos"), "digest", "doc_id", "received")
    layers, subroots = build(nodes, "documents")
    above, roots = build(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(sources.count()).alias("total"),
                                         F.col("tree").alias("pos"), "digest"), "sources")
    found = roots.first()
    root = found["digest"] if found else ""
    start = docs.sparkSession.createDataFrame([(0, [])], "tree long, path array<string>")
    paths = paths_down(with_paths(above, start)).select(F.col("subtree").alias("tree"), "path")
    tops = subroots.withColumnRenamed("digest", "subroot").join(paths, "tree")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for total, ids, leaves, copies, path, subroot in batch.itertuples(index=False):
                found, rows = levels(leaves, total), []
                for at, (doc_id, leaf, copy) in enumerate(zip(ids, leaves, copies)):
                    proof = siblings(found, at) + list(path)
                    reached = fold(copy, proof)
                    rows.append((doc_id, leaf, subroot, root, digest("".join(proof)), reached, reached == root))
                yield pd.DataFrame(rows, columns=CHECKED)

    # Ids go through pandas as text: as numbers, a null among them would cost them digits.
    return with_paths(layers, tops) \
        .select("total", F.col("doc_id").cast("array<string>"), "digest", "received", "path", "subroot") \
        .mapInPandas(check, " string, ".join(CHECKED) + " boolean").withColumn("doc_id", F.col("doc_id").cast("long"))
