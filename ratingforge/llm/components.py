"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingforge.session import cut_lineage


def _edge_state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a link.

    ``links`` holds two long columns, in any order and with repeats; a null or a
    node linked to itself is no link. Returns (node, component), one row per
    node; no rows for no links.

    Each round hangs the neighbours of every node onto its smallest neighbour,
    first the larger ones, then the smaller ones. The number of edges never
    grows, and the number of rounds is about the logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = cut_lineage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where("u != v").distinct())
    state = _edge_state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")) \
            .select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").where("v > u") \
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v != m") \
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(smaller.unionByName(lowest.select("u", F.col("m").alias("v")))
                            .distinct())
        before, state = state, _edge_state(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
