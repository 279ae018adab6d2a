"""Connected components of an undirected graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    return (both.join(least, "src").filter(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    near = edges.join(least, "src").filter(F.col("dst") != F.col("least")) \
        .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return near.unionByName(least.select("src", F.col("least").alias("dst"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")))
                 .first())


def linked_components(edges: DataFrame) -> DataFrame:
    """(node, comp): the smallest node reachable from every node that has a link.

    ``edges`` holds undirected (src, dst) pairs of any orderable type; loops, repeats and
    null ends are ignored. Both contractions keep the components and never add edges, and
    the graph is a set of stars around the smallest nodes once a round changes nothing,
    which takes a number of rounds logarithmic in the longest path. Smallest neighbours
    are found by a grouped minimum and joined back, so a node with very many links is
    combined before the shuffle and its join can be split.
    """
    shared_dir(edges.sparkSession)
    e = edges.select("src", "dst").dropna() \
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
        .filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    before = _digest(e)
    while before[0]:
        e = _small_star(_large_star(e)).checkpoint()
        after = _digest(e)
        if after == before:
            break
        before = after
    return (e.select(F.col("src").alias("node"), F.col("dst").alias("comp"))
            .unionByName(e.select(F.col("dst").alias("node"), F.col("dst").alias("comp")).distinct()))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, comp) for every row of ``nodes``; a node without links is its own component."""
    linked = linked_components(edges)
    return (nodes.select("node").join(linked, "node", "left")
            .select("node", F.coalesce("comp", "node").alias("comp")))
