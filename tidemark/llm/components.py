"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node`` and ``root``.

    ``links`` has two ``bigint`` columns ``a`` and ``b``, in any order and with
    any repeats.  Every step ties all larger neighbours of a node to its smallest
    neighbour, then all smaller ones, which keeps the components and shortens
    paths to stars in about log(nodes) steps.  A node with very many links is
    folded before its minimum is shuffled, and only plain joins touch its links,
    which Spark splits when they are skewed.  Each step is written to the shared
    folder.
    """
    edges = stored(_downward(links.select("a", "b")), "links")
    state = None
    while (now := _summary(edges)) != state:
        state = now
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        upward = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = upward.groupBy("a").agg(F.min("b").alias("root"))
        below = upward.join(smallest, "a").select("b", "root").union(smallest.select("a", "root"))
        edges = stored(_downward(below.toDF("a", "b")), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _summary(edges: DataFrame) -> tuple:
    """A fingerprint of the set of links that changes when the set does."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())
