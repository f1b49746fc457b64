"""Connected components of an edge table, in a few rounds of grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect neighbours of each node to the smallest node around it: the
    larger neighbours, or the node and its smaller ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = both.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = least.select("a", F.col("low").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every node
    of ``edges`` (columns a and b, longs).

    Alternates between linking larger and smaller neighbours to the smallest
    node nearby until nothing changes, which takes about as many rounds as the
    logarithm of the longest path.  Each round is written to the shared folder.
    """
    def tidy(e: DataFrame) -> DataFrame:
        return e.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(e: DataFrame):
        return e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = materialize(tidy(edges), "components")
    before = state(edges)
    for _ in range(max_rounds):
        if before[0] == 0:
            break
        edges = materialize(tidy(_star(tidy(_star(edges, larger=True)), larger=False)), "components")
        after = state(edges)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("components did not settle")
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
