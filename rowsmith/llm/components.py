"""Connected components of an undirected graph, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.scratch import Scratch


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for all nodes of ``edges`` (a, b), a component being its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest node
    that it knows (the alternating star method). The paths shrink to stars in a few rounds; each
    is written to the shared folder, so a lost executor costs no earlier round.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state, number = None, 0
    while True:
        edges = scratch.store(edges.distinct(), f"edges{number}")
        # a star forest stays as it is, and so does this fingerprint
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state, number = new, number + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = lowest.select("a", F.col("low").alias("b")).unionByName(
            large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
