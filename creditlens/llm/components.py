"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.workspace import written


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Each edge with the lowest node that its first node touches."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")


def _toward_lowest(edges: DataFrame) -> DataFrame:
    """One round: every node hands its larger neighbours, then its smaller ones, to the lowest it knows."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (
        _with_lowest(both)
        .where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        .distinct()
    )
    small = _with_lowest(large).select(
        F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge")
    )
    return small.select("edge.*").where("a > b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Node and root (the smallest node reachable) for every node that is not its own root.

    ``edges`` has two long columns a and b; direction, repeats, loops and null ends don't
    matter. Stars are merged until nothing changes, which takes about log2(longest path)
    rounds; every round is written to the shared folder, and a node with very many
    neighbours is only ever aggregated or joined, never gathered.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    seen = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != seen and now[0]:
        seen, edges = now, written(_toward_lowest(edges), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
