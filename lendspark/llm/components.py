"""Connected components of a large graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lendspark.llm.shared import stage


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return (both.join(smallest, "a").where("b > a and b > root")
            .select(F.col("root").alias("a"), "b").distinct())


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("b").agg(F.min("a").alias("root"))
    met = edges.join(smallest, "b")
    return (met.select(F.col("root").alias("a"), "b")
            .unionByName(met.where("a > root").select(F.col("root").alias("a"), F.col("a").alias("b"))).distinct())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it reaches, for every node with a link to a smaller one.

    `links` has the columns `a` and `b`; direction, repeats and links of a node
    to itself do not matter.  The steps turn any graph into one star per
    component, in a number of rounds that grows with the logarithm of its size;
    a hub's links are never gathered in one place.
    """
    edges = stage(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "links")

    def state(e: DataFrame):
        return e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = state(edges)
    while before[0]:
        edges = stage(_smaller_to_smallest(_to_smallest(edges)), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
