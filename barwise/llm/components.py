"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _links_to_least(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours of each node `a` to the least node among them and `a`.

    `edges` has each link as (a, b).  Upwards, neighbours above `a` are linked; else those below and `a`.
    The least is an aggregate joined back, so a node with very many links is spread over tasks.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = edges.join(least, "a")
    if upwards:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node that has a link, as (`node`, `component`).

    `edges` has columns `a` and `b` of any type with an order.  Links to larger neighbours and to
    smaller ones are moved to the least node by turns, which ends after a number of turns that grows
    with the logarithm of the component, with one link from every node to its component's least.
    """
    stars, before = edges.where("a <> b").select("a", "b"), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = materialize(_links_to_least(both, upwards=True).distinct(), "components")
        down = stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        stars = materialize(_links_to_least(down, upwards=False).where("a <> b").distinct(), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
