"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelens.plans.materialize import materialized


def component_labels(edges: DataFrame) -> DataFrame:
    """Map every node of `edges` (a, b) to the smallest node it can reach.

    Returns (node, root), one row per node that has an edge to another node.
    Edges are rewired until every node points straight at its root: first each
    node's larger neighbours, then its smaller ones, are linked to the smallest
    node among its neighbours and itself.  The number of edges never grows and
    the number of passes is logarithmic in the size of the largest component.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = materialized(links)
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        links = materialized(_link_smaller(_link_larger(links)))


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return (
        both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct()
    )


def _link_smaller(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
    return moved.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct()
