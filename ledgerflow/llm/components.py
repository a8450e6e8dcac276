"""Connected components of a large, sparse graph of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged


def _settled(links: DataFrame) -> bool:
    """Whether every node has one root, and no root has one of its own."""
    ends = links.select(F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("up")),
                                          F.struct(F.col("root").alias("id"), F.lit(0).alias("up")))).alias("end"))
    seen = ends.groupBy("end.id").agg(F.sum("end.up").alias("roots"), F.min("end.up").alias("lowest"))
    return seen.where("roots > 1 or (roots = 1 and lowest = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for links (a, b): the smallest id each linked id can reach.

    Ids without a link and the roots themselves have no row.  Links in which
    either end is null, or both are the same, are ignored.  Each round links
    every node's larger, then its smaller neighbours to its smallest one; the
    neighbour minima are aggregated before they are shuffled, so a node with
    very many links does not gather them in one task.  Rounds grow with the
    logarithm of a component's size and stop when every id has one root.
    """
    current = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    while not _settled(current):
        both = current.unionAll(current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select(
            "node", F.least("node", "low").alias("low"))
        larger = (
            current.select(F.col("root").alias("node"), F.col("node").alias("other")).join(lowest, "node")
            .select(F.col("other").alias("node"), F.col("low").alias("root"))
        )
        up = staged(larger.where("node <> root").distinct(), "links")
        parent = up.groupBy("node").agg(F.min("root").alias("low"))
        hop = up.join(parent, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        current = staged(
            hop.unionAll(parent.select("node", F.col("low").alias("root"))).where("node <> root").distinct(), "links")
    return current
