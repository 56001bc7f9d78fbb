"""Connected components of a link table, by star contraction.

Every node ends up linked to the smallest node it can reach. Each round first
links the larger neighbours of a node to its smallest neighbour, then the
smaller ones, so paths shorten by a constant factor. All steps are grouped
minimums and joins; no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import cut


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours on one side of each node to the smallest of them all."""
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        keep = F.col("b") > F.col("a")
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        keep = F.lit(True)
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.where(keep).join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.unionByName(lowest.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(a, b) links between orderable ids -> (node, root), root the smallest id reachable.

    Nodes without links do not appear. Self links, repeated links and links
    given in both directions are harmless; links with a null end are ignored.
    """
    edges = cut(edges.select("a", "b").where("a != b").distinct())
    state = None
    while True:
        edges = cut(_star(_star(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
