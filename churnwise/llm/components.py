"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point neighbours of every node at the least node among them.

    The large star moves a node's greater neighbours, the small star the node itself and
    its lesser ones.  Least nodes come from a grouping with map-side combining, so a node
    with a third of all links is no burden to one task.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = stored(both.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    near = both.join(least, "a").withColumn("least", F.least("a", "least"))
    moved = near.where("b > a") if large else near.where("b != least")
    stars = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (stars if large else stars.unionByName(least.select("a", F.col("least").alias("b")))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Class of every linked node: node, root (the least node of its class).

    ``links`` has two comparable columns a and b; order, repeats and loops do not matter.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        links = stored(_star(stored(_star(links, large=True), "large-stars"), large=False), "small-stars")
