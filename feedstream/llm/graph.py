"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): the smallest node it is joined to.

    Links are moved step by step to the smallest neighbour, first those to larger nodes, then
    those to smaller ones, until each node hangs on its component's smallest node alone. The
    number of steps grows with the logarithm of the longest path. A node with very many links
    is a group of an aggregation that is merged before the shuffle.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        large = saved(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        moved = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = saved(moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        # Done when every node has one link and no node is both linked and linked to.
        loose = small.groupBy("a").count().where("count > 1").select("a").unionByName(small.select("b").distinct().join(small.select(F.col("a").alias("b")), "b", "left_semi").toDF("a"))
        links = small
        if loose.isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(small.select("b", "b").distinct().toDF("node", "component"))
