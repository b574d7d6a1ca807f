"""Connected components by alternating star operations, and the co-purchase graph built on them.

Every link points from a larger node to a smaller one.  Each round moves links on
to the smallest node that their end is linked to, then ties each node and its
smaller neighbours to the smallest of them.  Long chains shrink by a constant factor
per round, so the number of rounds grows with the logarithm of the longest
path.  The rounds end when the links form stars around the smallest nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.operators.baskets import unordered_pairs
from invoicelake.session import work_root


def _moved_on(links: DataFrame) -> DataFrame:
    """Each link's source linked to the smallest node that its end is linked to."""
    lowest = links.groupBy(F.col("src").alias("dst")).agg(F.min("dst").alias("_lowest"))
    return links.join(lowest, "dst", "left").select("src", F.coalesce("_lowest", "dst").alias("dst"))


def _tied(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours linked to the smallest of them."""
    lowest = links.withColumn("_lowest", F.min("dst").over(Window.partitionBy("src")))
    return lowest.select(F.when(F.col("dst") == F.col("_lowest"), F.col("src")).otherwise(F.col("dst")).alias("src"), F.col("_lowest").alias("dst")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either has a single link or is only the end of others' links."""
    ends = links.select(F.explode(F.map_from_arrays(F.array("src", "dst"), F.array(F.lit(1), F.lit(0)))).alias("node", "out"))
    nodes = ends.groupBy("node").agg(F.sum("out").alias("links"), F.min("out").alias("least"))
    return nodes.where("links > least").isEmpty()


def component_links(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` that are not the smallest of their component.

    ``edges`` is read several times, so it should be a table or a checkpoint.
    """
    work_root(edges.sparkSession)
    links = edges.where(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    while True:
        links = _tied(_moved_on(links)).checkpoint()
        if _are_stars(links):
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (smallest node reachable) for the undirected ``src, dst`` edges.

    Nodes whose only edge leads to themselves form their own component.
    """
    work_root(edges.sparkSession)
    edges = edges.select("src", "dst").distinct().checkpoint()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return nodes.join(component_links(edges), "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def product_communities(baskets_df: DataFrame, min_baskets: int = 5) -> DataFrame:
    """``productname, component, size``: names linked by at least ``min_baskets`` shared baskets."""
    links = unordered_pairs(baskets_df).where(F.col("pair_count") >= F.lit(min_baskets)).select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    )
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("productname"), "component", "size")
