"""Connected components of an undirected graph held as an edge DataFrame.

Edges are rewired to ever smaller neighbours, first those to larger nodes, then those to
smaller ones, until every node hangs directly on the smallest node of its component. The
number of rounds grows with the logarithm of the longest chain, and there is no limit to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.session import ensure_checkpoint_dir


def _rewired(edges: DataFrame, nearest: DataFrame) -> DataFrame:
    """``src, dst, low``: each edge with the smallest neighbour of ``src``."""
    return edges.join(nearest.groupBy("src").agg(F.min("dst").alias("low")).checkpoint(), "src")


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    several = links.groupBy("src").count().where("count > 1").select("src")
    return several.unionByName(links.select(F.col("dst").alias("src")).join(links.select("src"), "src", "left_semi")).isEmpty()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(src, dst)`` to ``cluster``, the smallest node of its component.

    Returns ``(node, cluster)``, one row per node that has an edge. Edges with a null end
    are ignored.
    """
    ensure_checkpoint_dir(spark)
    edges = edges.select("src", "dst").where("src is not null and dst is not null")
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct().checkpoint()
    links = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    while not _settled(links):
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        with_self = both.unionByName(links.select("dst", F.col("dst").alias("src")))
        large = _rewired(both, with_self).where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct().checkpoint()
        small = _rewired(large, large)
        links = small.where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst")).unionByName(small.select("src", F.col("low").alias("dst"))).distinct().checkpoint()
    return nodes.join(links, nodes.node == links.src, "left").select("node", F.coalesce("dst", "node").alias("cluster"))
