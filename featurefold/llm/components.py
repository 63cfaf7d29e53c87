"""Connected components of a graph given as links, for duplicate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefold.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest reachable node.

    Each round hangs the larger neighbours of every node below its smallest
    neighbour, then the smaller ones likewise, until every node points at its
    root. Both steps are a grouped minimum and a join, so a node with very many
    links is combined before the shuffle and split by adaptive execution. Every
    round is checkpointed in the shared folder.
    """
    edges = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), "low")
                 .toDF("a", "b").union(low.where("low < a").toDF("a", "b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").where("b > low").select("b", "low").toDF("a", "b")
                 .union(least.toDF("a", "b"))).distinct()
        edges = cut_lineage(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if now == state:
            break
        state = now
    roots = edges.select("b").distinct()
    return edges.toDF("node", "root").union(roots.select("b", "b")).toDF("node", "root")
