"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir


def _largest_to_smallest(links: DataFrame) -> DataFrame:
    """Large star: every node ties its larger neighbours to its smallest neighbour or itself."""
    both = links.union(links.select("dst", "src"))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Small star: every node ties itself and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = down.groupBy("src").agg(F.min("dst").alias("least"))
    neighbours = down.join(least, "src").where("dst != least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return neighbours.union(least)


def _all_lead_to_roots(links: DataFrame) -> bool:
    """Whether no node has two links to smaller ones, or both has one and is led to."""
    ends = links.select(F.col("src").alias("node"), F.lit(1).alias("down")).union(links.select("dst", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("down").alias("links"), F.min("down").alias("least"))
    return nodes.where("links > 1 OR links = 1 AND least = 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (src, dst): ``node`` and ``component``, the smallest node it reaches.

    Alternates large-star and small-star steps until every node is tied to the smallest one of its component
    alone, so the number of rounds grows with the logarithm of the longest chain. Links that have this form from
    the start need no round. All steps are grouped minima and equi-joins on a node; a node
    with very many links is one partial row per task in the minima, and adaptive execution splits it
    in the joins. ``checkpoint()`` cuts the lineage after each round. Links to a node itself or with a
    null end are left out.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    while not _all_lead_to_roots(links):
        links = _smaller_to_smallest(_largest_to_smallest(links)).distinct().checkpoint()
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    )
