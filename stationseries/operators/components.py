"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.session import save_round


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge table (a, b) with the least node it can reach.

    Alternates two steps until nothing changes: every node links its larger neighbours to the least
    node it knows, then its smaller ones. Paths shrink by a constant factor in each round, so the
    number of rounds grows with the logarithm of the longest path. A node with very many neighbours
    costs no more than its edges: minima are aggregated before they are shuffled.

    Returns (node, component), one row for each node that has an edge to another node.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    links = save_round(edges.where("a <> b").select(a.alias("a"), b.alias("b")).distinct())
    known = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        known = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionByName(least.select("a", F.col("least").alias("b"))))
        links = save_round(smaller.distinct())
