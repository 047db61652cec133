"""Connected components of a large graph by alternating stars.

Each round links every node to the smallest node that it sees: first its larger neighbours, then its
smaller ones. The graph turns into stars around the smallest node of each component within a number
of rounds that grows with the logarithm of its size. Minima are combined before the shuffle, so a
node with very many neighbours is no burden, and every round is stored, so a lost executor costs no
earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextitem.llm.common import stored


def _with_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with the smallest of the node and its others."""
    least = pairs.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    return pairs.join(least, "node")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node in ``links`` (a, b): the smallest node of its component."""
    edges = links.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    while True:
        both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).union(edges.select(F.col("high").alias("node"), F.col("low").alias("other")))
        large = _with_least(both).where(F.col("other") > F.col("node")).select(F.col("least").alias("other"), F.col("other").alias("node")).distinct()
        large = stored(large, "components-large")
        star = _with_least(large)
        small = star.select(F.col("least").alias("low"), F.col("other").alias("high")).union(star.select(F.col("least").alias("low"), F.col("node").alias("high")))
        small = stored(small.where("low < high").distinct(), "components-small")
        # Only stars are left when no node is both a centre and a point, or a point of two centres.
        points = small.groupBy("high").agg(F.count(F.lit(1)).alias("centres"))
        centres = small.select(F.col("low").alias("high")).distinct()
        unsettled = points.where("centres > 1").select("high").union(points.join(centres, "high").select("high"))
        if unsettled.isEmpty():
            return small.select(F.col("high").alias("node"), F.col("low").alias("root")).union(small.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
        edges = small
