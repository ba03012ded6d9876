"""Connected components of a link table, by alternating large and small stars.

Each round hangs every node's larger neighbours, then its smaller ones, on the
smallest node it knows.  Links never leave the cluster: a round is two grouped
minima and two joins, and its result is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctwarden.llm.common import discard, stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for the nodes of ``links`` (a, b); ``root`` is the smallest node of its component.

    The result is stored.
    """
    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        root = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(root, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        before, now = now, stored(small.unionByName(low.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        discard(before)
    nodes = stored(now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
    discard(now)
    return nodes
