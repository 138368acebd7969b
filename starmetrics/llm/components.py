"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: columns ``node`` and ``root``.

    ``links`` has two bigint columns ``a`` and ``b``.  Rounds of two steps turn
    every component into a star around its least node: each node hands its larger
    neighbours, then its smaller ones, to the least node it knows.  The number of
    rounds grows with the logarithm of the number of nodes.
    """
    edges, before = stored(_falling(links)), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = _falling(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
        edges = stored(_falling(smaller.select("e.a", F.col("e.least").alias("b"))))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _falling(links: DataFrame) -> DataFrame:
    """Each link once, the larger node first, without loops."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
