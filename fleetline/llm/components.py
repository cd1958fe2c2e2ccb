"""Connected components of a link table by distributed union-find.

The links are rewritten until they form stars: alternately every node's larger
neighbours, then its smaller ones, are linked to the smallest neighbour it
knows.  Each pass is a set of aggregations and joins on narrow rows; the
number of passes grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetline.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (a, b) that is not itself a root.

    ``root`` is the smallest node that can be reached.  Links with a null end
    and links of a node with itself are ignored; repeated links do no harm.
    """
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links, before = _kept(links.where("high <> low").distinct())
    while True:
        links, after = _kept(_small_star(_large_star(links)))
        if after == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = after


def _kept(links: DataFrame) -> tuple[DataFrame, dict]:
    """The written links with their number and a checksum."""
    seen = Observation()
    links = links.observe(seen, F.count(F.lit(1)).alias("links"), F.bit_xor(F.xxhash64("high", "low")).alias("sum"))
    return written(links, "links"), seen.get


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, or the node itself."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(least).distinct()
