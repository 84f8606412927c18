"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.store import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node it is connected to)
    for every node that a link joins to another one.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each link is
    replaced by one to a smaller node, so the table never outgrows the links,
    and long chains shorten by half or more in a round. Null nodes and loops
    are ignored.
    """
    a, b = F.col(left), F.col(right)
    stars = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .distinct(), "links")
    mark = None
    while True:
        both = stars.union(stars.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.join(lowest, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node")
        stars = stored(small.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
                       .union(lowest.select("node", "low")).distinct(), "stars")
        last, mark = mark, stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == last:
            roots = stars.select("root", "root").distinct()
            return stars.union(roots).toDF("node", "component")
