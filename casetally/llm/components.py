"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm import tables


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node and component.

    `links` has two columns of comparable nodes.  Each round hangs the larger
    neighbours of every node, then the others, on its smallest neighbour
    (alternating large and small stars), until every node hangs on the smallest
    of its component.  The number of rounds grows with the logarithm of the
    longest chain, and no step needs all neighbours of a node in one task.
    Smallest nodes themselves aren't listed; without links there are no rows.
    """
    a, b = links.columns
    down = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node <> component")
    down, before = tables.saved(down.distinct(), "links"), None
    while True:
        now = down.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if now == before or not now[0]:
            return down
        before = now
        both = down.unionByName(down.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.where("component > node").join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        hung = large.join(least, "node")
        others = hung.where("component <> least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        down = tables.saved(least.withColumnRenamed("least", "component").unionByName(others).distinct(), "links")
