"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodspark.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (``a``, ``b``) to one row (``node``, ``component``) for every linked node but the roots.

    The component is the smallest node reachable. Each turn links every node's larger
    neighbours, then its smaller ones, to its smallest neighbour; the depth of a component
    falls by a constant factor a turn. Turns are checkpointed, so a lost executor costs at
    most one of them. A component of any size stays a list of links, never one row or group.
    """
    shared_dir(links.sparkSession)
    now = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .where("a <> b").distinct().checkpoint())
    state = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
        now = small.distinct().checkpoint()
        seen = now.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
