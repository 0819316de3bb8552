"""Chains of references, such as owners of owners, followed to their end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.skew import spread_join
from marketlens.session import scratch_path
from marketlens.sinks.interim import written


def follow_chains(links: DataFrame, node: str, parent: str) -> DataFrame:
    """Per node of ``links``: ``node``, ``end`` (where its chain of parents stops), ``steps`` and ``circular``.

    Every node has one row and so one parent.  A chain that comes back to a node already passed never ends: then
    ``circular`` is true and ``end`` and ``steps`` are NULL, also for nodes that only lead into the circle.

    Each pass looks up where the way so far leads, which doubles the length that is known.  A chain's tail is a chain
    too, so once a pass ends none, all that is left is circular; the passes are as few as the logarithm of the longest
    chain.  Popular parents are spread over several tasks.
    """
    folder = scratch_path(links.sparkSession, "chains")
    ways = written(links.select(F.col(node).alias("node"), F.col(parent).alias("at"), F.lit(1).cast("long").alias("steps"), F.lit(False).alias("ended")), f"{folder}/0")
    before = -1
    for step in range(1, 65):
        onward = ways.select(F.col("node").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"))
        ways = written(spread_join(ways, onward, "at", "left").select(
            "node", F.coalesce("next", "at").alias("at"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("next").isNull().alias("ended")),
            f"{folder}/{step}")
        ended = ways.where("ended").count()
        if ended == before:
            break
        before = ended
    return ways.select("node", F.when(F.col("ended"), F.col("at")).alias("end"), F.when(F.col("ended"), F.col("steps")).alias("steps"), (~F.col("ended")).alias("circular"))
