"""Joins whose hot keys are spread over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of an even share are dealt in; a key with more rows than one part is hot.
PARTS_A_TASK = 8


def spread_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` on the column ``on``, with hot keys of ``left`` dealt to several tasks.

    Keys are found hot by counting them.  A hot key's rows are dealt in parts by a hash of the whole row, and the rows
    of ``right`` with that key, usually one, are copied to each part.  The result is that of a plain join, but a task
    gets no more than its share even where a key holds half of all rows; unlike the splitting of skewed partitions at
    run time, this also holds for what follows on the same partitioning.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.  Keys that are NULL match nothing.  Equal rows of
    ``left`` stay together, and columns of map type are not supported.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")) * PARTS_A_TASK
    counts = left.groupBy(F.col(on).alias("__key")).agg(F.count(F.lit(1)).alias("n"))
    total = max(left.count(), 1)
    # All keys together have ``total`` rows, so fewer than ``parts`` of them can be hot.
    hot = F.broadcast(counts.select("__key", F.ceil(F.col("n") * parts / total).cast("long").alias("__parts")).where("__parts > 1"))
    dealt = lambda df: df.join(hot, F.col(on).eqNullSafe(F.col("__key")), "left").withColumn("__parts", F.coalesce("__parts", F.lit(1))).drop("__key")
    a = dealt(left).withColumn("__part", F.pmod(F.xxhash64(*left.columns), "__parts")).drop("__parts")
    b = dealt(right).withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__parts") - 1))).drop("__parts")
    return a.join(b, [on, "__part"], how).drop("__part")
