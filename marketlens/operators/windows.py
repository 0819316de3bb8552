"""Shares, ranks and gaps between consecutive events.

Window functions here run either on aggregated rows (bounded by the number
of groups) or, for per-key gaps, on a per-key-and-day table, so that one
very active key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.scalars import col_of


def share_within_group(df: DataFrame, col: str, by: Sequence[str], name: str = "share") -> DataFrame:
    """Each row's value divided by the total of its parent group (on aggregated rows)."""
    return df.withColumn(name, F.try_divide(F.col(col).cast("double"), F.sum(col).over(Window.partitionBy(*by))))


def share_of_total(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Each value divided by its column's grand total; ``cols`` maps column to output name.

    The totals are one global aggregate row, broadcast to the rows, which
    avoids a single-partition window.
    """
    totals = df.agg(*[F.sum(c).alias(f"__tot_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(totals))
    out = out.withColumns({n: F.try_divide(F.col(c).cast("double"), F.col(f"__tot_{c}")) for c, n in cols.items()})
    return out.drop(*[f"__tot_{c}" for c in cols])


def rank_groups(df: DataFrame, metric: str | Column, name: str = "rank", by: Sequence[str] = ()) -> DataFrame:
    """``RANK()`` by descending metric: ties share a rank and leave gaps.

    Meant for aggregated rows (for example one per month).
    """
    w = Window.partitionBy(*by).orderBy(col_of(metric).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w))


def days_since_previous(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    name: str = "days_since_prev",
) -> DataFrame:
    """Calendar days from the key's previous row (by ``ts``, then ``tiebreak``) to this row.

    NULL for the key's first row; 0 when the previous row is on the same
    date.  Only the first row of each (key, date) can have a non-zero gap,
    so the work splits into a per-(key, date) aggregate, a window over the
    distinct dates of each key (bounded by the calendar, however active the
    key) and a join back on (key, date).  No window ever runs over a key's
    raw rows.
    """
    day = F.to_date(F.col(ts))
    rows = df.withColumn("__day", day)
    firsts = rows.groupBy(key, "__day").agg(
        F.min(F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("k"))).alias("__first")
    )
    prev = firsts.withColumn(
        "__prev_day", F.lag("__day").over(Window.partitionBy(key).orderBy("__day"))
    )
    joined = rows.join(prev, [key, "__day"], "inner")
    is_first = (F.col(ts) == F.col("__first.t")) & (F.col(tiebreak) == F.col("__first.k"))
    gap = F.when(is_first, F.datediff(F.col("__day"), F.col("__prev_day"))).otherwise(F.lit(0))
    return joined.withColumn(name, gap.cast("int")).drop("__day", "__first", "__prev_day")
