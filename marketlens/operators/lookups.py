"""Lookups of the last known value of a series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_last_known(rows: DataFrame, series: DataFrame, day: str, series_day: str) -> DataFrame:
    """``rows`` with the values of ``series`` on the latest day that is not after theirs, however long ago.

    ``series`` has at most one row per day; its day shows which one was taken.  Rows before its first day, and those
    without a day, get NULLs.

    The series is first filled to one row per calendar day, which is small enough to broadcast, so ``rows`` are joined
    where they are, on equal days; days after the end of the series look up its last one.
    """
    ordered = Window.orderBy(series_day)  # one row per day: decades are a few thousand rows
    known = series.where(F.col(series_day).isNotNull())
    until = F.coalesce(F.date_sub(F.lead(series_day).over(ordered), 1), F.col(series_day))
    daily = known.select("*", until.alias("__until")).select("*", F.explode(F.sequence(series_day, "__until")).alias("__day")).drop("__until")
    last = known.agg(F.max(series_day).alias("__last"))
    dated = rows.crossJoin(F.broadcast(last)).withColumn("__day", F.when(F.col(day).isNotNull(), F.least(day, "__last"))).drop("__last")
    return dated.join(F.broadcast(daily), "__day", "left").drop("__day")
