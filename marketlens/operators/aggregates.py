"""Aggregations and distribution summaries.

All summaries run as ordinary partial/final aggregations; quantiles go
through :mod:`marketlens.operators.ranking`, which never holds a group's
values in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ranking import _by_list, _null_safe_join, exact_quantiles


def count_distinct(df: DataFrame, col: str, by: Sequence[str] = (), name: str = "distinct") -> DataFrame:
    """Exact number of distinct non-NULL values, per group."""
    return df.groupBy(*by).agg(F.count_distinct(col).alias(name))


def discrete_percentile(df: DataFrame, col: str, ps: Sequence[float], by=None, names=None) -> DataFrame:
    """Observed value at rank ``ceil(p*n)`` of the ascending non-NULL values."""
    return exact_quantiles(df, col, ps, names=names, by=by, method="disc")


def continuous_quantile(df: DataFrame, col: str, ps: Sequence[float], by=None, names=None) -> DataFrame:
    """Quantiles interpolated at zero-based position ``p*(n-1)``."""
    return exact_quantiles(df, col, ps, names=names, by=by, method="linear")


def sample_stddev(col: str | Column) -> Column:
    """Standard deviation with divisor ``n-1``; NULL for a single value."""
    return F.stddev_samp(col)


def filter_groups(df: DataFrame, by: Sequence[str], metrics: Mapping[str, Column], min_count: int,
                  count_name: str = "rows") -> DataFrame:
    """Aggregate per group and keep groups with strictly more than ``min_count`` rows."""
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name), *[c.alias(n) for n, c in metrics.items()])
    return agg.where(F.col(count_name) > min_count)


def value_counts(df: DataFrame, col: str, by: Sequence[str] = (), count_name: str = "rows",
                 share_name: str = "share") -> DataFrame:
    """Count and share of each non-NULL value, within each group of ``by``.

    Group totals are a separate aggregate (one row per group) joined back,
    so no task ever holds all the distinct values of a group.
    """
    by = list(by)
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias(count_name))
    totals = counts.groupBy(*by).agg(F.sum(count_name).alias("__total"))
    joined = _null_safe_join(counts, totals, by)
    return joined.withColumn(share_name, F.col(count_name) / F.col("__total")).drop("__total")


def long_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), name: str = "column_name",
                value: str = "value") -> DataFrame:
    """Unpivot numeric columns to ``(by..., column_name, value double)``."""
    stacked = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])
    return stacked.unpivot(list(by), list(cols), name, value) if by else stacked.unpivot([], list(cols), name, value)


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    One output row per group and column; statistics of an all-NULL column
    are NULL with count 0.
    """
    by = list(by)
    longf = long_values(df, cols, by)
    keys = by + ["column_name"]
    moments = longf.groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(longf, "value", [0.25, 0.5, 0.75], names=["q1", "median", "q3"], by=keys)
    joined = _null_safe_join(moments, quart, keys, "left")
    return joined.select(*keys, "count", "mean", "std", "min", "q1", "median", "q3", "max")


def histogram(df: DataFrame, col: str, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Counts in equal-width bins over each group's own range of non-NULL values.

    Bin ``b`` (1..bins) covers ``[lo, hi)`` with edges ``min + k*(max-min)/bins``;
    the last bin also holds the max.  When min equals max every value is in
    bin 1 and all edges equal that value.  Empty bins are listed with 0 rows.
    """
    by = list(by)
    vals = df.select(*by, F.col(col).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    vals = vals.groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__n"))
    rng = vals.groupBy(*by).agg(F.min("__v").alias("__min"), F.max("__v").alias("__max"))
    width = (F.col("__max") - F.col("__min")) / F.lit(float(bins))
    edges = rng.select(
        *by,
        "__min",
        "__max",
        F.array(*[F.col("__min") + F.lit(k) * width for k in range(1, bins)]).alias("__inner"),
    )
    tagged = _null_safe_join(vals, edges, by)
    above = F.size(F.filter("__inner", lambda e: e <= F.col("__v")))
    tagged = tagged.withColumn("__bin", F.when(F.col("__max") == F.col("__min"), F.lit(1)).otherwise(F.lit(1) + above))
    counts = tagged.groupBy(*by, "__bin").agg(F.sum("__n").alias("rows"))
    grid = edges.select(
        *by,
        "__min",
        "__max",
        "__inner",
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("__bin"),
    )
    full = _null_safe_join(grid, counts, by + ["__bin"], "left")
    all_edges = F.concat(F.array(F.col("__min")), F.col("__inner"), F.array(F.col("__max")))
    return full.select(
        *by,
        F.col("__bin").cast("int").alias("bin"),
        F.element_at(all_edges, F.col("__bin")).alias("lo"),
        F.element_at(all_edges, F.col("__bin") + 1).alias("hi"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def iqr_fences(df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Interpolated quartiles and the fences ``q1 - k*IQR`` and ``q3 + k*IQR``."""
    q = exact_quantiles(df, col, [0.25, 0.5, 0.75], names=["q1", "median", "q3"], by=list(by))
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"lower_fence": F.col("q1") - k * iqr, "upper_fence": F.col("q3") + k * iqr})


def box_summary(df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers, outlier count and percent of values below the upper fence.

    Whiskers are the least and greatest values inside the fences
    (inclusive); outliers are values outside them.
    """
    by = list(by)
    vals = df.select(*by, F.col(col).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    fences = iqr_fences(vals, "__v", by, k)
    # Values are counted first, so that a large group is joined as its distinct values and not as its rows.
    tagged = _null_safe_join(vals.groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__n")), fences, by)
    inside = (F.col("__v") >= F.col("lower_fence")) & (F.col("__v") <= F.col("upper_fence"))
    stats = tagged.groupBy(*by).agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.first("lower_fence").alias("lower_fence"),
        F.first("upper_fence").alias("upper_fence"),
        F.min(F.when(inside, F.col("__v"))).alias("low_whisker"),
        F.max(F.when(inside, F.col("__v"))).alias("high_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("__n"))), F.lit(0)).alias("outliers"),
        (F.lit(100.0) * F.coalesce(F.sum(F.when(F.col("__v") < F.col("upper_fence"), F.col("__n"))), F.lit(0)) / F.sum("__n")).alias("pct_below_upper"),
    )
    return stats


def percentile_of_value(df: DataFrame, col: str, values: Mapping[str, float | Column],
                        by: Sequence[str] = ()) -> DataFrame:
    """Percent of non-NULL values strictly below each given value (100 if none reaches it)."""
    x = F.col(col)
    return df.where(x.isNotNull()).groupBy(*by).agg(
        *[(F.lit(100.0) * F.count_if(x < (v if isinstance(v, Column) else F.lit(v))) / F.count(F.lit(1))).alias(n)
          for n, v in values.items()]
    )


def compare_mix(df: DataFrame, period: str, a: str, b: str, dims: Sequence[str],
                a_name: str = "a_share", b_name: str = "b_share") -> DataFrame:
    """Each dimension value's share of period ``a`` rows and of period ``b`` rows, side by side.

    Dimensions are unpivoted to ``(dimension, value as text)``; a value absent
    in a period has share 0 there.  Shares within a dimension and period sum to 1.
    """
    rows = df.where(F.col(period).isin(a, b)).select(
        F.col(period).alias("__p"), *[F.col(d).cast("string").alias(d) for d in dims]
    )
    longf = rows.unpivot(["__p"], list(dims), "dimension", "value")
    counts = longf.groupBy("dimension", "value").agg(
        F.count_if(F.col("__p") == a).alias("__a"),
        F.count_if(F.col("__p") == b).alias("__b"),
    )
    # One row per dimension: bounded by the number of dimensions, so broadcast.
    totals = counts.groupBy("dimension").agg(F.sum("__a").alias("__ta"), F.sum("__b").alias("__tb"))
    joined = counts.join(F.broadcast(totals), "dimension")
    return joined.select(
        "dimension",
        "value",
        F.coalesce(F.try_divide(F.col("__a"), F.col("__ta")), F.lit(0.0)).alias(a_name),
        F.coalesce(F.try_divide(F.col("__b"), F.col("__tb")), F.lit(0.0)).alias(b_name),
    )


def compare_means(df: DataFrame, period: str, a: str, b: str, by: Sequence[str], col: str,
                  a_name: str = "a_mean", b_name: str = "b_mean", change_name: str = "change_pct") -> DataFrame:
    """Mean of ``col`` in periods a and b per group, and ``(b/a - 1)*100``.

    Groups seen in either period appear; the change is NULL when either mean
    is NULL or the ``a`` mean is 0.
    """
    p = F.col(period)
    agg = df.where(p.isin(a, b)).groupBy(*by).agg(
        F.avg(F.when(p == a, F.col(col))).alias(a_name),
        F.avg(F.when(p == b, F.col(col))).alias(b_name),
    )
    change = (F.try_divide(F.col(b_name), F.nullif(F.col(a_name), F.lit(0.0))) - 1) * 100
    return agg.withColumn(change_name, change)


def by_columns(by) -> list[str]:
    """Normalise an optional grouping argument to a list."""
    return _by_list(by)
