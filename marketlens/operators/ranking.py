"""Exact global ranks and quantiles without funnelling a group into one task.

Spark's exact ``percentile`` aggregates keep a map of every distinct value of
a group, and the final merge of a global aggregate runs in a single task.
That is fine for small domains (room counts, flags) but not for prices over
billions of rows.  The operators here compute the same exact answers as a
handful of ordinary shuffles:

1. Count rows per distinct value (map-side combined, so a hot value costs
   one row, not a third of the table).
2. Cut each group's values into ordered slices by magnitude: values of one
   sign within about 0.02 % of each other share a slice.  The slice follows
   from the value alone, so nothing has to be sampled or looked up first.
3. Total each slice, turn the totals into offsets with a window over the
   slice totals, and take a running sum inside each slice.

Between two powers of ten lie about 9,400 slices.  So a group's slice totals
stay small at any number of rows, and its values spread over as many tasks as
the cluster has, in proportion to how many distinct ones there are.

The result is, for every distinct value, the number of rows strictly below
it in its group; quantiles and rank-sum statistics follow from that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices for each factor of e in magnitude, and the offset that keeps every
# magnitude of a double (e^-745 to e^710) on its own side of zero.
SLICES_PER_E = 4096
SLICE_OFFSET = 1000 * SLICES_PER_E


def _by_list(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal; keeps one copy of each key."""
    if not keys:
        return left.crossJoin(F.broadcast(right))
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    joined = left.join(r, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def _slice_of(value: str) -> Column:
    """A number that never falls as the value rises: the ordered slice of a value."""
    v = F.col(value).cast("double")
    magnitude = F.floor(F.least(F.ln(F.abs(v)), F.lit(900.0)) * SLICES_PER_E) + SLICE_OFFSET
    return F.when(v > 0, magnitude).when(v < 0, -magnitude - 1).otherwise(F.lit(0)).cast("bigint")


def cumulative_counts(
    counts: DataFrame,
    value: str,
    weights: str | Sequence[str],
    by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Add, per group, running totals of weight columns over ascending ``value``.

    ``counts`` must hold one row per group and distinct ``value`` (for
    example the output of ``groupBy(*by, value).count()``); NULL values are
    not allowed.  For each weight column ``w`` two columns are added:
    ``w_below`` (sum of ``w`` over strictly smaller values of the group) and
    ``w_total`` (sum over the whole group).
    """
    keys = _by_list(by)
    weights = [weights] if isinstance(weights, str) else list(weights)
    tagged = counts.withColumn("__slice", _slice_of(value))
    totals = tagged.groupBy(*keys, "__slice").agg(*[F.sum(w).alias(f"__st_{w}") for w in weights])
    group_w = Window.partitionBy(*keys)
    before_w = group_w.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "__slice",
        *[F.coalesce(F.sum(f"__st_{w}").over(before_w), F.lit(0)).alias(f"__off_{w}") for w in weights],
        *[F.sum(f"__st_{w}").over(group_w).alias(f"{w}_total") for w in weights],
    )
    with_off = _null_safe_join(tagged, offsets, keys + ["__slice"])
    inner_w = Window.partitionBy(*keys, "__slice").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return with_off.select(
        *counts.columns,
        *[(F.col(f"__off_{w}") + F.coalesce(F.sum(w).over(inner_w), F.lit(0))).alias(f"{w}_below") for w in weights],
        *[F.col(f"{w}_total") for w in weights],
    )


def value_counts_for_ranking(df: DataFrame, value: str, by: str | Sequence[str] | None = None) -> DataFrame:
    """Rows per group and distinct non-NULL value, as ``cnt``."""
    keys = _by_list(by)
    return (
        df.select(*keys, F.col(value).alias("__v"))
        .where(F.col("__v").isNotNull() & ~F.isnan(F.col("__v").cast("double")))
        .groupBy(*keys, "__v")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def _rank_targets(n: Column, probs: Sequence[float], method: str) -> list[tuple[str, Column]]:
    """1-based ranks to fetch for each probability.

    ``disc``: the value at rank ``ceil(p*n)`` (at least 1).
    ``linear``: the values at ranks ``floor(p*(n-1))+1`` and ``ceil(p*(n-1))+1``.
    """
    targets: list[tuple[str, Column]] = []
    for i, p in enumerate(probs):
        if method == "disc":
            targets.append((f"d{i}", F.greatest(F.ceil(F.lit(p) * n), F.lit(1)).cast("bigint")))
        elif method == "linear":
            pos = F.lit(p) * (n - 1)
            targets.append((f"lo{i}", (F.floor(pos) + 1).cast("bigint")))
            targets.append((f"hi{i}", (F.ceil(pos) + 1).cast("bigint")))
        else:
            raise ValueError(f"unknown quantile method {method!r}")
    return targets


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    by: str | Sequence[str] | None = None,
    method: str = "linear",
    count_name: str | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group, computed without one-task buffers.

    ``method='linear'`` interpolates at zero-based position ``p*(n-1)`` of the
    sorted values (pandas' default, ``percentile`` in Spark);
    ``method='disc'`` returns the observed value at rank ``ceil(p*n)``
    (SQL ``percentile_disc``).  NULL and NaN values are skipped; a group
    with no values is absent.  Output: the group columns, one double column
    per probability (named by ``names``) and, if ``count_name`` is given,
    the number of values.
    """
    keys = _by_list(by)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    counts = value_counts_for_ranking(df, value, keys)
    cum = cumulative_counts(counts, "__v", "cnt", keys)

    n = F.col("cnt_total")
    targets = _rank_targets(n, probs, method)
    wanted = F.array(*[F.struct(F.lit(tag).alias("tag"), r.alias("r")) for tag, r in targets])
    covered = F.filter(wanted, lambda t: (t["r"] > F.col("cnt_below")) & (t["r"] <= F.col("cnt_below") + F.col("cnt")))
    hits = cum.select(*keys, "__v", "cnt_total", F.explode(covered).alias("__t"))
    picked = hits.groupBy(*keys).agg(
        F.max("cnt_total").alias("__n"),
        *[F.max(F.when(F.col("__t.tag") == tag, F.col("__v"))).alias(f"__{tag}") for tag, _ in targets],
    )
    cols = []
    for i, (p, name) in enumerate(zip(probs, names)):
        if method == "disc":
            cols.append(F.col(f"__d{i}").cast("double").alias(name))
        else:
            pos = F.lit(p) * (F.col("__n") - 1)
            frac = pos - F.floor(pos)
            lo, hi = F.col(f"__lo{i}").cast("double"), F.col(f"__hi{i}").cast("double")
            cols.append((lo + frac * (hi - lo)).alias(name))
    extra = [F.col("__n").alias(count_name)] if count_name else []
    return picked.select(*keys, *extra, *cols)


def rank_sum_inputs(
    df: DataFrame,
    value: str,
    group: str,
    x,
    y,
    by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Per group: n1, n2, the rank sum of sample x and the tie term sum(t^3 - t).

    Samples are the rows whose ``group`` equals ``x`` or ``y``; NULL values
    are dropped.  Tied values share their mean rank.  All sums are doubles,
    since t^3 overflows a long for about two million ties.
    """
    keys = _by_list(by)
    g = F.col(group)
    counts = (
        df.where(g.isin(x, y))
        .select(*keys, g.alias("__g"), F.col(value).alias("__v"))
        .where(F.col("__v").isNotNull() & ~F.isnan(F.col("__v").cast("double")))
        .groupBy(*keys, "__v")
        .agg(
            F.count_if(F.col("__g") == F.lit(x)).alias("cx"),
            F.count_if(F.col("__g") == F.lit(y)).alias("cy"),
        )
        .withColumn("cnt", F.col("cx") + F.col("cy"))
    )
    cum = cumulative_counts(counts, "__v", "cnt", keys)
    t = F.col("cnt").cast("double")
    midrank = F.col("cnt_below").cast("double") + (t + 1) / 2
    return cum.groupBy(*keys).agg(
        F.sum("cx").cast("double").alias("n1"),
        F.sum("cy").cast("double").alias("n2"),
        F.sum(F.col("cx").cast("double") * midrank).alias("rank_sum_x"),
        F.sum(t * t * t - t).alias("tie_term"),
    )


def builtin_discrete_percentile(df: DataFrame, value: str, p: float, by=None) -> DataFrame:
    """``percentile_disc`` through Spark's built-in aggregate.

    Faster on small inputs, but the aggregate keeps every distinct value of
    a group in one buffer and merges a global one in a single task; use it
    only for columns with few distinct values (counts, flags).
    """
    keys = _by_list(by)
    return df.groupBy(*keys).agg(
        F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{value}`)").alias("p")
    )


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    by: str | Sequence[str] | None = None,
    accuracy: int = 10_000,
    count_name: str | None = None,
) -> DataFrame:
    """Approximate quantiles per group from Spark's bounded quantile sketch.

    Each estimate is an observed value whose rank is within about
    ``n / accuracy`` of the exact one.  One aggregation with bounded memory
    per group; use it for monitoring, never for cut-offs that decide which
    rows survive.
    """
    keys = _by_list(by)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    v = F.col(value)
    g = df.where(v.isNotNull() & ~F.isnan(v.cast("double"))).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.percentile_approx(v.cast("double"), list(probs), accuracy).alias("__q"))
    extra = [F.col("__n").alias(count_name)] if count_name else []
    return g.select(*keys, *extra, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
