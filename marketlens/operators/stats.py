"""Hypothesis tests on aggregated rows.

The heavy lifting (counts, rank sums) is distributed aggregation; the test
statistic is column arithmetic on one row per comparison, and the normal
tail comes from the JVM's ``erfc`` so that tiny p-values keep their digits.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.scalars import normal_sf
from marketlens.operators.ranking import _by_list, cumulative_counts, rank_sum_inputs


def _rank_sum_variance(n1: Column, n2: Column, tie_term: Column) -> Column:
    """Variance of U with the tie correction; NULL for fewer than two values."""
    n = n1 + n2
    return n1 * n2 / 12 * ((n + 1) - F.try_divide(tie_term, n * (n - 1)))


def mann_whitney_u(
    df: DataFrame,
    value: str,
    group: str,
    x,
    y,
    alternative: str = "greater",
    alpha: float = 0.05,
    by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Rank-sum (Mann-Whitney U) test of sample ``x`` against sample ``y``, normal approximation.

    Samples are rows whose ``group`` equals ``x`` or ``y``; NULL values are
    dropped.  Ties share their mean rank; the variance has the tie
    correction and the statistic a 0.5 continuity correction.  ``u`` is the
    statistic of sample x.  Output per group: ``n1, n2, u, z, p_value,
    reject``; ``u``, ``z``, ``p_value`` and ``reject`` are NULL when a
    sample is empty or the variance is 0.
    """
    keys = _by_list(by)
    r = rank_sum_inputs(df, value, group, x, y, keys)
    n1, n2 = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("n1", "n2"))
    u1 = F.col("rank_sum_x") - n1 * (n1 + 1) / 2
    var = _rank_sum_variance(n1, n2, F.col("tie_term"))
    valid = (n1 > 0) & (n2 > 0) & (var > 0)
    sigma = F.sqrt(F.when(valid, var))
    mu = n1 * n2 / 2
    if alternative == "greater":
        z = (u1 - mu - 0.5) / sigma
    elif alternative == "less":
        z = ((n1 * n2 - u1) - mu - 0.5) / sigma
    elif alternative == "two-sided":
        z = (F.greatest(u1, n1 * n2 - u1) - mu - 0.5) / sigma
    else:
        raise ValueError(f"unknown alternative {alternative!r}")
    out = r.select(
        *keys,
        n1.cast("bigint").alias("n1"),
        n2.cast("bigint").alias("n2"),
        F.when(valid, u1).alias("u"),
        z.alias("z"),
    )
    out = out.withColumn("p_value", normal_sf(F.col("z")) if alternative != "two-sided"
                         else F.least(F.lit(1.0), 2 * normal_sf(F.col("z"))))
    return out.withColumn("reject", F.col("p_value") < F.lit(alpha))


def two_proportion_z(x_a: Column, n_a: Column, x_b: Column, n_b: Column,
                     alternative: str = "larger") -> tuple[Column, Column]:
    """Pooled two-proportion z statistic (B against A) and its p-value.

    ``p = (xA+xB)/(nA+nB)``; ``z = (xB/nB - xA/nA) / sqrt(p(1-p)(1/nA + 1/nB))``.
    ``alternative`` is ``larger`` (B converts better), ``smaller`` or
    ``two-sided``.  Both are NULL when an arm is empty or the pooled rate is
    0 or 1.
    """
    xa, na, xb, nb = (c.cast("double") for c in (x_a, n_a, x_b, n_b))
    pooled = F.try_divide(xa + xb, na + nb)
    ok = (na > 0) & (nb > 0) & (pooled > 0) & (pooled < 1)
    z = F.when(ok, (xb / nb - xa / na) / F.sqrt(pooled * (1 - pooled) * (1 / na + 1 / nb)))
    if alternative == "larger":
        p = normal_sf(z)
    elif alternative == "smaller":
        p = normal_sf(-z)
    elif alternative == "two-sided":
        p = F.least(F.lit(1.0), 2 * normal_sf(F.abs(z)))
    else:
        raise ValueError(f"unknown alternative {alternative!r}")
    return z, p


def two_proportion_ztest(summary: DataFrame, arm: str, users: str, converted: str, treatment, control,
                         alternative: str = "larger", alpha: float = 0.05, by: Sequence[str] = ()) -> DataFrame:
    """Pooled z-test of treatment against control conversion, per group.

    ``summary`` holds one row per (group, arm) with user and converter
    counts.  Output per group: ``n_a, x_a, n_b, x_b, z, p_value, reject``
    (a = control, b = treatment).
    """
    a, b = F.col(arm) == F.lit(control), F.col(arm) == F.lit(treatment)
    agg = summary.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(a, F.col(users))), F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce(F.sum(F.when(a, F.col(converted))), F.lit(0)).cast("bigint").alias("x_a"),
        F.coalesce(F.sum(F.when(b, F.col(users))), F.lit(0)).cast("bigint").alias("n_b"),
        F.coalesce(F.sum(F.when(b, F.col(converted))), F.lit(0)).cast("bigint").alias("x_b"),
    )
    z, p = two_proportion_z(F.col("x_a"), F.col("n_a"), F.col("x_b"), F.col("n_b"), alternative)
    return agg.withColumn("z", z).withColumn("p_value", p).withColumn("reject", F.col("p_value") < F.lit(alpha))


def required_sample_size(baseline: float, effect: float, alpha: float = 0.05, power: float = 0.8) -> int:
    """Users per arm needed to detect ``effect`` over ``baseline`` (two-sided), truncated.

    ``pbar = baseline + effect/2``; ``h = |effect| / sqrt(pbar(1-pbar))``;
    ``n = 2((z(1-alpha/2) + z(power)) / h)^2``.  A closed form over the
    design parameters; it reads no data.
    """
    nd = NormalDist()
    pbar = baseline + effect / 2
    h = abs(effect) / (pbar * (1 - pbar)) ** 0.5
    n = 2 * ((nd.inv_cdf(1 - alpha / 2) + nd.inv_cdf(power)) / h) ** 2
    return int(n)


def two_sample_rank_test(
    df: DataFrame,
    value: str,
    group: str,
    x,
    y,
    alpha: float = 0.05,
    by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Sizes, means, interpolated medians and the one-sided rank-sum test (x greater) in one pass.

    All statistics come from one table of per-value counts of both samples
    and one distributed running count over it, so the input is read once.
    Output per group: ``n_x, n_y, mean_x, mean_y, median_x, median_y, u, z,
    p_value, reject`` (test columns NULL when a sample is empty or all
    values tie).
    """
    keys = _by_list(by)
    g = F.col(group)
    v = F.col("__v")
    both = df.where(g.isin(x, y)).select(*keys, g.alias("__g"), F.col(value).cast("double").alias("__v"))
    counts = (
        both
        .where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*keys, "__v")
        .agg(
            F.count_if(F.col("__g") == F.lit(x)).alias("cx"),
            F.count_if(F.col("__g") == F.lit(y)).alias("cy"),
        )
        .withColumn("cnt", F.col("cx") + F.col("cy"))
    )
    cum = cumulative_counts(counts, "__v", ["cx", "cy", "cnt"], keys)

    def median_parts(c: str) -> list[Column]:
        pos = (F.col(f"{c}_total") - 1) / 2
        lo, hi = F.floor(pos) + 1, F.ceil(pos) + 1
        below, here = F.col(f"{c}_below"), F.col(c)
        return [
            F.max(F.when((lo > below) & (lo <= below + here), v)).alias(f"__{c}_lo"),
            F.max(F.when((hi > below) & (hi <= below + here), v)).alias(f"__{c}_hi"),
        ]

    t = F.col("cnt").cast("double")
    midrank = F.col("cnt_below").cast("double") + (t + 1) / 2
    agg = cum.groupBy(*keys).agg(
        F.sum("cx").cast("double").alias("n1"),
        F.sum("cy").cast("double").alias("n2"),
        F.try_divide(F.sum(v * F.col("cx")), F.sum("cx")).alias("mean_x"),
        F.try_divide(F.sum(v * F.col("cy")), F.sum("cy")).alias("mean_y"),
        F.sum(F.col("cx").cast("double") * midrank).alias("rank_sum_x"),
        F.sum(t * t * t - t).alias("tie_term"),
        *median_parts("cx"),
        *median_parts("cy"),
    )
    n1, n2 = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("n1", "n2"))
    u1 = F.col("rank_sum_x") - n1 * (n1 + 1) / 2
    var = _rank_sum_variance(n1, n2, F.col("tie_term"))
    valid = (n1 > 0) & (n2 > 0) & (var > 0)
    z = (u1 - n1 * n2 / 2 - 0.5) / F.sqrt(F.when(valid, var))

    def median(c: str, n_col: Column) -> Column:
        pos = (n_col - 1) / 2
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"__{c}_lo"), F.col(f"__{c}_hi")
        return lo + frac * (hi - lo)

    out = agg.select(
        *keys,
        n1.cast("bigint").alias("n_x"),
        n2.cast("bigint").alias("n_y"),
        "mean_x", "mean_y",
        median("cx", n1).alias("median_x"),
        median("cy", n2).alias("median_y"),
        F.when(valid, u1).alias("u"),
        z.alias("z"),
    )
    return out.withColumn("p_value", normal_sf(F.col("z"))).withColumn("reject", F.col("p_value") < F.lit(alpha))


def required_sample_size_column(baseline: Column, effect: Column, alpha: float = 0.05, power: float = 0.8) -> Column:
    """:func:`required_sample_size` as a column expression over per-row designs (truncated to a whole number)."""
    nd = NormalDist()
    z_sum = nd.inv_cdf(1 - alpha / 2) + nd.inv_cdf(power)
    pbar = baseline + effect / 2
    h = F.abs(effect) / F.sqrt(pbar * (1 - pbar))
    return F.floor(F.lit(2.0) * F.pow(F.lit(z_sum) / h, 2)).cast("bigint")
