"""Percentile-based outlier trims.

Cut-offs are computed once on the unfiltered input, as a one-row (or
one-row-per-group) table of exact percentiles, and joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.aggregates import long_values
from marketlens.operators.ranking import _by_list, _null_safe_join, exact_quantiles


def _cut_name(col: str, p: float) -> str:
    return f"{col}__p{round(p * 1000):04d}"


def percentile_cutoffs(df: DataFrame, wanted: Mapping[str, Sequence[float]], method: str = "disc") -> DataFrame:
    """One row of exact percentiles: column ``<col>__pNNNN`` for each column and fraction.

    All columns are ranked in one pass over an unpivoted copy, NULLs skipped.
    """
    cols = list(wanted)
    probs = sorted({p for ps in wanted.values() for p in ps})
    names = [f"__q{i}" for i in range(len(probs))]
    longf = long_values(df, cols)
    q = exact_quantiles(longf, "value", probs, names=names, by=["column_name"], method=method)
    return q.agg(
        *[
            F.max(F.when(F.col("column_name") == c, F.col(names[probs.index(p)]))).alias(_cut_name(c, p))
            for c, ps in wanted.items()
            for p in ps
        ]
    )


def trim_by_discrete_percentiles(df: DataFrame, bounds: Sequence[tuple[str, float, str]]) -> DataFrame:
    """Keep rows strictly inside discrete-percentile cut-offs of the whole table.

    ``bounds`` lists ``(column, fraction, side)`` with side ``'below'`` (keep
    ``x < cut``) or ``'above'`` (keep ``x > cut``).  Cut-offs are the observed
    values at rank ``ceil(p*n)``.  A NULL in a bounded column, or a value
    equal to its cut-off, drops the row.  The cut-offs form one row, which
    is broadcast.
    """
    wanted: dict[str, list[float]] = {}
    for c, p, _ in bounds:
        wanted.setdefault(c, []).append(p)
    cuts = percentile_cutoffs(df, wanted, "disc")
    cond = F.lit(True)
    for c, p, side in bounds:
        cut = F.col(_cut_name(c, p))
        if side == "below":
            cond = cond & (F.col(c) < cut)
        elif side == "above":
            cond = cond & (F.col(c) > cut)
        else:
            raise ValueError(f"side must be 'below' or 'above', not {side!r}")
    # coalesce: a NULL comparison drops the row.
    return df.crossJoin(F.broadcast(cuts)).where(F.coalesce(cond, F.lit(False))).select(*df.columns)


def trim_by_quantile(
    df: DataFrame,
    col: str,
    lower: float | None = None,
    upper: float | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Keep rows between interpolated quantiles of ``col`` (NULLs are dropped).

    With ``inclusive`` the bounds themselves are kept (``x <= p99``); without
    it they are excluded (``p1 < x < p99``).
    """
    probs = [p for p in (lower, upper) if p is not None]
    q = exact_quantiles(df, col, probs, names=[f"__b{i}" for i in range(len(probs))], method="linear")
    x = F.col(col)
    cond = x.isNotNull()
    i = 0
    if lower is not None:
        cond = cond & ((x >= F.col("__b0")) if inclusive else (x > F.col("__b0")))
        i = 1
    if upper is not None:
        b = F.col(f"__b{i}")
        cond = cond & ((x <= b) if inclusive else (x < b))
    return df.crossJoin(F.broadcast(q)).where(F.coalesce(cond, F.lit(False))).select(*df.columns)


def group_quantile_cutoffs(df: DataFrame, col: str, by: str | Sequence[str], upper: float = 0.99) -> DataFrame:
    """One row per group: the exact interpolated ``upper`` quantile of ``col`` as ``__cut``.

    A small table (one row per group) that a job can write once and apply
    to several frames with :func:`apply_group_cutoffs`.
    """
    return exact_quantiles(df, col, [upper], names=["__cut"], by=_by_list(by), method="linear")


def apply_group_cutoffs(df: DataFrame, cuts: DataFrame, col: str, by: str | Sequence[str],
                        inclusive: bool = True) -> DataFrame:
    """Keep rows at or below (or, not ``inclusive``, below) their group's ``__cut``.

    Groups are matched NULL-safely; rows with a NULL value or with no cut-off are dropped.
    """
    joined = _null_safe_join(df, cuts, _by_list(by))
    x = F.col(col)
    cond = (x <= F.col("__cut")) if inclusive else (x < F.col("__cut"))
    return joined.where(F.coalesce(cond, F.lit(False))).select(*df.columns)


def trim_by_group_quantile(df: DataFrame, col: str, by: str | Sequence[str], upper: float = 0.99,
                           inclusive: bool = True) -> DataFrame:
    """Keep rows at or below the interpolated ``upper`` quantile of their own group.

    Groups are matched NULL-safely; rows with a NULL value are dropped.  The
    per-group cut-off table has one row per group.
    """
    return apply_group_cutoffs(df, group_quantile_cutoffs(df, col, by, upper), col, by, inclusive)
