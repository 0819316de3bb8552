"""Projections, filters, casts, joins, sorts and unions.

Thin where Spark already has the operator; each function states the
semantics the reports rely on (NULL handling, join sides, tie-breaks).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.scalars import col_of


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    derive: Mapping[str, Column] | None = None,
    drop: Sequence[str] | None = None,
) -> DataFrame:
    """Select, drop, rename and derive columns in one projection."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if derive:
        out = out.withColumns(dict(derive))
    return out


def normalize_column_names(df: DataFrame, overrides: Mapping[int, str] | None = None) -> DataFrame:
    """Lower-case headers and turn double spaces into ``_``.

    ``overrides`` maps a column position to a name and is applied first, so a
    header that differs from another only by case can be renamed.  A name
    collision that remains raises ``ValueError``.
    """
    overrides = dict(overrides or {})
    names = []
    for i, name in enumerate(df.columns):
        new = overrides.get(i, name)
        names.append(new.strip().lower().replace("  ", "_"))
    seen: dict[str, int] = {}
    for i, n in enumerate(names):
        if n in seen:
            raise ValueError(f"columns {seen[n]} and {i} both normalise to {n!r}; pass an override")
        seen[n] = i
    return df.toDF(*names)


def drop_incomplete_rows(df: DataFrame, ignore: Iterable[str] = ()) -> DataFrame:
    """Drop rows with a NULL in any column except the exempt ones."""
    ignore = set(ignore)
    subset = [c for c in df.columns if c not in ignore]
    return df.dropna(how="any", subset=subset)


def fill_nulls(df: DataFrame, value, cols: Sequence[str]) -> DataFrame:
    """Replace NULLs in the given columns by a constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns to the given Spark SQL types.

    Text holding ``12.0`` reaches an integer type through double.  Unparseable
    values become NULL unless ``strict``.  Booleans keep NULL as NULL (a
    missing flag is not true).
    """
    integral = {"tinyint", "smallint", "int", "integer", "bigint", "byte", "short", "long"}
    out = {}
    for c, t in types.items():
        x = F.col(c)
        src = dict(df.dtypes)[c]
        if t.lower() in integral and src == "string":
            via = x.cast("double") if strict else x.try_cast("double")
            out[c] = via.cast(t) if strict else via.try_cast(t)
        else:
            out[c] = x.cast(t) if strict else x.try_cast(t)
    return df.withColumns(out)


def split_entities(df: DataFrame, column_sets: Mapping[str, tuple[str, Sequence[str]]]) -> dict[str, DataFrame]:
    """Split a pre-joined table into one distinct table per entity.

    ``column_sets`` maps an entity name to ``(key column, columns)``; rows
    whose key is NULL (the entity is absent on that row) are dropped.
    """
    out = {}
    for name, (key, cols) in column_sets.items():
        cols = list(cols)
        if key not in cols:
            cols = [key] + cols
        out[name] = df.select(*cols).where(F.col(key).isNotNull()).distinct()
    return out


def left_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str | Sequence[str],
    right_on: str | Sequence[str] | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left equi-join where key names may differ; clashing columns get suffixes.

    When the key names are equal they appear once in the output.
    """
    lk = [left_on] if isinstance(left_on, str) else list(left_on)
    rk = lk if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    same = lk == rk
    clash = (set(left.columns) & set(right.columns)) - (set(lk) if same else set())
    l2 = left.withColumnsRenamed({c: c + suffixes[0] for c in clash}) if clash else left
    r2 = right.withColumnsRenamed({c: c + suffixes[1] for c in clash}) if clash else right
    if same:
        return l2.join(r2, lk, "left")
    lk2 = [k + suffixes[0] if k in clash else k for k in lk]
    rk2 = [k + suffixes[1] if k in clash else k for k in rk]
    cond = [l2[a] == r2[b] for a, b in zip(lk2, rk2)]
    return l2.join(r2, cond, "left")


def join_on_date(facts: DataFrame, daily: DataFrame, ts: str, day: str) -> DataFrame:
    """Left lookup of a daily table by the calendar date of ``ts`` (same day only).

    Not as-of: a day missing from ``daily`` gives NULLs.  ``daily`` has at
    most one row per calendar day, so its size is bounded by the calendar
    and it is broadcast.
    """
    d = daily.withColumnRenamed(day, "__day")
    joined = facts.join(F.broadcast(d), F.to_date(F.col(ts)) == F.col("__day"), "left")
    return joined.withColumnRenamed("__day", day)


def semi_join(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (``IN (subquery)``)."""
    return df.join(keys, on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``keys``; NULL-safe, unlike ``NOT IN``."""
    return df.join(keys, on, "left_anti")


def attach_scalars(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics frame to every row (an uncorrelated scalar subquery).

    ``stats`` must be a global aggregate (exactly one row), so broadcasting
    it is safe whatever the data size.
    """
    return df.crossJoin(F.broadcast(stats))


def conditional_share(conditions: Mapping[str, Column]) -> list[Column]:
    """Aggregate expressions: share of the group's rows meeting each condition."""
    return [(F.count_if(cond) / F.count(F.lit(1))).alias(name) for name, cond in conditions.items()]


def align_aggregates(frames: Sequence[DataFrame], on: Sequence[str], how: str = "inner") -> DataFrame:
    """Put separately aggregated frames side by side by key (inner or full outer)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, list(on), how)
    return out


def top_k(df: DataFrame, metric: str | Column, k: int, tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """The ``k`` rows with the largest metric; ties broken by ``tiebreak`` ascending.

    Planned as a take-ordered (per-partition top-k, then a merge of k rows
    per partition), never as a full sort.
    """
    return df.orderBy(col_of(metric).desc_nulls_last(), *[col_of(t).asc_nulls_last() for t in tiebreak]).limit(k)


def head_tail(df: DataFrame, n: int, order_by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """First and last ``n`` rows under an explicit order."""
    head = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
    tail = df.orderBy(*[F.col(c).desc_nulls_first() for c in order_by]).limit(n)
    return head, tail


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
