"""Data-quality profiles: types, NULLs, duplicates, attrition and numeric narrowing.

Every profile is one aggregation pass whose single row is unpivoted into
one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_INTEGRAL_LIMITS = (  # narrowest first: (type name, min, max)
    ("tinyint", -(2 ** 7), 2 ** 7 - 1),
    ("smallint", -(2 ** 15), 2 ** 15 - 1),
    ("int", -(2 ** 31), 2 ** 31 - 1),
    ("bigint", -(2 ** 63), 2 ** 63 - 1),
)

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def _unpivot_one_row(agg: DataFrame, cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row frame with columns ``<field>__<col>`` into one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{f}__{i}").alias(f) for f in fields])
        for i, c in enumerate(cols)
    ]
    return agg.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: stored type name, non-NULL count and the table's row count."""
    cols = df.columns
    types = dict(df.dtypes)
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"non_null__{i}") for i, c in enumerate(cols)],
    ).select(
        "*", *[F.lit(types[c].lower()).alias(f"data_type__{i}") for i, c in enumerate(cols)],
        *[F.col("__rows").alias(f"rows__{i}") for i in range(len(cols))],
    )
    return _unpivot_one_row(agg, cols, ["data_type", "non_null", "rows"])


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: number of NULLs and their share of the rows."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"nulls__{i}") for i, c in enumerate(cols)],
    ).select("*", *[F.try_divide(F.col(f"nulls__{i}"), F.col("__rows")).alias(f"null_share__{i}") for i in range(len(cols))])
    return _unpivot_one_row(agg, cols, ["nulls", "null_share"])


def null_patterns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count and share per combination of NULL columns.

    ``pattern`` joins the names of the NULL columns with commas, in the given
    order; it is empty when none is NULL.  At most 2^len(cols) rows.
    """
    pattern = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    counts = df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Surplus rows (rows minus distinct values) for whole rows (``'*'``) and per column.

    NULL counts as a value and two NULLs are equal.
    """
    cols = df.columns
    whole = F.struct(*[F.col(f"`{c}`") for c in cols])
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_distinct(whole).alias("__d_all"),
        *[F.count_distinct(F.struct(F.col(f"`{c}`"))).alias(f"__d_{i}") for i, c in enumerate(cols)],
    )
    rows = [F.struct(F.lit("*").alias("column_name"), (F.col("__rows") - F.col("__d_all")).alias("surplus"))]
    rows += [
        F.struct(F.lit(c).alias("column_name"), (F.col("__rows") - F.col(f"__d_{i}")).alias("surplus"))
        for i, c in enumerate(cols)
    ]
    return agg.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def row_attrition(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows at each stage, rows removed since the previous stage and the percent removed.

    ``stages`` is the ordered list of ``(name, frame)``.  The first stage
    removes 0; the percent is NULL when the previous stage has no rows.
    """
    counts = None
    for i, (name, frame) in enumerate(stages, start=1):
        c = frame.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("stage"), F.lit(i).alias("stage_order"), "rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    prev = F.lag("rows").over(Window.orderBy("stage_order"))
    removed = F.coalesce(prev - F.col("rows"), F.lit(0))
    pct = F.when(F.col("stage_order") == 1, F.lit(0.0)).otherwise(
        F.try_divide(F.lit(100.0) * (prev - F.col("rows")), F.nullif(prev, F.lit(0)))
    )
    return counts.select(
        "stage", F.col("stage_order").cast("int"), "rows", removed.cast("bigint").alias("removed"),
        pct.cast("double").alias("removed_pct"),
    )


def narrow_numeric_types(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: the stored type and the narrowest type that holds every value.

    Whole-number columns take the first of tinyint, smallint, int, bigint
    that holds their min and max; others become float when every value
    survives a round trip through a 32-bit float, else double.  NULLs are
    ignored; a column with no values keeps its type.  One aggregation pass.
    """
    types = dict(df.dtypes)
    cols = [c for c in (cols or df.columns) if types[c] in NUMERIC_TYPES]
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`")
        xd = x.cast("double")
        aggs += [
            F.count(x).alias(f"__n{i}"),
            F.min(xd).alias(f"__min{i}"),
            F.max(xd).alias(f"__max{i}"),
            F.count_if(F.round(xd, 0) != xd).alias(f"__frac{i}"),
            F.count_if(xd.cast("float").cast("double") != xd).alias(f"__lossy{i}"),
        ]
    agg = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        src = types[c]
        fits = [
            (name, (F.col(f"__min{i}") >= F.lit(lo)) & (F.col(f"__max{i}") <= F.lit(hi)))
            for name, lo, hi in _INTEGRAL_LIMITS
        ]
        integral = F.when(fits[0][1], F.lit(fits[0][0]))
        for name, cond in fits[1:]:
            integral = integral.when(cond, F.lit(name))
        integral = integral.otherwise(F.lit("double"))
        narrow = (
            F.when(F.col(f"__n{i}") == 0, F.lit(src))
            .when(F.col(f"__frac{i}") == 0, integral)
            .when(F.col(f"__lossy{i}") == 0, F.lit("float"))
            .otherwise(F.lit("double"))
        )
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(src).alias("source_type"),
                             narrow.alias("narrow_type")))
    return agg.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def downcast_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Recast numeric columns to their narrowest types.

    Returns the recast frame and the chosen types.  The choice is one
    aggregated row per column, so collecting it to the driver is bounded by
    the number of columns.
    """
    choice = {r["column_name"]: r["narrow_type"] for r in narrow_numeric_types(df, cols).collect()}
    recast = df.withColumns({c: F.col(f"`{c}`").cast(t) for c, t in choice.items()})
    return recast, choice
