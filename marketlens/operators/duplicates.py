"""Distinct values, key overlap and duplicate handling.

De-duplication is expressed as aggregation (partial aggregation on the map
side), not as a window over each key, so a key repeated on a third of all
rows costs one row per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ranking import _null_safe_join


def distinct_values(df: DataFrame, cols: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Each column's distinct non-NULL values as text, with the number of rows holding them."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    longf = text.unpivot([], list(cols), "column_name", "value")
    return (
        longf.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def _membership(named_keys: Mapping[str, DataFrame]) -> DataFrame:
    """One row per distinct non-NULL key with a 0/1 flag per table (one shuffle)."""
    names = list(named_keys)
    tagged = None
    for i, (name, frame) in enumerate(named_keys.items()):
        k = frame.columns[0]
        part = frame.select(
            F.col(k).alias("__key"),
            *[F.lit(1 if j == i else 0).alias(f"__in_{n}") for j, n in enumerate(names)],
        ).where(F.col("__key").isNotNull())
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("__key").agg(*[F.max(f"__in_{n}").alias(f"__in_{n}") for n in names])


def key_containment(left: DataFrame, right: DataFrame) -> DataFrame:
    """Counts of distinct non-NULL keys in the left only, in both, and in the right only.

    Each input's first column is its key.
    """
    m = _membership({"l": left, "r": right})
    l, r = F.col("__in_l") == 1, F.col("__in_r") == 1
    return m.agg(
        F.count_if(l & ~r).alias("left_only"),
        F.count_if(l & r).alias("both"),
        F.count_if(~l & r).alias("right_only"),
    )


def key_overlap(named_keys: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct keys of each table and the size of every pairwise intersection.

    One row per pair ``(table_a, table_b)``: ``keys_a``, ``keys_b``, ``common``.
    """
    names = list(named_keys)
    m = _membership(named_keys)
    counts = m.agg(
        *[F.count_if(F.col(f"__in_{n}") == 1).alias(f"__n_{n}") for n in names],
        *[F.count_if((F.col(f"__in_{a}") == 1) & (F.col(f"__in_{b}") == 1)).alias(f"__c_{a}__{b}")
          for a, b in combinations(names, 2)],
    )
    pairs = [
        F.struct(F.lit(a).alias("table_a"), F.lit(b).alias("table_b"), F.col(f"__n_{a}").alias("keys_a"),
                 F.col(f"__n_{b}").alias("keys_b"), F.col(f"__c_{a}__{b}").alias("common"))
        for a, b in combinations(names, 2)
    ]
    return counts.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Remove repeated whole rows; NULLs compare equal."""
    return df.distinct()


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order_by`` (ascending).

    Planned as a ``min_by`` aggregation, so it combines on the map side.
    NULL keys form a group of their own.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), order).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)


def duplicate_rows(df: DataFrame, keys: Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Every row whose key occurs on two or more rows, the first included.

    Keys compare NULL-safely.  The per-key counts are an aggregate joined
    back, never a window over each key's rows.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)
    return _null_safe_join(df, counts, keys)
