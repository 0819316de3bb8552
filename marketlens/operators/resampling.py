"""Confidence intervals from resampled rows."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLICATES = 1000
#: Values are summed as whole numbers of this part of a unit, so that the order of rows changes nothing.
UNIT = 1_000_000
_ROWS = 1024


def _poisson_table() -> np.ndarray:
    """How often a row is drawn, for each 16-bit random number: Poisson with a mean of one."""
    chances = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(chances, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _draws(seeds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each row and replicate, how often the row is drawn; it follows from the row's seed alone."""
    x = seeds[:, None] + np.arange(1, REPLICATES // 4 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return table[(x ^ (x >> np.uint64(31))).view(np.uint16)]


def _resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table, sums = _poisson_table(), {}
    for batch in batches:
        group, seed, value = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        for at in range(0, len(seed), _ROWS):
            draws = _draws(seed[at:at + _ROWS].view(np.uint64), table)
            for g in set(group[at:at + _ROWS]):
                own = group[at:at + _ROWS] == g
                n, total = sums.setdefault(g, (np.zeros(REPLICATES, np.int64), np.zeros(REPLICATES, np.int64)))
                n += draws[own].sum(axis=0, dtype=np.int64)
                spent = own & (value[at:at + _ROWS] != 0)
                total += np.einsum("i,ij->j", value[at:at + _ROWS][spent], draws[spent], dtype=np.int64)
    for g, (n, total) in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([g] * REPLICATES), pa.array(np.arange(REPLICATES)), pa.array(n), pa.array(total)], ["group", "replicate", "n", "total"])


def bootstrap_mean_difference(df: DataFrame, value: str, group: str, x: str, y: str, key: str, level: float = 0.95) -> DataFrame:
    """One row with ``lower`` and ``upper`` of the difference in means, ``y`` minus ``x``, if rows were drawn anew.

    Each row of a group is drawn a random number of times, with a mean of one, in each of ``REPLICATES`` repetitions;
    the interval holds the middle ``level`` of their differences.  The numbers follow from ``key``, which is unique
    in a group, so the same rows give the same interval however they are divided.  NULL values count as zero; values are
    taken to six digits after the point.  Rows are read once, and a task passes on two sums per group and repetition.
    Both limits are NULL if a group has no rows.
    """
    rows = df.where(F.col(group).isin(x, y)).select(
        F.col(group).cast("string").alias("group"), F.xxhash64(key, group).alias("seed"), F.round(F.coalesce(F.col(value), F.lit(0)) * UNIT).cast("long").alias("value"))
    sums = rows.mapInArrow(_resample, "group string, replicate long, n long, total long")
    mean = lambda g: F.try_divide(F.sum(F.when(F.col("group") == g, F.col("total")).cast("decimal(38,0)")).cast("double"), F.sum(F.when(F.col("group") == g, F.col("n"))) * UNIT)
    repeated = sums.groupBy("replicate").agg((mean(y) - mean(x)).alias("difference"))
    tail = (1 - level) / 2
    return repeated.agg(F.percentile("difference", F.lit(tail)).alias("lower"), F.percentile("difference", F.lit(1 - tail)).alias("upper"))
