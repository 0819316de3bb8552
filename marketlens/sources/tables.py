"""Named table scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` (``root/name.parquet``).

    Filters and projections applied later are pushed into the Parquet scan
    by the optimizer, so callers select only the columns they use.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, root).flats`` scans ``root/flats.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return scan_table(self._spark, self._root, name)
