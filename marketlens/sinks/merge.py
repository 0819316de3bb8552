"""Keyed merge of batches into a Parquet table, safe to replay and to stop at any point.

A key keeps the partition it was first inserted into, so replacing a row
rewrites the partition that holds the old row, and only partitions that a
batch touches are rewritten.  The table has two folders:

* ``data/version=<id>/part=<value>``: the full content of the partitions that
  one step has rewritten, in a new folder each time;
* ``log``: one small file per step, with its number, its version, the batches
  it merged and the partitions it replaced.

A reader takes every partition from its latest logged version.  A step is
published by its log file alone.  If it stops before that, readers still see
the table as it was, its data folder is never read, and running the batch
again starts from that table; if it stops after, the batch is skipped.
Earlier versions are not removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PART, VERSION = "part", "version"
_LOG = "step bigint, version string, batches array<string>, parts array<string>"


def _log(spark: SparkSession, target: str) -> DataFrame:
    """The table's log; empty if nothing was merged yet."""
    try:
        return spark.read.schema(_LOG).parquet(f"{target}/log")
    except AnalysisException:
        return spark.createDataFrame([], _LOG)


def _current(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """The table's rows with their partition: of each partition, the latest logged version."""
    live = _log(spark, target).select("step", VERSION, F.explode("parts").alias(PART)).groupBy(PART).agg(
        F.max_by(VERSION, "step").alias(VERSION))
    if schema is None:
        schema = StructType([f for f in spark.read.parquet(f"{target}/data").schema.fields if f.name not in (PART, VERSION)])
    full = StructType([*schema.fields, StructField(VERSION, StringType()), StructField(PART, StringType())])
    return spark.read.schema(full).parquet(f"{target}/data").join(live, [VERSION, PART], "left_semi").drop(VERSION)


def _same_key(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    """Equal keys, with NULL equal to NULL; ``right`` has its key columns prefixed."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"__{k}"]) for k in key])


def _keys(df: DataFrame, key: Sequence[str], *more: Column) -> DataFrame:
    return df.select(*[F.col(k).alias(f"__{k}") for k in key], *more)


def stage_batch(spark: SparkSession, target: str, batch: DataFrame, key: Sequence[str], first_part: str | Column,
                part_follows_key: bool = False) -> str:
    """Write the new content of every partition the batch touches as a new version; returns the version.

    ``first_part`` (a column name or expression over the batch) gives the
    partition of a key seen for the first time; choose it so that a
    partition holds many keys (a day, a month).  The batch must hold one row
    per key.  With ``part_follows_key`` a key always has the same partition,
    and the table's keys need not be searched for it.
    """
    value = (F.col(first_part) if isinstance(first_part, str) else first_part).cast("string")
    # A label that is never NULL, so that rows without a partition value have a partition too.
    placed = batch.withColumn(PART, F.coalesce(F.concat(F.lit("="), value), F.lit("-")))
    if not _log(spark, target).isEmpty():
        current = _current(spark, target, batch.schema)
        if not part_follows_key:
            known = _keys(current, key, F.col(PART).alias("__part"))
            placed = placed.join(known, _same_key(placed, known, key), "left").withColumn(
                PART, F.coalesce("__part", PART)).select(*batch.columns, PART)
        changed = _keys(batch, key)
        # The partitions of a batch are few: sent to every task, they spare the table's rows a shuffle by partition.
        touched = current.join(F.broadcast(placed.select(PART).distinct()), PART, "left_semi")
        content = touched.join(changed, _same_key(touched, changed, key), "left_anti").select(*batch.columns, PART).unionByName(placed)
    else:
        content = placed
    version = uuid.uuid4().hex
    # Adaptive execution gives a large partition several tasks and packs small ones together.
    content.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{target}/data/{VERSION}={version}")
    return version


def _staged_parts(spark: SparkSession, target: str, version: str) -> list[str]:
    """The partitions of a staged version, from the names of its folders; no row is read."""
    try:
        files = spark.read.schema(f"{PART} string").parquet(f"{target}/data/{VERSION}={version}").inputFiles()
    except AnalysisException:  # an empty batch has written no partition
        return []
    # Spark escapes a value in the folder's name, and that name in the file's address.
    return sorted({unquote(unquote(f.split("/")[-2])).removeprefix(f"{PART}=") for f in files})


def publish_batch(spark: SparkSession, target: str, version: str, batch_ids: Sequence[str]) -> None:
    """Make a staged version the current one of its partitions, by one log file."""
    last = _log(spark, target).agg(F.max("step")).first()[0]
    entry = [((last or 0) + 1, version, list(batch_ids), _staged_parts(spark, target, version))]
    spark.createDataFrame(entry, _LOG).coalesce(1).write.mode("append").parquet(f"{target}/log")


def merge_batch(spark: SparkSession, target: str, batch: DataFrame, batch_id: str, key: Sequence[str],
                first_part: str | Column, part_follows_key: bool = False) -> bool:
    """Merge one batch on ``key`` (insert new keys, replace existing ones); False if it was already merged."""
    return merge_batches(spark, target, [(batch_id, batch)], key, first_part, part_follows_key=part_follows_key) == 1


def _latest_per_key(batches: Sequence[tuple[str, DataFrame]], key: Sequence[str]) -> DataFrame:
    """Union of consecutive batches keeping, per key, the row of the latest batch."""
    tagged = reduce(DataFrame.unionByName, [b.withColumn("__seq", F.lit(seq)) for seq, (_, b) in enumerate(batches)])
    cols = [c for c in batches[0][1].columns if c not in key]
    latest = tagged.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("__seq")).alias("__r"))
    return latest.select(*key, *[F.col(f"__r.{c}").alias(c) for c in cols]).select(*batches[0][1].columns)


def merge_batches(spark: SparkSession, target: str, batches: Iterable[tuple[str, DataFrame]], key: Sequence[str],
                  first_part: str | Column, group: int = 1, part_follows_key: bool = False) -> int:
    """Merge batches in delivery order; returns how many were applied (logged batches are skipped).

    With ``group > 1``, up to that many consecutive deliveries are merged in
    one step (the latest delivery wins for a key), which gives the same table
    with fewer jobs; their ids are logged together.
    """
    applied = 0
    pending: dict[str, DataFrame] = {}

    def flush() -> None:
        nonlocal applied
        ids = F.array(*map(F.lit, pending))
        logged = _log(spark, target).select(F.explode(F.array_intersect("batches", ids)).alias("id")).distinct().collect() if pending else []
        for row in logged:
            del pending[row["id"]]
        if pending:
            steps = list(pending.items())
            batch = steps[0][1] if len(steps) == 1 else _latest_per_key(steps, key)
            publish_batch(spark, target, stage_batch(spark, target, batch, key, first_part, part_follows_key), list(pending))
            applied += len(steps)
        pending.clear()

    for batch_id, batch in batches:
        pending.setdefault(batch_id, batch)
        if len(pending) >= group:
            flush()
    flush()
    return applied


def read_merged(spark: SparkSession, target: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The merged table without its partition column."""
    t = _current(spark, target)
    return t.select(*columns) if columns else t.drop(PART)
