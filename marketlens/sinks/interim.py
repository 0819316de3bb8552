"""Interim tables of jobs with many steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import scratch_path


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that a lost executor costs a re-read and not a re-run."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_batch(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """A stream's micro-batch, written to a new folder and read back in ``spark``, the session that started the stream.

    Every read of a micro-batch runs its stateful steps again, and its own session has no adaptive execution, so a
    table written there by partition gets a file from each task for each partition.
    """
    path = scratch_path(spark, "micro-batch")
    batch.write.parquet(path)
    return spark.read.schema(batch.schema).parquet(path)
