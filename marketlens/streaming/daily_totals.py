"""Restartable streaming daily totals with exact distinct counts.

Spark's streaming aggregations cannot count distinct values directly.  The
stream therefore keeps one running partial per (day, group..., entity):
rows and sum.  Each micro-batch's changed partials are merged into a Parquet
table keyed by (day, group..., entity) with :mod:`marketlens.sinks.merge`,
and the daily totals are one ordinary aggregation over that table
(``count(*)`` of partials is the exact distinct count).

Restart safety: the stream's offsets and aggregation state live in its
checkpoint folder; a micro-batch that is replayed after a stop re-merges the
same cumulative partials, which replaces rows with themselves.  There is no
watermark: every row counts, however late it arrives, so the state keeps one
partial per key for good.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlens.sinks.interim import written_batch
from marketlens.sinks.merge import merge_batch, read_merged


def partial_totals_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    ts: str,
    groups: Sequence[str],
    entity: str,
    measure: str,
    out: str,
    checkpoint: str,
    day_col: str | None = None,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start a stream over the files in ``source`` that keeps per-(day, groups, entity) partials in ``out``.

    The day is the calendar date of ``ts`` (or the column ``day_col`` when
    given).  Runs with ``availableNow``: it processes every file present and
    stops; running it again with the same checkpoint picks up only new files.
    """
    reader = spark.readStream.schema(schema).format(file_format).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.load(source)
    keys = ["day", *groups, entity]
    day = F.col(day_col) if day_col else F.to_date(F.col(ts))
    partial = rows.groupBy(day.alias("day"), *groups, entity).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(measure).alias("amount"))

    target = f"{out}/partials"

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        # Partials are filed by month: a micro-batch touches few partitions.
        merge_batch(spark, target, written_batch(spark, batch.select(*keys, "rows", "amount")), f"epoch-{epoch_id}",
                    keys, F.date_format("day", "yyyy-MM"), part_follows_key=True)

    return (partial.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_totals(spark: SparkSession, out: str, groups: Sequence[str] = ()) -> DataFrame:
    """Per day (and group): rows, distinct entities and the summed measure, from the stream's partials."""
    partials = read_merged(spark, f"{out}/partials")
    return partials.groupBy("day", *groups).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("entities"),
        F.sum("amount").alias("amount"),
    )


def start_purchases_daily_stream(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream purchase files into per-(day, player) partials (no lateness limit)."""
    return partial_totals_stream(spark, source, schema, "purchased_at", [], "id", "amount", out, checkpoint,
                                 max_files_per_trigger=max_files_per_trigger)


def purchases_daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """Per purchase day: purchases, distinct buyers and spend, from the stream's output."""
    t = daily_totals(spark, out)
    return t.select("day", F.col("rows").alias("purchases"), F.col("entities").alias("buyers"),
                    F.col("amount").alias("spend"))


def start_ticket_orders_daily_stream(spark: SparkSession, source: str, schema: StructType, out: str,
                                     checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream order files into per-(day, currency, user) partials (no lateness limit)."""
    return partial_totals_stream(spark, source, schema, "created_ts_msk", ["currency_code"], "user_id", "revenue",
                                 out, checkpoint, day_col="created_dt_msk",
                                 max_files_per_trigger=max_files_per_trigger)


def ticket_orders_daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """Per order day and currency: orders, distinct users and revenue, from the stream's output."""
    t = daily_totals(spark, out, ["currency_code"])
    return t.select(F.col("day").alias("created_dt_msk"), "currency_code", F.col("rows").alias("orders"),
                    F.col("entities").alias("users"), F.col("amount").alias("revenue"))


def write_daily_totals(spark: SparkSession, totals: DataFrame, out: str) -> DataFrame:
    """Write the daily totals table to ``out/daily`` (replacing the previous one) and return it."""
    totals.write.mode("overwrite").parquet(f"{out}/daily")
    return spark.read.parquet(f"{out}/daily")


def run_purchases_daily_stream(spark: SparkSession, source: str, schema: StructType, out: str,
                               checkpoint: str) -> DataFrame:
    """Process the purchase files not yet seen, then write and return the daily totals table."""
    start_purchases_daily_stream(spark, source, schema, out, checkpoint).awaitTermination()
    return write_daily_totals(spark, purchases_daily_totals(spark, out), out)


def run_ticket_orders_daily_stream(spark: SparkSession, source: str, schema: StructType, out: str,
                                   checkpoint: str) -> DataFrame:
    """Process the order files not yet seen, then write and return the daily totals table."""
    start_ticket_orders_daily_stream(spark, source, schema, out, checkpoint).awaitTermination()
    return write_daily_totals(spark, ticket_orders_daily_totals(spark, out), out)
