"""A live table of buyers: their orders and the pauses between them, from orders read as a stream.

The stream keeps a small state per buyer: the distinct days with orders, how many orders there were, the first and last
time, and the first and last row of the latest day, which are the same row if that day has a single order.  That is
enough to place an order that arrives late, however late, so there is no watermark.  A buyer with very many orders has a
state no longer than the calendar, and each task reduces its orders to such states before they are dealt out by buyer.

State and offsets live in the checkpoint folder.  A batch replaces the rows of the buyers it has seen, by a keyed merge
that skips a batch it already has, so a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlens.sinks.interim import written_batch
from marketlens.sinks.merge import merge_batch, read_merged

#: Files of the output table: a batch rewrites those that hold a buyer it has seen.
PARTS = 64


def _rhythm(orders: DataFrame) -> DataFrame:
    """One row per buyer from ``user_id``, ``at``, ``day`` (a number) and ``row`` (different for each order)."""
    states = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("at").alias("first_order_at"), F.max("at").alias("last_order_at"), F.collect_set("day").alias("days"),
        F.min(F.struct(-F.col("day"), "row"))["row"].alias("first_row"), F.max(F.struct("day", "row"))["row"].alias("last_row"))
    days = F.col("days")
    gaps = F.transform(F.slice(days, 2, F.size(days)), lambda day, i: day - F.get(days, i))
    same_day = F.when(F.col("orders") > 1, 0)
    return states.withColumn("days", F.sort_array("days")).select(
        "user_id", "orders", "first_order_at", "last_order_at", F.coalesce(F.array_max(gaps), same_day).alias("longest_gap_days"),
        F.when(F.col("first_row") != F.col("last_row"), 0).otherwise(F.try_element_at(gaps, F.lit(-1))).alias("last_gap_days"))


def start_buyer_rhythm_stream(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream over the order files in ``source`` that keeps one row per buyer in ``out``.

    It processes every file present and stops; run again with the same checkpoint, it takes up the new ones.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    row = F.struct(F.xxhash64("_metadata.file_path"), "_metadata.row_index")
    orders = reader.parquet(source).select("user_id", F.unix_date(F.to_date("created_ts_msk")).alias("day"), F.col("created_ts_msk").alias("at"), row.alias("row"))
    buyers = _rhythm(orders.where(F.col("user_id").isNotNull() & F.col("at").isNotNull()))

    def upsert(batch: DataFrame, number: int) -> None:
        merge_batch(spark, out, written_batch(spark, batch), f"batch-{number}", ["user_id"], F.pmod(F.xxhash64("user_id"), F.lit(PARTS)).cast("string"), part_follows_key=True)

    return buyers.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run_buyer_rhythm_stream(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str) -> DataFrame:
    """Process the order files not yet seen and return the table of buyers as it is then."""
    start_buyer_rhythm_stream(spark, source, schema, out, checkpoint).awaitTermination()
    return read_merged(spark, out)
