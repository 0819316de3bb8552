"""Game-shop reports: sales per item and period from stored daily summaries, items bought together, and player segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.scalars import round_half_up
from marketlens.operators.ranking import exact_quantiles
from marketlens.plans.game import PLAYER_SPEND_PROFILE_SQL, player_spend_profile
from marketlens.session import scratch_path
from marketlens.sinks.interim import written
from marketlens.sources.tables import scan_table

#: Size of a summary's buyer sketch, as a power of two: 0.7% standard error.
BUYER_BITS = 14
#: Size of a summary's price sketch: ranks are within about half a percent.
PRICE_SIZE = 800
#: Shares of players up to the cut-offs between low, middle and high.
SEGMENT_SHARES = (0.5, 0.9)
OFFERS = 10


def daily_item_summaries(purchases: DataFrame) -> DataFrame:
    """One row per item and day: purchases, and mergeable sketches of their buyers and prices."""
    return purchases.where("amount IS NOT NULL").groupBy("item_code", F.to_date("purchased_at").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.hll_sketch_agg("id", BUYER_BITS).alias("buyers"), F.kll_sketch_agg_double("amount", PRICE_SIZE).alias("prices"))


def item_sales(summaries: DataFrame) -> DataFrame:
    """Purchases, estimated buyers and price percentiles per item and calendar week and month, from daily summaries.

    A new day costs its own summary only; the purchases of earlier days are not read again.
    """
    period = lambda name: F.struct(F.lit(name).alias("period"), F.trunc("day", name).alias("period_start"))
    merged = summaries.select("*", F.explode(F.array(period("week"), period("month"))).alias("p")).groupBy("item_code", "p").agg(
        F.sum("purchases").alias("purchases"), F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers"), F.kll_merge_agg_double("prices", PRICE_SIZE).alias("prices"))
    price = lambda p: F.kll_sketch_get_quantile_double("prices", F.lit(p).cast("double"))
    return merged.select("item_code", "p.*", "purchases", "buyers", price(0.5).alias("p50"), price(0.9).alias("p90"), price(0.99).alias("p99"))


def _count_pairs(items: int):
    """Counts, for lists of item numbers, how many have each pair of items; a task passes on one row for each pair."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((items, items), np.int64)
        for batch in batches:
            lists = batch.column(0)
            ends, numbers = lists.offsets.to_numpy(), lists.values.to_numpy()
            for start, end in zip(ends[:-1], ends[1:]):
                own = numbers[start:end]
                both[own[:, None], own] += 1
        a, b = np.nonzero(both)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(both[a, b])], ["a", "b", "buyers"])
    return count


def items_bought_together(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """For each item name, the ``OFFERS`` others that its buyers buy most above what chance would give.

    Purchases become one set of items per player.  Tasks count pairs in a table of all items, which the catalogue bounds,
    so the pairs of a player are never rows; only the tasks' counts are shuffled.
    """
    names = items.select("item_name").distinct()
    numbered = names.select("item_name", (F.row_number().over(Window.orderBy("item_name")) - 1).cast("long").alias("item"))  # the catalogue, not sales
    numbered = written(numbered, scratch_path(purchases.sparkSession, "catalogue"))
    catalogue = items.join(numbered, "item_name").select("item_code", "item")
    baskets = purchases.where("amount <> 0").select("id", "item_code").join(catalogue, "item_code").groupBy("id").agg(F.collect_set("item").alias("items"))
    pairs = baskets.select("items").mapInArrow(_count_pairs(numbered.count()), "a long, b long, buyers long").groupBy("a", "b").agg(F.sum("buyers").alias("both"))
    pairs = written(pairs, scratch_path(purchases.sparkSession, "pairs"))
    players = baskets.agg(F.count(F.lit(1)).alias("players"))
    single = lambda s: pairs.where("a = b").select(F.col("a").alias(s), F.col("both").alias(f"buyers_{s}")).join(numbered.select(F.col("item").alias(s), F.col("item_name").alias(f"name_{s}")), s)
    excess = F.col("both") - F.col("buyers_a") * F.col("buyers_b") / F.col("players")
    judged = pairs.where("a <> b").join(single("a"), "a").join(single("b"), "b").crossJoin(F.broadcast(players)).withColumn("excess", excess)
    # Whole numbers decide, so that rounding cannot part equal values.
    exact = F.col("both").cast("decimal(19,0)") * F.col("players").cast("decimal(18,0)") - F.col("buyers_a").cast("decimal(19,0)") * F.col("buyers_b").cast("decimal(18,0)")
    ranked = judged.where(exact > 0).withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy(exact.desc(), "name_b")))
    return ranked.where(F.col("rank") <= OFFERS).select(
        F.col("name_a").alias("item_name"), "rank", F.col("name_b").alias("other_item"), F.col("buyers_a").alias("item_buyers"), F.col("buyers_b").alias("other_buyers"),
        F.col("both").alias("both_buyers"), "excess")


def player_segments(profile: DataFrame) -> DataFrame:
    """Per race and segment: players and spend, with their shares of the race.

    Players without spend, or without purchases, are ``none``; of the others, about half are ``low``, the top tenth is
    ``high``, and the rest ``middle``.  Equal values are in one segment.
    """
    rows = profile.select("race", round_half_up(F.coalesce("spend", F.lit(0.0)), 2).alias("spend"), F.col("purchases").cast("double").alias("purchases"))
    for value in ("spend", "purchases"):
        cuts = exact_quantiles(rows.where(F.col(value) > 0), value, SEGMENT_SHARES, [f"{value}_low", f"{value}_middle"], method="disc")
        rows = rows.join(F.broadcast(cuts), how="left")
    segment = lambda v: F.when(~(F.col(v) > 0), "none").when(F.col(v) <= F.col(f"{v}_low"), "low").when(F.col(v) <= F.col(f"{v}_middle"), "middle").otherwise("high")
    found = rows.groupBy("race", segment("spend").alias("spend_segment"), segment("purchases").alias("frequency_segment")).agg(F.count(F.lit(1)).alias("players"), F.sum("spend").alias("spend"))
    whole = lambda c: F.sum(c).over(Window.partitionBy("race"))  # a row for each race and segment
    return found.select("race", "spend_segment", "frequency_segment", "players", (F.col("players") / whole("players")).alias("player_share"), "spend",
                        F.try_divide("spend", whole("spend")).alias("spend_share"))


def run_item_sales_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Writes the daily item summaries of the purchases under ``root`` and reports weeks and months from them."""
    return item_sales(written(daily_item_summaries(scan_table(spark, root, "purchases")), scratch_path(spark, "item-days")))


def run_items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Offers for each item sold under ``root``."""
    return items_bought_together(scan_table(spark, root, "purchases"), scan_table(spark, root, "game_items"))


def run_player_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of the players under ``root``."""
    return player_segments(player_spend_profile(*(scan_table(spark, root, t) for t in ("players", "purchases", "races"))))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT id, item_name FROM purchases JOIN game_items USING (item_code) WHERE amount <> 0),
n AS (SELECT count(DISTINCT id) AS players FROM b), c AS (SELECT item_name, count(*) AS buyers FROM b GROUP BY 1),
p AS (SELECT x.item_name AS a, y.item_name AS b, count(*) AS nboth FROM b x JOIN b y ON x.id = y.id AND x.item_name <> y.item_name GROUP BY 1, 2),
r AS (SELECT p.*, ca.buyers AS na, cb.buyers AS nb, players, row_number() OVER (PARTITION BY a ORDER BY nboth::HUGEINT * players - ca.buyers::HUGEINT * cb.buyers DESC, b) AS rank
      FROM p JOIN c ca ON a = ca.item_name JOIN c cb ON b = cb.item_name, n WHERE nboth::HUGEINT * players > ca.buyers::HUGEINT * cb.buyers)
SELECT a, rank, b, na, nb, nboth, nboth - na * nb / players FROM r WHERE rank <= 10
"""

PLAYER_SEGMENTS_SQL = f"""
WITH p AS (SELECT race, round(coalesce(spend, 0), 2) AS spend, purchases FROM ({PLAYER_SPEND_PROFILE_SQL})),
s AS (SELECT quantile_disc(spend, 0.5) AS a, quantile_disc(spend, 0.9) AS b FROM p WHERE spend > 0),
f AS (SELECT quantile_disc(purchases, 0.5) AS c, quantile_disc(purchases, 0.9) AS d FROM p WHERE purchases > 0),
g AS (SELECT race, CASE WHEN NOT spend > 0 THEN 'none' WHEN spend <= a THEN 'low' WHEN spend <= b THEN 'middle' ELSE 'high' END AS ss,
             CASE WHEN NOT purchases > 0 THEN 'none' WHEN purchases <= c THEN 'low' WHEN purchases <= d THEN 'middle' ELSE 'high' END AS fs,
             count(*) AS players, sum(spend) AS spend FROM p, s, f GROUP BY 1, 2, 3)
SELECT race, ss, fs, players, players / sum(players) OVER w, spend, spend / nullif(sum(spend) OVER w, 0) FROM g WINDOW w AS (PARTITION BY race)
"""
