"""Listing reports over time and price: how long flats stay on the market, and what they should cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import exact_quantiles
from marketlens.plans.listings import CAPITAL
from marketlens.session import scratch_path
from marketlens.sinks.interim import written
from marketlens.sources.tables import scan_table

#: One listing in so many is held out from learning.
HOLD_OUT = 5
#: Listings that a group needs for its own median price.
LEAST_LISTINGS = 10


def _listings(flats: DataFrame, adverts: DataFrame, localities: DataFrame) -> DataFrame:
    region = F.when(F.col("city") == CAPITAL, "capital").otherwise("rest")
    return adverts.join(flats, "id").join(localities.select("city_id", "city"), "city_id").withColumn("region", region)


def listing_survival(flats: DataFrame, adverts: DataFrame, localities: DataFrame) -> DataFrame:
    """Per region, rooms and days on the market: flats at risk, flats removed, and the share still listed.

    Flats that are still listed count as at risk for as long as they have been observed (the Kaplan-Meier estimate).
    Listings are counted per day value first; the running figures go over these counts, which the calendar bounds.
    """
    latest = adverts.agg(F.max("first_day_exposition").alias("latest"))
    listed = _listings(flats, adverts, localities).crossJoin(F.broadcast(latest))
    days = F.coalesce("days_exposition", F.date_diff("latest", "first_day_exposition").cast("double"))
    counts = listed.groupBy("region", "rooms", days.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count("days_exposition").alias("removed"))
    group = Window.partitionBy("region", "rooms")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(group.orderBy(F.desc("days")))).where("removed > 0")
    stays = F.product(1 - F.col("removed") / F.col("at_risk")).over(group.orderBy("days"))
    return at_risk.select("region", "rooms", "days", "at_risk", "removed", stays.alias("still_listed"))


def flat_price_estimates(flats: DataFrame, adverts: DataFrame, localities: DataFrame, folder: str) -> DataFrame:
    """Held-out listings with the price that the others suggest, and the ratio of both.

    The price per square metre is the median of the listings with the same region and rooms, or of the region or of all
    where there are too few.  It is then corrected by how the listings of the same locality, and those of similar size,
    deviate from that: the medians of what is left after each step, which are written below ``folder``.  Without
    listings to learn from there are no estimates.
    """
    priced = _listings(flats, adverts, localities).where("last_price > 0 AND total_area > 0").select(
        "id", "last_price", "total_area", "region", "city_id", F.coalesce("rooms", F.lit(-1)).alias("rooms"), F.floor(F.log2("total_area") * 4).alias("size"))
    learned = priced.where(F.col("id") % HOLD_OUT != 0).withColumn("left", F.log(F.col("last_price") / F.col("total_area")))
    asked = priced.where(F.col("id") % HOLD_OUT == 0).withColumn("log_price", F.log("total_area"))

    learned, asked = (df.withColumn("all", F.lit(True)) for df in (learned, asked))
    for keys in (["all"], ["region"], ["region", "rooms"], ["city_id"], ["region", "size"]):
        medians = exact_quantiles(learned, "left", [0.5], ["step"], by=keys, count_name="n").where((F.col("n") >= LEAST_LISTINGS) | F.lit(keys == ["all"])).drop("n")
        medians = written(medians, f"{folder}/{'-'.join(keys)}")
        step = F.coalesce("step", F.lit(0.0))
        asked = asked.join(medians, keys, "left").withColumn("log_price", F.col("log_price") + step).drop("step")
        learned = learned.join(medians, keys, "left").withColumn("left", F.col("left") - step).drop("step")
    estimate = F.exp("log_price")
    return asked.join(F.broadcast(learned.select("all").limit(1)), "all", "left_semi").select("id", "last_price", estimate.alias("estimate"), (F.col("last_price") / estimate).alias("price_ratio"))


def _tables(spark: SparkSession, root: str) -> list[DataFrame]:
    return [scan_table(spark, root, t) for t in ("flats", "adverts", "localities")]


def run_listing_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long the flats under ``root`` stay on the market."""
    return listing_survival(*_tables(spark, root))


def run_flat_price_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Estimated prices of the held-out flats under ``root``."""
    return flat_price_estimates(*_tables(spark, root), scratch_path(spark, "flat-prices"))


LISTING_SURVIVAL_SQL = """
WITH l AS (SELECT CASE WHEN city = 'Capital City' THEN 'capital' ELSE 'rest' END AS region, rooms, days_exposition AS gone,
                  coalesce(days_exposition, ((SELECT max(first_day_exposition) FROM adverts) - first_day_exposition)::DOUBLE) AS days
           FROM adverts JOIN flats USING (id) JOIN localities USING (city_id)),
c AS (SELECT region, rooms, days, count(*) AS n, count(gone) AS removed FROM l GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY region, rooms ORDER BY days DESC) AS at_risk FROM c)
SELECT region, rooms, days, at_risk::BIGINT, removed, product(1 - removed / at_risk) OVER (PARTITION BY region, rooms ORDER BY days) FROM r WHERE removed > 0
"""
