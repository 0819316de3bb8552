"""In-game monetisation reports: payers, purchase statistics, item popularity and races.

Inputs: ``players`` (one row per player), ``purchases`` (the fact table, one
row per purchase; ``id`` is the player), ``races`` and ``game_items`` (small
dimensions).  Purchases are first aggregated per player (or per item and
player) on the map side, so a player or item holding a large share of all
purchases never reaches a join or a final aggregate as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.scalars import round_half_up, safe_ratio
from marketlens.operators.ranking import approx_quantiles, exact_quantiles
from marketlens.session import scratch_path
from marketlens.sources.tables import scan_table


def payer_share(players: DataFrame) -> DataFrame:
    """Distinct players, payers (sum of the flag) and the mean flag over all rows (3 digits)."""
    return players.agg(
        F.count_distinct("id").alias("users"),
        F.sum("payer").cast("bigint").alias("payers"),
        round_half_up(F.avg("payer"), 3).alias("payer_share"),
    )


def payer_share_by_race(players: DataFrame, races: DataFrame) -> DataFrame:
    """Per race name: distinct players, payers and payers over players (3 digits).

    Players whose race is unknown drop out.
    """
    j = players.select("id", "payer", "race_id").join(races.select("race_id", "race"), "race_id", "inner")
    g = j.groupBy("race").agg(F.count_distinct("id").alias("users"), F.sum("payer").cast("bigint").alias("payers"))
    return g.select("race", "users", "payers", round_half_up(safe_ratio("payers", "users"), 3).alias("payer_share"))


def purchase_amount_stats(purchases: DataFrame) -> DataFrame:
    """Count, sum, min, max, mean, discrete median and sample deviation of amounts, and the smallest non-zero amount.

    The six statistics are rounded to whole numbers, the smallest non-zero
    amount to 2 digits (halves away from zero).  The median is the observed
    amount at rank ``ceil(n/2)``, computed by the distributed exact ranker.
    """
    a = F.col("amount")
    stats = purchases.agg(
        F.count(a).alias("purchases"),
        F.sum(a).alias("total"),
        F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"),
        F.avg(a).alias("mean_amount"),
        F.stddev_samp(a).alias("stddev_amount"),
        F.min(F.when(a != 0, a)).alias("min_nonzero"),
    )
    med = exact_quantiles(purchases, "amount", [0.5], names=["median_amount"], method="disc")
    j = stats.join(F.broadcast(med), how="left")  # both sides are single global rows
    return j.select(
        "purchases",
        *[round_half_up(c, 0).alias(c) for c in ("total", "min_amount", "max_amount", "mean_amount", "median_amount",
                                                 "stddev_amount")],
        round_half_up("min_nonzero", 2).alias("min_nonzero"),
    )


def zero_purchase_share(purchases: DataFrame) -> DataFrame:
    """Purchases with amount exactly 0, purchases with any amount, and their ratio (4 digits)."""
    a = F.col("amount")
    g = purchases.agg(F.count_if(a == 0).alias("zero_purchases"), F.count(a).alias("purchases"))
    return g.withColumn("zero_share", round_half_up(safe_ratio("zero_purchases", "purchases"), 4))


def _per_player(purchases: DataFrame) -> DataFrame:
    """Purchase counters per player id (one row per id; combined on the map side)."""
    a = F.col("amount")
    return purchases.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(a > 0).alias("paid_rows"),
        F.sum(F.when(a > 0, a)).alias("paid_sum"),
        F.sum(a).alias("amount_sum"),
        F.min("purchased_at").alias("first_at"),
        F.max("purchased_at").alias("last_at"),
    )


def payer_activity(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Buying activity of paying and non-paying players, positive purchases only.

    Per payer flag: buyers, purchases per buyer truncated to a whole number,
    and spend per buyer rounded to a whole number.
    """
    pos = purchases.where(F.col("amount") > 0).groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    j = pos.join(players.select("id", "payer"), "id", "inner")
    g = j.groupBy("payer").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("n").alias("n"), F.sum("s").alias("s")
    )
    return g.select(
        "payer",
        F.when(F.col("payer") == 1, "payer").otherwise("non-payer").alias("payer_label"),
        F.col("buyers").cast("bigint"),
        safe_ratio("n", "buyers", integer=True).alias("purchases_per_buyer"),
        round_half_up(safe_ratio("s", "buyers"), 0).alias("spend_per_buyer"),
    )


def item_popularity(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Per item name (as stored): non-zero purchases, their share, and the share of players who bought it.

    Item codes that share a name merge.  ``buyer_share`` divides the item's
    distinct buyers by the distinct players over all purchases, zero
    amounts included (7 digits).
    """
    a = F.col("amount")
    per = purchases.where(a.isNotNull() & (a != 0)).groupBy("item_code", "id").agg(F.count(F.lit(1)).alias("n"))
    named = per.join(items.select("item_code", "item_name"), "item_code", "inner")
    by_name_player = named.groupBy("item_name", "id").agg(F.sum("n").alias("n"))
    by_name = by_name_player.groupBy("item_name").agg(F.sum("n").alias("purchases"), F.count(F.lit(1)).alias("buyers"))
    totals = by_name.agg(F.sum("purchases").alias("__all"))
    everyone = purchases.agg(F.count_distinct("id").alias("__players"))
    out = by_name.crossJoin(F.broadcast(totals)).crossJoin(F.broadcast(everyone))
    return out.select(
        "item_name",
        F.col("purchases").cast("bigint"),
        safe_ratio("purchases", "__all").alias("purchase_share"),
        round_half_up(safe_ratio("buyers", "__players"), 7).alias("buyer_share"),
    )


def race_purchase_activity(players: DataFrame, purchases: DataFrame, races: DataFrame) -> DataFrame:
    """Per race: players, buyers, buyer share, payers among buyers, and purchase frequency and size.

    Buyers have a purchase with amount > 0; the payer count takes payers with
    any purchase row, so its ratio to buyers can exceed 1.  Races with no
    buyer or no such payer are left out.  Rounding halves away from zero.
    """
    pp = _per_player(purchases).select("id", "rows", "paid_rows", "paid_sum")
    j = (
        players.select("id", "payer", "race_id")
        .join(races.select("race_id", "race"), "race_id", "inner")
        .join(pp, "id", "left")
    )
    g = j.groupBy("race").agg(
        F.count_distinct("id").alias("users"),
        F.count_distinct(F.when(F.col("paid_rows") > 0, F.col("id"))).alias("buyers"),
        F.count_distinct(F.when((F.col("payer") == 1) & (F.col("rows") > 0), F.col("id"))).alias("payers"),
        F.sum("paid_rows").alias("n"),
        F.sum("paid_sum").alias("s"),
    ).where((F.col("buyers") > 0) & (F.col("payers") > 0))
    return g.select(
        "race", F.col("users").cast("bigint"), F.col("buyers").cast("bigint"),
        round_half_up(safe_ratio("buyers", "users"), 2).alias("buyer_share"),
        round_half_up(safe_ratio("payers", "buyers"), 2).alias("payer_buyer_share"),
        round_half_up(safe_ratio("n", "buyers"), 0).alias("purchases_per_buyer"),
        round_half_up(safe_ratio("s", "n"), 2).alias("mean_purchase"),
        round_half_up(safe_ratio("s", "buyers"), 2).alias("spend_per_buyer"),
    )


def player_spend_profile(players: DataFrame, purchases: DataFrame, races: DataFrame) -> DataFrame:
    """One row per player, buyers or not: race, payer flag, purchase counts, spend and first and last purchase."""
    pp = _per_player(purchases)
    j = (
        players.select("id", "payer", "race_id")
        .join(races.select("race_id", "race"), "race_id", "left")
        .join(pp, "id", "left")
    )
    return j.select(
        "id", "race", "payer",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.col("paid_rows"), F.lit(0)).cast("bigint").alias("paid_purchases"),
        F.coalesce(F.col("amount_sum"), F.lit(0.0)).alias("spend"),
        F.col("first_at").alias("first_purchase_at"),
        F.col("last_at").alias("last_purchase_at"),
    )


# Validation rules in the order they are checked; the first failure names the reason.
VALIDATION_RULES = ("unknown_player", "unknown_item", "bad_amount", "missing_time")


def check_purchases(purchases: DataFrame, players: DataFrame, items: DataFrame) -> DataFrame:
    """Purchases with a ``reason`` column: NULL for a valid row, else the first failed rule.

    A row fails when its player or item is unknown, its amount is NULL or
    negative, or its time is missing.  Zero amounts and late rows are valid.
    """
    known_players = players.select("id").distinct().withColumn("__player_ok", F.lit(True))
    known_items = items.select("item_code").distinct().withColumn("__item_ok", F.lit(True))
    j = purchases.join(known_players, "id", "left").join(known_items, "item_code", "left")
    reason = (
        F.when(F.col("__player_ok").isNull(), F.lit(VALIDATION_RULES[0]))
        .when(F.col("__item_ok").isNull(), F.lit(VALIDATION_RULES[1]))
        .when(F.col("amount").isNull() | (F.col("amount") < 0), F.lit(VALIDATION_RULES[2]))
        .when(F.col("purchased_at").isNull(), F.lit(VALIDATION_RULES[3]))
    )
    return j.select(*purchases.columns, reason.alias("reason"))


def validate_purchases(purchases: DataFrame, players: DataFrame, items: DataFrame,
                       out: str) -> tuple[DataFrame, DataFrame]:
    """Write checked purchases once, split into ``valid`` and ``quarantine`` tables under ``out``.

    Returns ``(valid, quarantine)`` read back from the written files; the
    quarantine keeps every bad row once with its reason.  Rewriting the same
    ``out`` replaces it, so a restarted job leaves one copy.
    """
    checked = check_purchases(purchases, players, items).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    )
    checked.write.mode("overwrite").partitionBy("outcome").parquet(out)
    spark = purchases.sparkSession
    written = spark.read.parquet(out)
    valid = written.where(F.col("outcome") == "valid").select(*purchases.columns)
    quarantine = written.where(F.col("outcome") == "quarantine").select(*purchases.columns, "reason")
    return valid, quarantine


def purchase_amount_quantiles_approx(purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of amount per item, and the exact count.

    Uses Spark's bounded-memory quantile sketch (rank error about
    ``n/accuracy``), so a very popular item costs no more memory than a rare one.
    """
    return approx_quantiles(purchases, "amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], by="item_code",
                            accuracy=accuracy, count_name="purchases")


# Unicode white space as Python's str.strip() sees it.
_EDGE_SPACE = r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$"


def item_name_clashes(items: DataFrame) -> DataFrame:
    """Item codes whose name, trimmed and lower-cased, is shared with another code."""
    norm = items.select(
        "item_code", "item_name",
        F.lower(F.regexp_replace("item_name", _EDGE_SPACE, "")).alias("normal_name"),
    )
    counts = norm.groupBy("normal_name").agg(F.count_distinct("item_code").alias("codes_sharing")).where(
        F.col("codes_sharing") > 1
    )
    return norm.join(counts, "normal_name", "inner").select("item_code", "item_name", "normal_name", "codes_sharing")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, root, name)


def run_payer_share(spark: SparkSession, root: str) -> DataFrame:
    """Payer share of the players table under ``root``."""
    return payer_share(_t(spark, root, "players"))


def run_payer_share_by_race(spark: SparkSession, root: str) -> DataFrame:
    """Payer share per race of the tables under ``root``."""
    return payer_share_by_race(_t(spark, root, "players"), _t(spark, root, "races"))


def run_purchase_amount_stats(spark: SparkSession, root: str) -> DataFrame:
    """Purchase amount statistics of the tables under ``root``."""
    return purchase_amount_stats(_t(spark, root, "purchases"))


def run_zero_purchase_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of zero-amount purchases of the tables under ``root``."""
    return zero_purchase_share(_t(spark, root, "purchases"))


def run_payer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Payer against non-payer activity of the tables under ``root``."""
    return payer_activity(_t(spark, root, "players"), _t(spark, root, "purchases"))


def run_item_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Item popularity of the tables under ``root``."""
    return item_popularity(_t(spark, root, "purchases"), _t(spark, root, "game_items"))


def run_race_purchase_activity(spark: SparkSession, root: str) -> DataFrame:
    """Purchase activity per race of the tables under ``root``."""
    return race_purchase_activity(_t(spark, root, "players"), _t(spark, root, "purchases"), _t(spark, root, "races"))


def run_player_spend_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-player spend profile of the tables under ``root``."""
    return player_spend_profile(_t(spark, root, "players"), _t(spark, root, "purchases"), _t(spark, root, "races"))


def run_purchases_validate(spark: SparkSession, root: str) -> DataFrame:
    """Validate the purchases under ``root``; writes valid and quarantine tables, returns the valid one."""
    valid, _ = validate_purchases(_t(spark, root, "purchases"), _t(spark, root, "players"),
                                  _t(spark, root, "game_items"), scratch_path(spark, "purchases-checked"))
    return valid


def run_purchase_amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount percentiles per item of the tables under ``root``."""
    return purchase_amount_quantiles_approx(_t(spark, root, "purchases"))


def run_item_name_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Item-name clashes in the items table under ``root``."""
    return item_name_clashes(_t(spark, root, "game_items"))


def _r(x: str, d: int) -> str:
    return f"round(CAST({x} AS DECIMAL(38,10)), {d})::DOUBLE"


# The same reports stated in SQL (DuckDB dialect) over tables registered under their own names; the tests compare them.
PAYER_SHARE_SQL = f"""
SELECT count(DISTINCT id)::BIGINT AS users, sum(payer)::BIGINT AS payers, {_r('avg(payer)', 3)} AS payer_share
FROM players
"""

PAYER_SHARE_BY_RACE_SQL = f"""
SELECT r.race, count(DISTINCT p.id)::BIGINT AS users, sum(p.payer)::BIGINT AS payers,
       {_r('sum(p.payer) / count(DISTINCT p.id)', 3)} AS payer_share
FROM players p JOIN races r ON p.race_id = r.race_id
GROUP BY r.race
"""

PURCHASE_AMOUNT_STATS_SQL = f"""
SELECT count(amount)::BIGINT AS purchases, {_r('sum(amount)', 0)} AS total,
       {_r('min(amount)', 0)} AS min_amount, {_r('max(amount)', 0)} AS max_amount,
       {_r('avg(amount)', 0)} AS mean_amount, {_r('quantile_disc(amount, 0.5)', 0)} AS median_amount,
       {_r('stddev_samp(amount)', 0)} AS stddev_amount,
       {_r('min(amount) FILTER (WHERE amount <> 0)', 2)} AS min_nonzero
FROM purchases
"""

ZERO_PURCHASE_SHARE_SQL = f"""
SELECT count(*) FILTER (WHERE amount = 0)::BIGINT AS zero_purchases, count(amount)::BIGINT AS purchases,
       {_r('count(*) FILTER (WHERE amount = 0) / count(amount)', 4)} AS zero_share
FROM purchases
"""

PAYER_ACTIVITY_SQL = f"""
SELECT u.payer, CASE WHEN u.payer = 1 THEN 'payer' ELSE 'non-payer' END AS payer_label,
       count(DISTINCT e.id)::BIGINT AS buyers,
       (count(*) // count(DISTINCT e.id))::BIGINT AS purchases_per_buyer,
       {_r('sum(e.amount) / count(DISTINCT e.id)', 0)} AS spend_per_buyer
FROM purchases e JOIN players u ON e.id = u.id
WHERE e.amount > 0
GROUP BY u.payer
"""

ITEM_POPULARITY_SQL = f"""
WITH j AS (
  SELECT i.item_name, e.id FROM purchases e JOIN game_items i ON e.item_code = i.item_code
  WHERE e.amount IS NOT NULL AND e.amount <> 0)
SELECT item_name, count(*)::BIGINT AS purchases,
       count(*) / (SELECT count(*) FROM j) AS purchase_share,
       {_r('count(DISTINCT id) / (SELECT count(DISTINCT id) FROM purchases)', 7)} AS buyer_share
FROM j GROUP BY item_name
"""

RACE_PURCHASE_ACTIVITY_SQL = f"""
WITH u AS (
  SELECT r.race, count(DISTINCT p.id) AS users FROM players p JOIN races r USING (race_id) GROUP BY r.race),
b AS (
  SELECT r.race, count(DISTINCT p.id) AS buyers, count(*) AS n, sum(e.amount) AS s
  FROM players p JOIN races r USING (race_id) JOIN purchases e ON e.id = p.id
  WHERE e.amount > 0 GROUP BY r.race),
pay AS (
  SELECT r.race, count(DISTINCT p.id) AS payers
  FROM players p JOIN races r USING (race_id) JOIN purchases e ON e.id = p.id
  WHERE p.payer = 1 GROUP BY r.race)
SELECT u.race, u.users::BIGINT AS users, b.buyers::BIGINT AS buyers,
       {_r('b.buyers / u.users', 2)} AS buyer_share,
       {_r('pay.payers / b.buyers', 2)} AS payer_buyer_share,
       {_r('b.n / b.buyers', 0)} AS purchases_per_buyer,
       {_r('b.s / b.n', 2)} AS mean_purchase,
       {_r('b.s / b.buyers', 2)} AS spend_per_buyer
FROM u JOIN b USING (race) JOIN pay USING (race)
"""

PLAYER_SPEND_PROFILE_SQL = """
SELECT p.id, r.race, p.payer, count(e.id)::BIGINT AS purchases,
       count(*) FILTER (WHERE e.amount > 0)::BIGINT AS paid_purchases,
       coalesce(sum(e.amount), 0)::DOUBLE AS spend,
       min(e.purchased_at) AS first_purchase_at, max(e.purchased_at) AS last_purchase_at
FROM players p LEFT JOIN races r ON p.race_id = r.race_id LEFT JOIN purchases e ON e.id = p.id
GROUP BY p.id, r.race, p.payer
"""

PURCHASES_VALIDATE_SQL = """
SELECT e.transaction_id, e.id, e.item_code, e.amount, e.seller_id, e.purchased_at
FROM purchases e
WHERE e.id IN (SELECT id FROM players) AND e.item_code IN (SELECT item_code FROM game_items)
  AND e.amount IS NOT NULL AND e.amount >= 0 AND e.purchased_at IS NOT NULL
"""

ITEM_NAME_CLASHES_SQL = r"""
WITH n AS (
  SELECT item_code, item_name,
         lower(regexp_replace(item_name, '^[\s\x{A0}\x{1C}-\x{1F}\x{85}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{A0}\x{1C}-\x{1F}\x{85}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS normal_name
  FROM game_items)
SELECT item_code, item_name, normal_name, count(*) OVER (PARTITION BY normal_name)::BIGINT AS codes_sharing
FROM n QUALIFY count(*) OVER (PARTITION BY normal_name) > 1
"""
