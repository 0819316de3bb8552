"""Ticket-sales reports: cleaning, seasonality, daily and weekday activity, market shares and device tests.

Inputs: ``ticket_orders`` (the fact table), ``ticket_events`` (one row per
event) and ``exchange_rates`` (one row per day).  :func:`clean_ticket_orders`
builds the cleaned, enriched order table as one lazy plan; every report takes
that frame, so a caller can write or persist it once and run all reports on it.

Scale notes: the rate table has at most one row per calendar day and is
broadcast; the event table is joined by a shuffle join (or broadcast when the
optimizer measures it small).  The per-currency revenue cut uses the
distributed exact quantile, and de-duplication deals orders out by user, time
and event, so neither funnels the dominant currency or a busy user into one
task.  Copies of one order do meet in one task, which keeps one row of them.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.scalars import (
    WEEKDAY_NAMES,
    convert_currency,
    map_values,
    round_half_even,
    safe_ratio,
    season_of,
)
from marketlens.operators.aggregates import box_summary, compare_means, compare_mix
from marketlens.operators.duplicates import distinct_values
from marketlens.operators.outliers import apply_group_cutoffs, group_quantile_cutoffs
from marketlens.operators.profiling import narrow_numeric_types, row_attrition, table_profile
from marketlens.operators.relational import drop_incomplete_rows
from marketlens.operators.stats import two_sample_rank_test
from marketlens.operators.windows import days_since_previous
from marketlens.session import scratch_path
from marketlens.sources.tables import scan_table

ORDER_COLUMNS = (
    "order_id", "user_id", "created_dt_msk", "created_ts_msk", "event_id", "cinema_circuit", "age_limit",
    "currency_code", "device_type_canonical", "revenue", "service_name", "tickets_count", "total",
    "days_since_prev",
)
EVENT_COLUMNS = (
    "event_name", "event_type_description", "event_type_main", "organizers", "region_name", "city_name",
    "city_id", "venue_id", "venue_name", "venue_address",
)
CURRENCIES = ("rub", "kzt")
FOREIGN_CURRENCY = "kzt"
CATEGORICAL_COLUMNS = ("cinema_circuit", "age_limit", "currency_code", "device_type_canonical", "service_name")
NUMERIC_COLUMNS = ("order_id", "event_id", "age_limit", "revenue", "tickets_count", "total", "days_since_prev")
MIX_DIMENSIONS = ("event_type_main", "device_type_canonical", "age_limit")


def complete_orders(orders: DataFrame, events: DataFrame, rates: DataFrame) -> DataFrame:
    """Orders with their event and the rate of their own day; rows with a NULL (but in ``days_since_prev``) go.

    A left join followed by dropping rows with a NULL equals inner joins with
    complete events and rates; written this way the NULL filters reach the
    scans and the joins can be inner (broadcast or shuffle, as measured).
    Orders with no event or no rate are dropped whatever their currency.
    """
    raw = orders.select(*ORDER_COLUMNS)
    ev = drop_incomplete_rows(events.select("event_id", *EVENT_COLUMNS))
    day_rates = drop_incomplete_rows(rates.select("rate_date", "nominal", "curs", "cdx"))
    orders_complete = drop_incomplete_rows(raw, ignore=["days_since_prev"])
    return orders_complete.join(ev, "event_id", "inner").join(
        F.broadcast(day_rates), F.col("created_dt_msk") == F.col("rate_date"), "inner")


def revenue_cutoffs(complete: DataFrame) -> DataFrame:
    """Per listed currency, the interpolated 99th percentile of revenue (``__cut``); one row per currency."""
    listed = complete.where(F.col("currency_code").isin(*CURRENCIES))
    return group_quantile_cutoffs(listed, "revenue", ["currency_code"], upper=0.99)


def trim_revenue(complete: DataFrame, cuts: DataFrame) -> DataFrame:
    """Listed-currency orders with revenue at or below their currency's cut-off."""
    listed = complete.where(F.col("currency_code").isin(*CURRENCIES))
    # One row per listed currency, so the orders are compared where they are.
    return apply_group_cutoffs(listed, F.broadcast(cuts), "revenue", ["currency_code"])


def deduplicate_orders(trimmed: DataFrame) -> DataFrame:
    """Of rows equal in everything but ``order_id``, keep the one with the lowest ``order_id``; order columns only.

    Event and rate columns follow from event_id and the order date (both
    keys of their tables), so equal order columns mean equal rows.  They are
    attached to the orders that are left (:func:`describe_orders`): a task
    would otherwise hold and sort them with each of its orders.

    Copies are few, so looking for them in each part of the input would hold
    nearly all of its orders in memory and remove hardly any.  Orders are
    dealt out first, and compared where all copies of an order have met.
    """
    keys = [c for c in ORDER_COLUMNS if c != "order_id"]
    dealt = trimmed.repartition("user_id", "created_ts_msk", "event_id")
    return dealt.groupBy(*keys).agg(F.min("order_id").alias("order_id")).select(*ORDER_COLUMNS)


def describe_orders(dedup: DataFrame, events: DataFrame, rates: DataFrame) -> DataFrame:
    """Complete orders with the columns of their event and the rate of their day; never more rows than orders."""
    ev = drop_incomplete_rows(events.select("event_id", *EVENT_COLUMNS)).dropDuplicates(["event_id"])
    day_rates = drop_incomplete_rows(rates.select("rate_date", "nominal", "curs", "cdx")).dropDuplicates(["rate_date"])
    return dedup.join(ev, "event_id").join(F.broadcast(day_rates), F.col("created_dt_msk") == F.col("rate_date"))


def cleaning_stages(orders: DataFrame, events: DataFrame, rates: DataFrame) -> list[tuple[str, DataFrame]]:
    """The order table after each cleaning step, in order: raw, complete, trimmed, deduplicated.

    * complete: see :func:`complete_orders`;
    * trimmed: per currency (rub, kzt; others dropped), revenue at or below
      that currency's interpolated 99th percentile of the remaining rows;
    * deduplicated: of rows equal in everything but ``order_id``, the lowest
      ``order_id`` stays.
    """
    raw = orders.select(*ORDER_COLUMNS)
    complete = complete_orders(orders, events, rates)
    trimmed = trim_revenue(complete, revenue_cutoffs(complete))
    dedup = deduplicate_orders(trimmed)
    return [("raw", raw), ("complete", complete), ("trimmed", trimmed), ("deduplicated", dedup)]


def enrich_clean_orders(described: DataFrame) -> DataFrame:
    """Add rouble revenue, revenue per ticket, month and season to cleaned orders with their event and rate."""
    rub = convert_currency("revenue", "currency_code", "curs", FOREIGN_CURRENCY, nominal="nominal")
    return described.select(
        *ORDER_COLUMNS,
        *EVENT_COLUMNS,
        rub.alias("revenue_rub"),
        safe_ratio(rub, "tickets_count").alias("one_ticket_revenue_rub"),
        F.month("created_dt_msk").cast("int").alias("month"),
        season_of("created_dt_msk").alias("season"),
    )


def clean_ticket_orders(orders: DataFrame, events: DataFrame, rates: DataFrame) -> DataFrame:
    """Cleaned, enriched ticket orders: one row per kept order (see :func:`cleaning_stages`)."""
    return enrich_clean_orders(describe_orders(cleaning_stages(orders, events, rates)[-1][1], events, rates))


def write_clean_ticket_orders(orders: DataFrame, events: DataFrame, rates: DataFrame, out: str) -> DataFrame:
    """Write the cleaned table to ``out/orders`` and the stage row counts to ``out/attrition``.

    The joined orders (``out/complete``) and the per-currency revenue
    cut-offs (``out/revenue_cuts``) are written first and read back, so the
    joins and the exact percentile run once: the trim, the de-duplication
    and the stage counts all start from the written tables, the events'
    columns are attached to the orders that are left, and a lost
    executor costs a re-read, not a re-run of the joins.  Overwriting makes
    a restarted job leave one copy of each table.  Returns the cleaned
    table read back.
    """
    spark = orders.sparkSession
    raw = orders.select(*ORDER_COLUMNS)
    complete_orders(orders, events, rates).drop(*EVENT_COLUMNS).write.mode("overwrite").parquet(f"{out}/complete")
    complete = spark.read.parquet(f"{out}/complete")
    revenue_cutoffs(complete).write.mode("overwrite").parquet(f"{out}/revenue_cuts")
    cuts = spark.read.parquet(f"{out}/revenue_cuts")
    trimmed = trim_revenue(complete, cuts)
    enrich_clean_orders(describe_orders(deduplicate_orders(trimmed), events, rates)).write.mode("overwrite").parquet(f"{out}/orders")
    written = spark.read.parquet(f"{out}/orders")
    stages = [("raw", raw), ("complete", complete), ("trimmed", trimmed), ("deduplicated", written)]
    row_attrition(stages).write.mode("overwrite").parquet(f"{out}/attrition")
    return written


def ticket_cleaning_attrition(orders: DataFrame, events: DataFrame, rates: DataFrame) -> DataFrame:
    """Rows kept and removed at each cleaning step, with the percent removed."""
    return row_attrition(cleaning_stages(orders, events, rates))


def days_since_previous_order(orders: DataFrame) -> DataFrame:
    """Calendar days since the same user's previous order (by time, then order id); NULL for the first."""
    d = days_since_previous(orders.select("order_id", "user_id", "created_ts_msk"), "user_id", "created_ts_msk",
                            "order_id", "days_since_prev_calc")
    return d.select("order_id", "user_id", "days_since_prev_calc")


def monthly_orders(clean: DataFrame) -> DataFrame:
    """Cleaned orders per calendar month."""
    return clean.groupBy(F.col("month").cast("int").alias("month")).agg(F.count(F.lit(1)).alias("orders"))


def seasonal_mix_shift(clean: DataFrame) -> DataFrame:
    """Share of summer and of autumn orders per event type, device and age limit, side by side."""
    return compare_mix(clean, "season", "summer", "autumn", MIX_DIMENSIONS, "summer_share", "autumn_share")


def seasonal_ticket_revenue_change(clean: DataFrame) -> DataFrame:
    """Percent change of mean revenue per ticket from summer to autumn, per event type."""
    return compare_means(clean, "season", "summer", "autumn", ["event_type_main"], "one_ticket_revenue_rub",
                         "summer_mean", "autumn_mean", "change_pct")


def _autumn(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("season") == "autumn")


def daily_activity(clean: DataFrame) -> DataFrame:
    """Per autumn day: orders, distinct users, orders per user and mean revenue per ticket."""
    g = _autumn(clean).groupBy(F.col("created_dt_msk").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("dau"),
        F.avg("one_ticket_revenue_rub").alias("mean_ticket_revenue"),
    )
    return g.select("day", "orders", "dau", safe_ratio("orders", "dau").alias("orders_per_user"),
                    "mean_ticket_revenue")


def weekday_activity(clean: DataFrame) -> DataFrame:
    """Autumn orders, distinct users and orders per user by weekday (Monday 0) over the whole period."""
    wd = F.weekday("created_dt_msk")
    g = _autumn(clean).groupBy(wd.cast("int").alias("weekday_num")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("users")
    )
    return g.select(
        "weekday_num",
        map_values("weekday_num", dict(enumerate(WEEKDAY_NAMES))).alias("weekday"),
        "orders", "users", safe_ratio("orders", "users").alias("orders_per_user"),
    )


def region_market_share(clean: DataFrame) -> DataFrame:
    """Per region in autumn: distinct events and orders, each with its share of the column total."""
    g = _autumn(clean).groupBy("region_name").agg(
        F.count_distinct("event_id").alias("events"), F.count(F.lit(1)).alias("orders")
    )
    tot = g.agg(F.sum("events").alias("__e"), F.sum("orders").alias("__o"))
    return g.crossJoin(F.broadcast(tot)).select(
        "region_name", "events", "orders",
        safe_ratio("events", "__e").alias("events_share"), safe_ratio("orders", "__o").alias("orders_share"),
    )


def operator_market_share(clean: DataFrame) -> DataFrame:
    """Per ticket operator in autumn: distinct events, orders, rouble revenue and their shares.

    Revenue is rounded to whole roubles (halves to even) before its share is
    taken; the revenue share is rounded to 6 digits.
    """
    g = _autumn(clean).groupBy("service_name").agg(
        F.count_distinct("event_id").alias("events"),
        F.count(F.lit(1)).alias("orders"),
        round_half_even(F.sum("revenue_rub"), 0).alias("revenue"),
    )
    tot = g.agg(F.sum("events").alias("__e"), F.sum("orders").alias("__o"), F.sum("revenue").alias("__r"))
    return g.crossJoin(F.broadcast(tot)).select(
        "service_name", "events", "orders", "revenue",
        safe_ratio("events", "__e").alias("events_share"),
        safe_ratio("orders", "__o").alias("orders_share"),
        round_half_even(safe_ratio("revenue", "__r"), 6).alias("revenue_share"),
    )


def _device_test(samples: DataFrame, value: str) -> DataFrame:
    """Sizes, means, medians and the one-sided rank-sum test that mobile values exceed desktop ones."""
    t = two_sample_rank_test(samples, value, "device_type_canonical", "mobile", "desktop")
    return _device_columns(t)


def _device_columns(t: DataFrame) -> DataFrame:
    return t.select(
        F.col("n_x").alias("n_mobile"), F.col("n_y").alias("n_desktop"),
        F.col("mean_x").alias("mean_mobile"), F.col("mean_y").alias("mean_desktop"),
        F.col("median_x").alias("median_mobile"), F.col("median_y").alias("median_desktop"),
        "u", "z", "p_value", "reject",
    )


def device_order_frequency_test(clean: DataFrame) -> DataFrame:
    """Do mobile users place more autumn orders per user than desktop users?

    Sample values are orders per (device, user); a user may be in both
    samples.
    """
    per_user = _autumn(clean).groupBy("device_type_canonical", "user_id").agg(
        F.count(F.lit(1)).cast("double").alias("orders")
    )
    return _device_test(per_user, "orders")


def device_order_gap_test(clean: DataFrame) -> DataFrame:
    """Are days between orders longer for mobile orders than desktop orders in autumn? One value per order."""
    gaps = _autumn(clean).where(F.col("days_since_prev").isNotNull()).select("device_type_canonical", "days_since_prev")
    return _device_test(gaps, "days_since_prev")


def ticket_revenue_box_summary(orders: DataFrame) -> DataFrame:
    """Quartiles, fences, whiskers, outliers and percent below the upper fence of revenue per currency."""
    return box_summary(orders, "revenue", ["currency_code"])


def daily_users_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per order day (HyperLogLog++), with the exact order count."""
    return orders.groupBy("created_dt_msk").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
    )


def ticket_orders_table_profile(orders: DataFrame) -> DataFrame:
    """Stored type and non-NULL count of every order column, with the row count."""
    return table_profile(orders)


def ticket_categorical_values(orders: DataFrame) -> DataFrame:
    """Distinct values, as text, of each categorical order column, with their order counts."""
    return distinct_values(orders, CATEGORICAL_COLUMNS)


def ticket_orders_downcast(orders: DataFrame) -> DataFrame:
    """Narrowest numeric type of each numeric order column."""
    return narrow_numeric_types(orders, NUMERIC_COLUMNS)


def write_downcast_orders(orders: DataFrame, out: str) -> DataFrame:
    """Write the orders recast to their narrowest numeric types; returns the chosen types."""
    types = narrow_numeric_types(orders, NUMERIC_COLUMNS)
    choice = {r["column_name"]: r["narrow_type"] for r in types.collect()}  # one row per column
    orders.withColumns({c: F.col(c).cast(t) for c, t in choice.items()}).write.mode("overwrite").parquet(out)
    return types


def exchange_rate_gaps(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Order days with no exchange rate, with the day's orders and its orders in the foreign currency."""
    per_day = orders.groupBy(F.col("created_dt_msk").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("currency_code") == FOREIGN_CURRENCY).alias("kzt_orders"),
    )
    known = rates.select(F.col("rate_date").alias("day")).distinct()
    return per_day.join(F.broadcast(known), "day", "left_anti")


def event_key_coverage(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct event ids only in orders, in both, only in events; and the orders with no event."""
    o = orders.groupBy("event_id").agg(F.count(F.lit(1)).alias("__orders")).withColumn("__l", F.lit(True))
    e = events.select("event_id").where(F.col("event_id").isNotNull()).distinct().withColumn("__r", F.lit(True))
    j = o.join(e, "event_id", "full")
    in_l = F.coalesce(F.col("__l"), F.lit(False)) & F.col("event_id").isNotNull()
    in_r = F.coalesce(F.col("__r"), F.lit(False))
    return j.agg(
        F.count_if(in_l & ~in_r).alias("left_only"),
        F.count_if(in_l & in_r).alias("both"),
        F.count_if(~in_l & in_r).alias("right_only"),
        F.coalesce(F.sum(F.when(~in_r, F.col("__orders"))), F.lit(0)).cast("bigint").alias("orders_unmatched"),
    )


def _tables(spark: SparkSession, root: str):
    return (scan_table(spark, root, "ticket_orders"), scan_table(spark, root, "ticket_events"),
            scan_table(spark, root, "exchange_rates"))


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_ticket_orders(*_tables(spark, root))


def run_clean_ticket_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean the ticket orders under ``root``, writing the table and its stage counts; returns the table."""
    return write_clean_ticket_orders(*_tables(spark, root), scratch_path(spark, "ticket-orders-clean"))


def run_ticket_cleaning_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Stage-by-stage row counts of the cleaning of the orders under ``root``."""
    out = scratch_path(spark, "ticket-orders-clean")
    write_clean_ticket_orders(*_tables(spark, root), out)
    return spark.read.parquet(f"{out}/attrition")


def run_days_since_previous_order(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed gaps between each user's orders under ``root``."""
    return days_since_previous_order(scan_table(spark, root, "ticket_orders"))


def run_monthly_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders per month, from the tables under ``root``."""
    return monthly_orders(_clean(spark, root))


def run_seasonal_mix_shift(spark: SparkSession, root: str) -> DataFrame:
    """Summer against autumn order mix, from the tables under ``root``."""
    return seasonal_mix_shift(_clean(spark, root))


def run_seasonal_ticket_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    """Summer-to-autumn change of revenue per ticket, from the tables under ``root``."""
    return seasonal_ticket_revenue_change(_clean(spark, root))


def run_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Autumn daily activity, from the tables under ``root``."""
    return daily_activity(_clean(spark, root))


def run_weekday_activity(spark: SparkSession, root: str) -> DataFrame:
    """Autumn weekday activity, from the tables under ``root``."""
    return weekday_activity(_clean(spark, root))


def run_region_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Autumn market share per region, from the tables under ``root``."""
    return region_market_share(_clean(spark, root))


def run_operator_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Autumn market share per ticket operator, from the tables under ``root``."""
    return operator_market_share(_clean(spark, root))


def run_device_order_frequency_test(spark: SparkSession, root: str) -> DataFrame:
    """Mobile against desktop orders per user, from the tables under ``root``."""
    return device_order_frequency_test(_clean(spark, root))


def run_device_order_gap_test(spark: SparkSession, root: str) -> DataFrame:
    """Mobile against desktop days between orders, from the tables under ``root``."""
    return device_order_gap_test(_clean(spark, root))


def run_ticket_revenue_box_summary(spark: SparkSession, root: str) -> DataFrame:
    """Revenue box summary per currency of the raw orders under ``root``."""
    return ticket_revenue_box_summary(scan_table(spark, root, "ticket_orders"))


def run_daily_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily users of the raw orders under ``root``."""
    return daily_users_approx(scan_table(spark, root, "ticket_orders"))


def run_ticket_orders_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the orders under ``root``."""
    return ticket_orders_table_profile(scan_table(spark, root, "ticket_orders"))


def run_ticket_categorical_values(spark: SparkSession, root: str) -> DataFrame:
    """Categorical values of the orders under ``root``."""
    return ticket_categorical_values(scan_table(spark, root, "ticket_orders"))


def run_ticket_orders_downcast(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest numeric types of the orders under ``root``; also writes the recast table."""
    return write_downcast_orders(scan_table(spark, root, "ticket_orders"), scratch_path(spark, "ticket-orders-narrow"))


def run_exchange_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Order days without an exchange rate, from the tables under ``root``."""
    return exchange_rate_gaps(scan_table(spark, root, "ticket_orders"), scan_table(spark, root, "exchange_rates"))


def run_event_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Event-id coverage between orders and events under ``root``."""
    return event_key_coverage(scan_table(spark, root, "ticket_orders"), scan_table(spark, root, "ticket_events"))


# The same reports stated in SQL (DuckDB dialect) over tables registered under their own names; the tests compare them.
CLEAN_TICKET_ORDERS_SQL = """
WITH j AS (
  SELECT o.*, e.event_name, e.event_type_description, e.event_type_main, e.organizers, e.region_name,
         e.city_name, e.city_id, e.venue_id, e.venue_name, e.venue_address, r.nominal, r.curs, r.cdx, r.rate_date
  FROM ticket_orders o LEFT JOIN ticket_events e USING (event_id)
  LEFT JOIN exchange_rates r ON r.rate_date = o.created_dt_msk),
complete AS (
  SELECT * FROM j WHERE COLUMNS(* EXCLUDE (days_since_prev)) IS NOT NULL),
cut AS (
  SELECT currency_code, quantile_cont(revenue, 0.99) AS hi FROM complete
  WHERE currency_code IN ('rub', 'kzt') GROUP BY currency_code),
trimmed AS (
  SELECT c.* FROM complete c JOIN cut USING (currency_code) WHERE c.revenue <= cut.hi),
dedup AS (
  SELECT min(order_id) AS order_id, * EXCLUDE (order_id) FROM trimmed GROUP BY ALL)
SELECT order_id, user_id, created_dt_msk, created_ts_msk, event_id, cinema_circuit, age_limit, currency_code,
       device_type_canonical, revenue, service_name, tickets_count, total, days_since_prev, event_name,
       event_type_description, event_type_main, organizers, region_name, city_name, city_id, venue_id, venue_name,
       venue_address,
       CASE WHEN currency_code = 'kzt' THEN revenue * curs / nominal ELSE revenue END AS revenue_rub,
       CASE WHEN tickets_count <> 0 THEN
         (CASE WHEN currency_code = 'kzt' THEN revenue * curs / nominal ELSE revenue END) / tickets_count END
         AS one_ticket_revenue_rub,
       month(created_dt_msk)::INTEGER AS month,
       CASE WHEN month(created_dt_msk) IN (12, 1, 2) THEN 'winter' WHEN month(created_dt_msk) IN (3, 4, 5) THEN 'spring'
            WHEN month(created_dt_msk) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
FROM dedup
"""


def _on_clean(body: str) -> str:
    return "WITH clean AS (" + CLEAN_TICKET_ORDERS_SQL + ")\n" + body


MONTHLY_ORDERS_SQL = _on_clean("SELECT month, count(*)::BIGINT AS orders FROM clean GROUP BY month")

SEASONAL_MIX_SHIFT_SQL = _on_clean("""
, l AS (
  SELECT season, 'event_type_main' AS dimension, event_type_main AS value FROM clean
  UNION ALL SELECT season, 'device_type_canonical', device_type_canonical FROM clean
  UNION ALL SELECT season, 'age_limit', CAST(age_limit AS VARCHAR) FROM clean),
c AS (
  SELECT dimension, value, count(*) FILTER (WHERE season = 'summer') AS s, count(*) FILTER (WHERE season = 'autumn') AS a
  FROM l WHERE season IN ('summer', 'autumn') GROUP BY dimension, value)
SELECT dimension, value, coalesce(s / nullif(sum(s) OVER (PARTITION BY dimension), 0), 0) AS summer_share,
       coalesce(a / nullif(sum(a) OVER (PARTITION BY dimension), 0), 0) AS autumn_share
FROM c
""")

SEASONAL_TICKET_REVENUE_CHANGE_SQL = _on_clean("""
, g AS (
  SELECT event_type_main, avg(one_ticket_revenue_rub) FILTER (WHERE season = 'summer') AS summer_mean,
         avg(one_ticket_revenue_rub) FILTER (WHERE season = 'autumn') AS autumn_mean
  FROM clean WHERE season IN ('summer', 'autumn') GROUP BY event_type_main)
SELECT event_type_main, summer_mean, autumn_mean, (autumn_mean / nullif(summer_mean, 0) - 1) * 100 AS change_pct FROM g
""")

DAILY_ACTIVITY_SQL = _on_clean("""
SELECT created_dt_msk AS day, count(*)::BIGINT AS orders, count(DISTINCT user_id)::BIGINT AS dau,
       count(*) / count(DISTINCT user_id) AS orders_per_user, avg(one_ticket_revenue_rub) AS mean_ticket_revenue
FROM clean WHERE season = 'autumn' GROUP BY created_dt_msk
""")

WEEKDAY_ACTIVITY_SQL = _on_clean("""
SELECT (isodow(created_dt_msk) - 1)::INTEGER AS weekday_num,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][isodow(created_dt_msk)] AS weekday,
       count(*)::BIGINT AS orders, count(DISTINCT user_id)::BIGINT AS users,
       count(*) / count(DISTINCT user_id) AS orders_per_user
FROM clean WHERE season = 'autumn' GROUP BY ALL
""")

REGION_MARKET_SHARE_SQL = _on_clean("""
, g AS (SELECT region_name, count(DISTINCT event_id) AS events, count(*) AS orders
       FROM clean WHERE season = 'autumn' GROUP BY region_name)
SELECT region_name, events::BIGINT AS events, orders::BIGINT AS orders,
       events / sum(events) OVER () AS events_share, orders / sum(orders) OVER () AS orders_share
FROM g
""")

OPERATOR_MARKET_SHARE_SQL = _on_clean("""
, g AS (SELECT service_name, count(DISTINCT event_id) AS events, count(*) AS orders,
              round_even(CAST(sum(revenue_rub) AS DECIMAL(38,10)), 0)::DOUBLE AS revenue
       FROM clean WHERE season = 'autumn' GROUP BY service_name)
SELECT service_name, events::BIGINT AS events, orders::BIGINT AS orders, revenue,
       events / sum(events) OVER () AS events_share, orders / sum(orders) OVER () AS orders_share,
       round_even(CAST(revenue / sum(revenue) OVER () AS DECIMAL(38,10)), 6)::DOUBLE AS revenue_share
FROM g
""")

TICKET_CLEANING_ATTRITION_SQL = """
WITH j AS (
  SELECT o.*, e.event_name, e.event_type_description, e.event_type_main, e.organizers, e.region_name,
         e.city_name, e.city_id, e.venue_id, e.venue_name, e.venue_address, r.nominal, r.curs, r.cdx, r.rate_date
  FROM ticket_orders o LEFT JOIN ticket_events e USING (event_id)
  LEFT JOIN exchange_rates r ON r.rate_date = o.created_dt_msk),
complete AS (SELECT * FROM j WHERE COLUMNS(* EXCLUDE (days_since_prev)) IS NOT NULL),
cut AS (SELECT currency_code, quantile_cont(revenue, 0.99) AS hi FROM complete
        WHERE currency_code IN ('rub', 'kzt') GROUP BY currency_code),
trimmed AS (SELECT c.* FROM complete c JOIN cut USING (currency_code) WHERE c.revenue <= cut.hi),
dedup AS (SELECT DISTINCT COLUMNS(* EXCLUDE (order_id)) FROM trimmed),
s AS (
  SELECT 'raw' AS stage, 1 AS stage_order, (SELECT count(*) FROM ticket_orders) AS rows
  UNION ALL SELECT 'complete', 2, (SELECT count(*) FROM complete)
  UNION ALL SELECT 'trimmed', 3, (SELECT count(*) FROM trimmed)
  UNION ALL SELECT 'deduplicated', 4, (SELECT count(*) FROM dedup))
SELECT stage, stage_order::INTEGER AS stage_order, rows::BIGINT AS rows,
       coalesce(lag(rows) OVER (ORDER BY stage_order) - rows, 0)::BIGINT AS removed,
       CASE WHEN stage_order = 1 THEN 0.0
            ELSE 100.0 * (lag(rows) OVER (ORDER BY stage_order) - rows)
                 / nullif(lag(rows) OVER (ORDER BY stage_order), 0) END::DOUBLE AS removed_pct
FROM s
"""

DAYS_SINCE_PREVIOUS_ORDER_SQL = """
SELECT order_id, user_id,
       (CAST(created_ts_msk AS DATE) - lag(CAST(created_ts_msk AS DATE))
          OVER (PARTITION BY user_id ORDER BY created_ts_msk, order_id))::INTEGER AS days_since_prev_calc
FROM ticket_orders
"""

TICKET_REVENUE_BOX_SUMMARY_SQL = """
WITH q AS (
  SELECT currency_code, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.5) AS median,
         quantile_cont(revenue, 0.75) AS q3
  FROM ticket_orders WHERE revenue IS NOT NULL GROUP BY currency_code),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.currency_code, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       min(o.revenue) FILTER (WHERE o.revenue BETWEEN f.lower_fence AND f.upper_fence) AS low_whisker,
       max(o.revenue) FILTER (WHERE o.revenue BETWEEN f.lower_fence AND f.upper_fence) AS high_whisker,
       count(*) FILTER (WHERE o.revenue < f.lower_fence OR o.revenue > f.upper_fence)::BIGINT AS outliers,
       100.0 * count(*) FILTER (WHERE o.revenue < f.upper_fence) / count(*) AS pct_below_upper
FROM ticket_orders o JOIN f USING (currency_code) WHERE o.revenue IS NOT NULL
GROUP BY ALL
"""

TICKET_ORDERS_TABLE_PROFILE_SQL = """
SELECT column_name, lower(CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                              WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                              ELSE data_type END) AS data_type,
       non_null::BIGINT AS non_null, rows::BIGINT AS rows
FROM (
  SELECT unnest(map_keys(m)) AS column_name, unnest(map_values(m)) AS non_null,
         (SELECT count(*) FROM ticket_orders) AS rows
  FROM (SELECT MAP {
    'order_id': count(order_id), 'user_id': count(user_id), 'created_dt_msk': count(created_dt_msk),
    'created_ts_msk': count(created_ts_msk), 'event_id': count(event_id), 'cinema_circuit': count(cinema_circuit),
    'age_limit': count(age_limit), 'currency_code': count(currency_code),
    'device_type_canonical': count(device_type_canonical), 'revenue': count(revenue),
    'service_name': count(service_name), 'tickets_count': count(tickets_count), 'total': count(total),
    'days_since_prev': count(days_since_prev)} AS m FROM ticket_orders)) c
JOIN (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'ticket_orders') t
USING (column_name)
"""

TICKET_CATEGORICAL_VALUES_SQL = """
SELECT column_name, value, count(*)::BIGINT AS rows FROM (
  SELECT 'cinema_circuit' AS column_name, cinema_circuit AS value FROM ticket_orders
  UNION ALL SELECT 'age_limit', CAST(age_limit AS VARCHAR) FROM ticket_orders
  UNION ALL SELECT 'currency_code', currency_code FROM ticket_orders
  UNION ALL SELECT 'device_type_canonical', device_type_canonical FROM ticket_orders
  UNION ALL SELECT 'service_name', service_name FROM ticket_orders)
WHERE value IS NOT NULL GROUP BY column_name, value
"""

EXCHANGE_RATE_GAPS_SQL = """
SELECT created_dt_msk AS day, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE currency_code = 'kzt')::BIGINT AS kzt_orders
FROM ticket_orders WHERE created_dt_msk NOT IN (SELECT rate_date FROM exchange_rates)
GROUP BY created_dt_msk
"""

EVENT_KEY_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT event_id FROM ticket_orders WHERE event_id IS NOT NULL),
r AS (SELECT DISTINCT event_id FROM ticket_events WHERE event_id IS NOT NULL)
SELECT (SELECT count(*) FROM l WHERE event_id NOT IN (SELECT event_id FROM r))::BIGINT AS left_only,
       (SELECT count(*) FROM l JOIN r USING (event_id))::BIGINT AS both,
       (SELECT count(*) FROM r WHERE event_id NOT IN (SELECT event_id FROM l))::BIGINT AS right_only,
       (SELECT count(*) FROM ticket_orders o WHERE NOT EXISTS
          (SELECT 1 FROM ticket_events e WHERE e.event_id = o.event_id))::BIGINT AS orders_unmatched
"""
