"""Reports on ticket buyers and operators: cohorts, samples by device, revenue statements and shared audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.lookups import join_last_known
from marketlens.operators.ranking import exact_quantiles
from marketlens.plans.tickets import CLEAN_TICKET_ORDERS_SQL, FOREIGN_CURRENCY, clean_ticket_orders
from marketlens.sources.tables import scan_table

DEVICES = ("mobile", "desktop")
#: Hashes that an audience sketch keeps, as a power of two: exact up to that many buyers, and within 1% beyond.
AUDIENCE_BITS = 14


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Per month of first order and month since: the cohort's users, those who ordered again, and their share.

    Orders are read once: each user becomes the set of months with an order, which the calendar bounds, and all else
    follows from counts per cohort and month.  Months without an order are listed with no active users.
    """
    month = F.trunc("created_dt_msk", "month")
    users = clean.groupBy("user_id").agg(F.min(month).alias("cohort"), F.collect_set(month).alias("months"))
    since = lambda m: F.months_between(m, F.col("cohort")).cast("int")
    active = users.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("users"))
    cohorts = active.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct(since(F.col("month")), "users"))).alias("users"), F.max("month").alias("last"))
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))  # one row per month
    rows = cohorts.select("cohort", "users", F.explode(F.sequence(F.lit(0), since(F.col("last")))).alias("months_since"))
    size, again = F.col("users")[0], F.coalesce(F.try_element_at("users", "months_since"), F.lit(0))
    return rows.select("cohort", "months_since", size.alias("cohort_users"), again.cast("long").alias("active_users"), (again / size).alias("retention"))


def device_sample_summary(clean: DataFrame) -> DataFrame:
    """Size, mean, deviation, quartiles and extremes of the samples behind the device tests.

    Samples are autumn orders per user, and days since a user's previous order, one value per order.  Every sample has
    a row for each device, also if it is empty.
    """
    autumn = clean.where("season = 'autumn'").select(F.col("device_type_canonical").alias("device"), "user_id", "days_since_prev")
    counts = autumn.groupBy("device", "user_id").agg(F.count(F.lit(1)).cast("double").alias("value")).select(F.lit("orders_per_user").alias("sample"), "device", "value")
    values = counts.unionByName(autumn.select(F.lit("days_since_prev").alias("sample"), "device", F.col("days_since_prev").alias("value")).where("value IS NOT NULL"))
    moments = values.groupBy("sample", "device").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = exact_quantiles(values, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=["sample", "device"])
    listed = clean.sparkSession.createDataFrame([(s, d) for s in ("orders_per_user", "days_since_prev") for d in DEVICES], "sample string, device string")
    return listed.join(moments, ["sample", "device"], "left").join(quartiles, ["sample", "device"], "left").select(
        "sample", "device", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "q1", "median", "q3", "max")


def operator_revenue_statement(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Per ticket operator and month: orders, rouble revenue, and how many orders lack a rate or take an older one.

    Repeated orders, equal in all but their id, count once.  Each order is converted at the latest rate up to its day.
    """
    distinct = orders.drop("order_id").distinct().select("service_name", "created_dt_msk", "currency_code", "revenue")
    priced = join_last_known(distinct, rates.select("rate_date", "curs", "nominal"), "created_dt_msk", "rate_date")
    foreign = F.col("currency_code") == FOREIGN_CURRENCY
    rub = F.when(foreign, F.col("revenue") * F.col("curs") / F.col("nominal")).when(F.col("currency_code") == "rub", F.col("revenue"))
    rows = priced.select("service_name", F.trunc("created_dt_msk", "month").alias("month"), rub.alias("revenue_rub"),
                         (foreign & rub.isNotNull() & (F.col("rate_date") < F.col("created_dt_msk"))).alias("carried"))
    return rows.groupBy("service_name", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue_rub").alias("revenue_rub"),
        F.count_if(F.col("revenue_rub").isNull()).alias("unconverted"), F.count_if("carried").alias("carried_rate"))


def organizer_audience_overlap(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Estimated buyers of each pair of organizers, and how many they share.

    Every organizer's buyers become one sketch in a single pass over the orders; pairs are compared by their sketches.
    The result has a row for each pair, so it grows with the square of the organizers, not with the orders.
    """
    named = events.where("organizers IS NOT NULL").select("event_id", "organizers")
    buyers = orders.select("event_id", "user_id").join(named, "event_id").groupBy("organizers").agg(F.theta_sketch_agg("user_id", AUDIENCE_BITS).alias("buyers"))
    side = lambda s: buyers.select(F.col("organizers").alias(f"organizer_{s}"), F.col("buyers").alias(f"sketch_{s}"), F.theta_sketch_estimate("buyers").cast("double").alias(f"buyers_{s}"))
    pairs = side("a").join(side("b"), F.col("organizer_a") < F.col("organizer_b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).cast("double")
    return pairs.select("organizer_a", "organizer_b", "buyers_a", "buyers_b", shared.alias("shared_buyers"))


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_ticket_orders(*(scan_table(spark, root, t) for t in ("ticket_orders", "ticket_events", "exchange_rates")))


def run_ticket_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention of the monthly cohorts of ticket buyers under ``root``."""
    return cohort_retention(_clean(spark, root))


def run_device_sample_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of the device samples of the orders under ``root``."""
    return device_sample_summary(_clean(spark, root))


def run_operator_revenue_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rouble revenue of the ticket operators under ``root``."""
    return operator_revenue_statement(scan_table(spark, root, "ticket_orders"), scan_table(spark, root, "exchange_rates"))


def run_organizer_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Shared buyers of the event organizers under ``root``."""
    return organizer_audience_overlap(scan_table(spark, root, "ticket_orders"), scan_table(spark, root, "ticket_events"))


TICKET_COHORT_RETENTION_SQL = f"""
WITH clean AS ({CLEAN_TICKET_ORDERS_SQL}),
active AS (SELECT DISTINCT user_id, date_trunc('month', created_dt_msk)::DATE AS month FROM clean),
first AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM first GROUP BY ALL),
months AS (SELECT cohort, cohort_users, unnest(generate_series(0, datediff('month', cohort, (SELECT max(month) FROM active)))) AS months_since FROM sizes),
again AS (SELECT cohort, datediff('month', cohort, month) AS months_since, count(*) AS users FROM active JOIN first USING (user_id) GROUP BY ALL)
SELECT cohort, months_since::INT, cohort_users, coalesce(users, 0), coalesce(users, 0) / cohort_users FROM months LEFT JOIN again USING (cohort, months_since)
"""

DEVICE_SAMPLE_SUMMARY_SQL = f"""
WITH autumn AS (SELECT * FROM ({CLEAN_TICKET_ORDERS_SQL}) WHERE season = 'autumn'),
samples AS (
  SELECT 'orders_per_user' AS sample, device_type_canonical AS device, count(*)::DOUBLE AS value FROM autumn GROUP BY device_type_canonical, user_id
  UNION ALL SELECT 'days_since_prev', device_type_canonical, days_since_prev FROM autumn WHERE days_since_prev IS NOT NULL),
listed AS (SELECT * FROM (VALUES ('orders_per_user'), ('days_since_prev')) s(sample), (VALUES ('mobile'), ('desktop')) d(device))
SELECT sample, device, count(value), avg(value), stddev_samp(value), min(value), quantile_cont(value, 0.25), median(value), quantile_cont(value, 0.75), max(value)
FROM listed LEFT JOIN samples USING (sample, device) GROUP BY sample, device
"""

OPERATOR_REVENUE_STATEMENT_SQL = """
WITH o AS (SELECT DISTINCT * EXCLUDE (order_id) FROM ticket_orders),
p AS (SELECT o.*, rate_date, CASE currency_code WHEN 'rub' THEN revenue WHEN 'kzt' THEN revenue * curs / nominal END AS rub
      FROM o ASOF LEFT JOIN exchange_rates r ON o.created_dt_msk >= r.rate_date)
SELECT service_name, date_trunc('month', created_dt_msk)::DATE, count(*), sum(rub), count(*) - count(rub),
       count(*) FILTER (currency_code = 'kzt' AND rub IS NOT NULL AND rate_date < created_dt_msk)
FROM p GROUP BY 1, 2
"""
