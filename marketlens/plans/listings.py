"""Property-listing reports: outlier-free flats, time on market, seasonality and top towns.

Inputs: ``flats`` (one row per flat), ``adverts`` (one advert per flat, same
``id``), ``localities`` (city and settlement type).  Outlier cut-offs are
exact discrete percentiles of the whole ``flats`` table; the two fact tables
join on ``id`` with a shuffle join, and the locality dimension is left to the
optimizer's size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.scalars import add_days, label_ranges, round_half_up, safe_ratio
from marketlens.operators.aggregates import describe, histogram
from marketlens.operators.outliers import trim_by_discrete_percentiles
from marketlens.operators.profiling import null_patterns, null_profile
from marketlens.operators.windows import rank_groups, share_within_group
from marketlens.sources.tables import scan_table

CAPITAL = "Capital City"
TOWN = "town"

# Days-on-market buckets: closed ranges, first match wins; NULL is still listed.
MARKET_PERIODS = ((1, 30, "month"), (31, 90, "quarter"), (91, 180, "half_year"))

# Flat outlier rule: strictly below the 99th percentile of area, rooms,
# balconies and ceiling height, and strictly above the 1st of ceiling height.
INLIER_BOUNDS = (
    ("total_area", 0.99, "below"),
    ("rooms", 0.99, "below"),
    ("balcony", 0.99, "below"),
    ("ceiling_height", 0.99, "below"),
    ("ceiling_height", 0.01, "above"),
)


def listing_inliers(flats: DataFrame) -> DataFrame:
    """Flats with no outlier in area, rooms, balconies or ceiling height.

    Cut-offs are the observed values at rank ``ceil(p*n)`` over all flats
    (NULLs skipped).  A NULL in a bounded column, or a value equal to a
    cut-off, drops the flat.
    """
    return trim_by_discrete_percentiles(flats, INLIER_BOUNDS)


def _inlier_listings(flats: DataFrame, adverts: DataFrame, localities: DataFrame) -> DataFrame:
    kept = listing_inliers(flats)
    loc = localities.select("city_id", "city", "settlement_type")
    return kept.join(loc, "city_id", "inner").join(
        adverts.select("id", "first_day_exposition", "days_exposition", "last_price"), "id", "inner"
    )


def listing_activity_segments(flats: DataFrame, adverts: DataFrame, localities: DataFrame,
                              capital: str = CAPITAL, town_type: str = TOWN) -> DataFrame:
    """Town listings by region (capital or other) and days on market.

    Per region and period: listings, share of the region's listings (3
    digits), means (2 digits) of price per m2 (each listing's rounded first),
    floors, rooms, balconies, area and ceiling height, and the shares of 1-,
    2- and 3-room flats (2 digits).  A listing of 0 days, or between the
    ranges (30.5), falls into ``longer``.
    """
    t = _inlier_listings(flats, adverts, localities).where(F.col("settlement_type") == town_type)
    t = t.select(
        F.when(F.col("city") == capital, "capital").otherwise("other").alias("region"),
        label_ranges("days_exposition", MARKET_PERIODS, null_label="unknown", default="longer").alias("period"),
        round_half_up(safe_ratio("last_price", "total_area"), 2).alias("price_sqm"),
        "floors_total", "rooms", "balcony", "total_area", "ceiling_height",
    )
    n = F.count(F.lit(1))
    agg = t.groupBy("region", "period").agg(
        n.alias("listings"),
        F.avg("price_sqm").alias("mean_price_sqm"),
        F.avg("floors_total").alias("mean_floors"),
        F.avg("rooms").alias("mean_rooms"),
        F.avg("balcony").alias("mean_balcony"),
        F.avg("total_area").alias("mean_area"),
        F.avg("ceiling_height").alias("mean_ceiling"),
        (F.count_if(F.col("rooms") == 1) / n).alias("share_1_room"),
        (F.count_if(F.col("rooms") == 2) / n).alias("share_2_rooms"),
        (F.count_if(F.col("rooms") == 3) / n).alias("share_3_rooms"),
    )
    agg = share_within_group(agg, "listings", ["region"], "region_share")
    r2 = ["mean_price_sqm", "mean_floors", "mean_rooms", "mean_balcony", "mean_area", "mean_ceiling",
          "share_1_room", "share_2_rooms", "share_3_rooms"]
    return agg.select(
        "region", "period", F.col("listings").cast("bigint"),
        round_half_up("region_share", 3).alias("region_share"),
        *[round_half_up(c, 2).alias(c) for c in r2],
    )


def listing_seasonality(flats: DataFrame, adverts: DataFrame, localities: DataFrame,
                        first_year: int = 2015, last_year: int = 2018, town_type: str = TOWN) -> DataFrame:
    """Publications and removals of town listings per calendar month, with ranks.

    Removal date = publication date plus days on market rounded half away
    from zero.  Unsold listings form a NULL removal month, which takes part
    in the removal ranking but has no row (only months with both counts are
    listed).  Ratio and means are rounded to 2 digits; the mean price per m2
    is rounded after averaging.
    """
    start = F.lit(f"{first_year}-01-01").cast("date")
    end = F.lit(f"{last_year + 1}-01-01").cast("date")
    t = _inlier_listings(flats, adverts, localities).where(
        (F.col("settlement_type") == town_type)
        & (F.col("first_day_exposition") >= start)
        & (F.col("first_day_exposition") < end)
    )
    t = t.select(
        F.month("first_day_exposition").alias("pub_month"),
        F.month(add_days("first_day_exposition", "days_exposition")).alias("rem_month"),
        (safe_ratio("last_price", "total_area")).alias("price_sqm"),
        "total_area",
    )
    # One pass over the listings; both sides of the report follow from at most 156 pairs of months.
    pairs = t.groupBy("pub_month", "rem_month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price_sqm").alias("price"), F.count("price_sqm").alias("prices"), F.sum("total_area").alias("area"))
    figures = lambda month, pubs, rems: F.struct(F.col(month).alias("month"), *[(F.col(c) if on else F.lit(None)).alias(a) for c, a, on in (
        ("n", "publications", pubs), ("n", "removals", rems), ("price", "price", pubs), ("prices", "prices", pubs), ("area", "area", pubs))])
    sides = pairs.select(F.explode(F.array(figures("pub_month", True, False), figures("rem_month", False, True))).alias("f")).select("f.*")
    j = sides.groupBy("month").agg(*[F.sum(c).alias(c) for c in ("publications", "removals", "price", "prices", "area")])
    j = rank_groups(rank_groups(j, "publications", "pub_rank"), "removals", "rem_rank").where("month IS NOT NULL AND publications > 0 AND removals > 0")
    j = j.withColumns({"mean_price_sqm": safe_ratio("price", "prices"), "mean_area": safe_ratio("area", "publications")})
    return j.select(
        F.col("month").cast("int"),
        F.col("publications").cast("bigint"),
        F.col("pub_rank").cast("int"),
        F.col("removals").cast("bigint"),
        F.col("rem_rank").cast("int"),
        round_half_up(safe_ratio("removals", "publications"), 2).alias("removal_ratio"),
        round_half_up("mean_price_sqm", 2).alias("mean_price_sqm"),
        round_half_up("mean_area", 2).alias("mean_area"),
    )


def listing_top_towns(flats: DataFrame, adverts: DataFrame, localities: DataFrame,
                      capital: str = CAPITAL, k: int = 15) -> DataFrame:
    """The ``k`` localities outside the capital with the most inlier listings.

    Per city name: listed, removed (days on market known), removed share and
    means (2 digits) of price per m2 (each rounded first), floors, rooms, area
    and days on market.  Ties on ``listed`` are broken by city ascending.
    """
    t = _inlier_listings(flats, adverts, localities).where(F.col("city") != capital)
    agg = t.groupBy("city").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count("days_exposition").alias("removed"),
        F.avg(round_half_up(safe_ratio("last_price", "total_area"), 2)).alias("mean_price_sqm"),
        F.avg("floors_total").alias("mean_floors"),
        F.avg("rooms").alias("mean_rooms"),
        F.avg("total_area").alias("mean_area"),
        F.avg("days_exposition").alias("mean_days"),
    )
    top = agg.orderBy(F.col("listed").desc(), F.col("city").asc()).limit(k)
    return top.select(
        "city", F.col("listed").cast("bigint"), F.col("removed").cast("bigint"),
        round_half_up(safe_ratio("removed", "listed"), 2).alias("removed_share"),
        *[round_half_up(c, 2).alias(c) for c in
          ("mean_price_sqm", "mean_floors", "mean_rooms", "mean_area", "mean_days")],
    )


def _tables(spark: SparkSession, root: str):
    return (scan_table(spark, root, "flats"), scan_table(spark, root, "adverts"),
            scan_table(spark, root, "localities"))


def run_listing_inliers(spark: SparkSession, root: str) -> DataFrame:
    """Inlier flats of the tables under ``root``."""
    return listing_inliers(scan_table(spark, root, "flats"))


def run_listing_activity_segments(spark: SparkSession, root: str) -> DataFrame:
    """Time-on-market segments of the tables under ``root``."""
    return listing_activity_segments(*_tables(spark, root))


def run_listing_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Monthly seasonality, 2015 to 2018, of the tables under ``root``."""
    return listing_seasonality(*_tables(spark, root))


def run_listing_top_towns(spark: SparkSession, root: str) -> DataFrame:
    """Top fifteen towns outside the capital of the tables under ``root``."""
    return listing_top_towns(*_tables(spark, root))


# The same reports stated in SQL (DuckDB dialect), an independent check used by the tests, over tables
# registered under their own names.  Doubles are rounded through a decimal
# so that halves go away from zero on the written value.
_INLIERS_CTE = """
cut AS (
  SELECT quantile_disc(total_area, 0.99) AS area_hi, quantile_disc(rooms, 0.99) AS rooms_hi,
         quantile_disc(balcony, 0.99) AS balcony_hi, quantile_disc(ceiling_height, 0.99) AS ceil_hi,
         quantile_disc(ceiling_height, 0.01) AS ceil_lo
  FROM flats),
inliers AS (
  SELECT f.* FROM flats f, cut
  WHERE f.total_area < area_hi AND f.rooms < rooms_hi AND f.balcony < balcony_hi
    AND f.ceiling_height < ceil_hi AND f.ceiling_height > ceil_lo),
listings AS (
  SELECT i.*, l.city, l.settlement_type, a.first_day_exposition, a.days_exposition, a.last_price
  FROM inliers i JOIN localities l USING (city_id) JOIN adverts a USING (id))
"""

LISTING_INLIERS_SQL = "WITH " + _INLIERS_CTE + """
SELECT id, city_id, total_area, rooms, ceiling_height, floors_total, living_area, floor, kitchen_area, balcony
FROM inliers
"""

LISTING_ACTIVITY_SEGMENTS_SQL = "WITH " + _INLIERS_CTE + """,
t AS (
  SELECT CASE WHEN city = 'Capital City' THEN 'capital' ELSE 'other' END AS region,
         CASE WHEN days_exposition IS NULL THEN 'unknown'
              WHEN days_exposition BETWEEN 1 AND 30 THEN 'month'
              WHEN days_exposition BETWEEN 31 AND 90 THEN 'quarter'
              WHEN days_exposition BETWEEN 91 AND 180 THEN 'half_year'
              ELSE 'longer' END AS period,
         round(CAST(last_price / total_area AS DECIMAL(38,10)), 2)::DOUBLE AS price_sqm,
         floors_total, rooms, balcony, total_area, ceiling_height
  FROM listings WHERE settlement_type = 'town'),
g AS (
  SELECT region, period, count(*) AS listings,
         avg(price_sqm) AS p, avg(floors_total) AS f, avg(rooms) AS r, avg(balcony) AS b,
         avg(total_area) AS a, avg(ceiling_height) AS c,
         count(*) FILTER (WHERE rooms = 1) / count(*) AS s1,
         count(*) FILTER (WHERE rooms = 2) / count(*) AS s2,
         count(*) FILTER (WHERE rooms = 3) / count(*) AS s3
  FROM t GROUP BY region, period)
SELECT region, period, listings::BIGINT AS listings,
       round(CAST(listings / sum(listings) OVER (PARTITION BY region) AS DECIMAL(38,10)), 3)::DOUBLE AS region_share,
       round(CAST(p AS DECIMAL(38,10)), 2)::DOUBLE AS mean_price_sqm,
       round(CAST(f AS DECIMAL(38,10)), 2)::DOUBLE AS mean_floors,
       round(CAST(r AS DECIMAL(38,10)), 2)::DOUBLE AS mean_rooms,
       round(CAST(b AS DECIMAL(38,10)), 2)::DOUBLE AS mean_balcony,
       round(CAST(a AS DECIMAL(38,10)), 2)::DOUBLE AS mean_area,
       round(CAST(c AS DECIMAL(38,10)), 2)::DOUBLE AS mean_ceiling,
       round(CAST(s1 AS DECIMAL(38,10)), 2)::DOUBLE AS share_1_room,
       round(CAST(s2 AS DECIMAL(38,10)), 2)::DOUBLE AS share_2_rooms,
       round(CAST(s3 AS DECIMAL(38,10)), 2)::DOUBLE AS share_3_rooms
FROM g
"""

LISTING_SEASONALITY_SQL = "WITH " + _INLIERS_CTE + """,
t AS (
  SELECT month(first_day_exposition) AS pub_month,
         month(first_day_exposition + CAST(round(CAST(days_exposition AS DECIMAL(38,10)), 0) AS INTEGER)) AS rem_month,
         last_price / total_area AS price_sqm, total_area
  FROM listings
  WHERE settlement_type = 'town' AND first_day_exposition >= DATE '2015-01-01'
    AND first_day_exposition < DATE '2019-01-01'),
pubs AS (
  SELECT pub_month AS month, count(*) AS publications, avg(price_sqm) AS p, avg(total_area) AS a,
         rank() OVER (ORDER BY count(*) DESC) AS pub_rank
  FROM t GROUP BY pub_month),
rems AS (
  SELECT rem_month AS month, count(*) AS removals, rank() OVER (ORDER BY count(*) DESC) AS rem_rank
  FROM t GROUP BY rem_month)
SELECT month::INTEGER AS month, publications::BIGINT AS publications, pub_rank::INTEGER AS pub_rank,
       removals::BIGINT AS removals, rem_rank::INTEGER AS rem_rank,
       round(CAST(removals / publications AS DECIMAL(38,10)), 2)::DOUBLE AS removal_ratio,
       round(CAST(p AS DECIMAL(38,10)), 2)::DOUBLE AS mean_price_sqm,
       round(CAST(a AS DECIMAL(38,10)), 2)::DOUBLE AS mean_area
FROM pubs JOIN rems USING (month)
"""

LISTING_TOP_TOWNS_SQL = "WITH " + _INLIERS_CTE + """,
g AS (
  SELECT city, count(*) AS listed, count(days_exposition) AS removed,
         avg(round(CAST(last_price / total_area AS DECIMAL(38,10)), 2)::DOUBLE) AS p,
         avg(floors_total) AS f, avg(rooms) AS r, avg(total_area) AS a, avg(days_exposition) AS d
  FROM listings WHERE city <> 'Capital City' GROUP BY city)
SELECT city, listed::BIGINT AS listed, removed::BIGINT AS removed,
       round(CAST(removed / listed AS DECIMAL(38,10)), 2)::DOUBLE AS removed_share,
       round(CAST(p AS DECIMAL(38,10)), 2)::DOUBLE AS mean_price_sqm,
       round(CAST(f AS DECIMAL(38,10)), 2)::DOUBLE AS mean_floors,
       round(CAST(r AS DECIMAL(38,10)), 2)::DOUBLE AS mean_rooms,
       round(CAST(a AS DECIMAL(38,10)), 2)::DOUBLE AS mean_area,
       round(CAST(d AS DECIMAL(38,10)), 2)::DOUBLE AS mean_days
FROM g ORDER BY listed DESC, city ASC LIMIT 15
"""


# Flat features that may be missing, in report order.
FLAT_OPTIONAL_FEATURES = ("ceiling_height", "floors_total", "living_area", "kitchen_area", "balcony")


def flats_null_profile(flats: DataFrame) -> DataFrame:
    """Missing count and share of every flats column (only real NULLs count)."""
    return null_profile(flats)


def flats_null_patterns(flats: DataFrame) -> DataFrame:
    """Flats per combination of missing optional features, showing which go missing together."""
    return null_patterns(flats, FLAT_OPTIONAL_FEATURES)


def adverts_describe(adverts: DataFrame) -> DataFrame:
    """Count, mean, deviation, min, interpolated quartiles and max of price and days on market."""
    return describe(adverts, ["last_price", "days_exposition"])


def days_on_market_histogram(flats: DataFrame, adverts: DataFrame, localities: DataFrame, bins: int = 10) -> DataFrame:
    """Adverts in ``bins`` equal-width bins of days on market over each settlement type's own range."""
    j = adverts.select("id", "days_exposition").join(flats.select("id", "city_id"), "id", "inner").join(
        localities.select("city_id", "settlement_type"), "city_id", "inner")
    return histogram(j, "days_exposition", bins, ["settlement_type"])


def run_flats_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL profile of the flats under ``root``."""
    return flats_null_profile(scan_table(spark, root, "flats"))


def run_flats_null_patterns(spark: SparkSession, root: str) -> DataFrame:
    """NULL patterns of the flats under ``root``."""
    return flats_null_patterns(scan_table(spark, root, "flats"))


def run_adverts_describe(spark: SparkSession, root: str) -> DataFrame:
    """Summary of advert price and days on market under ``root``."""
    return adverts_describe(scan_table(spark, root, "adverts"))


def run_days_on_market_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Days-on-market histogram per settlement type under ``root``."""
    return days_on_market_histogram(*_tables(spark, root))


FLATS_NULL_PROFILE_SQL = """
SELECT column_name, nulls::BIGINT AS nulls, nulls / (SELECT count(*) FROM flats) AS null_share FROM (
  SELECT unnest(['id', 'city_id', 'total_area', 'rooms', 'ceiling_height', 'floors_total', 'living_area',
                 'floor', 'kitchen_area', 'balcony']) AS column_name,
         unnest([count(*) - count(id), count(*) - count(city_id), count(*) - count(total_area),
                 count(*) - count(rooms), count(*) - count(ceiling_height), count(*) - count(floors_total),
                 count(*) - count(living_area), count(*) - count(floor), count(*) - count(kitchen_area),
                 count(*) - count(balcony)]) AS nulls
  FROM flats)
"""

FLATS_NULL_PATTERNS_SQL = """
SELECT pattern, count(*)::BIGINT AS rows, count(*) / (SELECT count(*) FROM flats) AS share FROM (
  SELECT concat_ws(',', CASE WHEN ceiling_height IS NULL THEN 'ceiling_height' END,
                        CASE WHEN floors_total IS NULL THEN 'floors_total' END,
                        CASE WHEN living_area IS NULL THEN 'living_area' END,
                        CASE WHEN kitchen_area IS NULL THEN 'kitchen_area' END,
                        CASE WHEN balcony IS NULL THEN 'balcony' END) AS pattern
  FROM flats)
GROUP BY pattern
"""

ADVERTS_DESCRIBE_SQL = """
SELECT 'last_price' AS column_name, count(last_price)::BIGINT AS count, avg(last_price) AS mean,
       stddev_samp(last_price) AS std, min(last_price)::DOUBLE AS min, quantile_cont(last_price, 0.25) AS q1,
       quantile_cont(last_price, 0.5) AS median, quantile_cont(last_price, 0.75) AS q3,
       max(last_price)::DOUBLE AS max
FROM adverts
UNION ALL
SELECT 'days_exposition', count(days_exposition)::BIGINT, avg(days_exposition), stddev_samp(days_exposition),
       min(days_exposition)::DOUBLE, quantile_cont(days_exposition, 0.25), quantile_cont(days_exposition, 0.5),
       quantile_cont(days_exposition, 0.75), max(days_exposition)::DOUBLE
FROM adverts
"""

DAYS_ON_MARKET_HISTOGRAM_SQL = """
WITH v AS (
  SELECT l.settlement_type, a.days_exposition AS x
  FROM adverts a JOIN flats f USING (id) JOIN localities l USING (city_id) WHERE a.days_exposition IS NOT NULL),
r AS (SELECT settlement_type, min(x) AS lo, max(x) AS hi FROM v GROUP BY settlement_type),
e AS (
  SELECT settlement_type, b AS bin,
         CASE WHEN b = 1 THEN lo ELSE lo + (b - 1) * ((hi - lo) / 10e0) END AS lo,
         CASE WHEN b = 10 THEN hi ELSE lo + b * ((hi - lo) / 10e0) END AS hi
  FROM r CROSS JOIN range(1, 11) t(b)),
t AS (
  SELECT v.settlement_type,
         1 + (SELECT count(*) FROM range(1, 10) k(k) WHERE r.lo + k.k * ((r.hi - r.lo) / 10e0) <= v.x) AS bin
  FROM v JOIN r USING (settlement_type))
SELECT e.settlement_type, e.bin::INTEGER AS bin, e.lo, e.hi, count(t.bin)::BIGINT AS rows
FROM e LEFT JOIN t ON t.settlement_type = e.settlement_type AND t.bin = e.bin
GROUP BY e.settlement_type, e.bin, e.lo, e.hi
"""
