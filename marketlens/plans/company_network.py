"""Reports that join the startup tables: a dossier per company, and who owns whom in the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.chains import follow_chains
from marketlens.sources.tables import scan_table


def _latest_deal():
    """Orders deals by date, those without a date first, and equal dates by id."""
    return F.struct("acquired_at", "id")


def company_dossier(company_rounds: DataFrame, acquisitions: DataFrame, people: DataFrame, education: DataFrame) -> DataFrame:
    """One row per company with its funding history, staff, missing education records, sales and takeovers.

    Name, category and status come from the company's first row.  Every table is reduced to one row per company before
    it is joined, so companies with very many people or rounds do not slow the joins.
    """
    known = company_rounds.where("company_id IS NOT NULL").groupBy("company_id").agg(F.min_by(F.struct("name", "category_code", "status"), "row_id").alias("company"))
    rounds = company_rounds.where("funding_round_id IS NOT NULL AND company_id_table_2 IS NOT NULL").groupBy(
        F.col("company_id_table_2").alias("company_id"), "funding_round_id").agg(
        F.max("raised_amount").alias("raised"), F.min("funded_at").alias("first"), F.max("funded_at").alias("last"))
    funding = rounds.groupBy("company_id").agg(F.count(F.lit(1)).alias("rounds"), F.sum("raised").alias("raised"), F.min("first").alias("first_funded_at"), F.max("last").alias("last_funded_at"))

    schooling = education.groupBy(F.col("person_id").alias("id")).agg(F.min_by("institution", "id").alias("institution"))
    staff = people.where("company_id IS NOT NULL").select("id", "company_id").join(schooling, "id", "left").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("staff"), F.count_if(F.col("institution").isNull()).alias("staff_no_education"))

    sales = acquisitions.groupBy(F.col("acquired_company_id").alias("company_id")).agg(F.count(F.lit(1)).alias("times_sold"), F.max_by("price_amount", _latest_deal()).alias("last_sale_price"))
    takeovers = acquisitions.where("acquiring_company_id <> acquired_company_id").groupBy(F.col("acquiring_company_id").alias("company_id")).agg(
        F.count_distinct("acquired_company_id").alias("companies_bought"))

    joined = known
    for side in (funding, staff, sales, takeovers):
        joined = joined.join(side, "company_id", "left")
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return joined.select("company_id", "company.*", number("rounds"), "raised", "first_funded_at", "last_funded_at", number("staff"), number("staff_no_education"),
                         number("times_sold"), number("companies_bought"), "last_sale_price")


def ultimate_owners(acquisitions: DataFrame) -> DataFrame:
    """Per company that was sold: its owner, the company at the end of the chain of owners, and the steps to it.

    The owner is the buyer in the latest deal.  Where owners own each other in a circle, there is no end.
    """
    owners = acquisitions.where("acquiring_company_id <> acquired_company_id").groupBy(F.col("acquired_company_id").alias("company_id")).agg(
        F.max_by("acquiring_company_id", _latest_deal()).alias("owner_id"))
    chains = follow_chains(owners, "company_id", "owner_id")
    return owners.join(chains.withColumnRenamed("node", "company_id"), "company_id").select(
        "company_id", "owner_id", F.col("end").alias("ultimate_owner_id"), F.col("steps").cast("int").alias("links"), "circular")


def fund_outcomes(funds: DataFrame, investments: DataFrame, companies: DataFrame) -> DataFrame:
    """Per fund: rounds and companies it invested in, and how many of those companies were sold or went public.

    ``funds`` has ``fund_id`` and ``name``, ``investments`` ``fund_id``, ``round`` and ``company_id``, and ``companies``
    ``company_id`` and ``status``.  Repeated investments count once, and funds without any have zeros.
    """
    rounds = investments.groupBy("fund_id").agg(F.count_distinct("round").alias("rounds"))
    exited = companies.where(F.col("status").isin("acquired", "ipo")).select("company_id", F.lit(1).alias("exit"))
    held = investments.where("company_id IS NOT NULL").select("fund_id", "company_id").distinct().join(exited, "company_id", "left").groupBy("fund_id").agg(
        F.count(F.lit(1)).alias("companies"), F.count("exit").alias("exits"))
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return funds.join(rounds, "fund_id", "left").join(held, "fund_id", "left").select(
        "fund_id", "name", number("rounds"), number("companies"), number("exits"), F.try_divide("exits", "companies").alias("exit_share"))


def run_company_dossier(spark: SparkSession, root: str) -> DataFrame:
    """The company dossier of the startup tables under ``root``."""
    return company_dossier(*(scan_table(spark, root, t) for t in ("company_rounds", "acquisitions", "people", "education")))


def run_company_ultimate_owners(spark: SparkSession, root: str) -> DataFrame:
    """Owners and ultimate owners of the companies sold under ``root``."""
    return ultimate_owners(scan_table(spark, root, "acquisitions"))


COMPANY_DOSSIER_SQL = """
WITH k AS (SELECT company_id, name, category_code, status FROM company_rounds WHERE company_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY row_id) = 1),
r AS (SELECT company_id_table_2 AS company_id, funding_round_id, max(raised_amount) AS raised, min(funded_at) AS a, max(funded_at) AS b
      FROM company_rounds WHERE funding_round_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT company_id, count(*) AS rounds, sum(raised) AS raised, min(a) AS a, max(b) AS b FROM r GROUP BY 1),
e AS (SELECT person_id, institution FROM education QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY id) = 1),
s AS (SELECT company_id, count(*) AS staff, count(*) FILTER (institution IS NULL) AS gaps FROM people p LEFT JOIN e ON p.id = e.person_id GROUP BY 1),
d AS (SELECT *, row_number() OVER (PARTITION BY acquired_company_id ORDER BY acquired_at DESC NULLS LAST, id DESC) AS nth FROM acquisitions),
v AS (SELECT acquired_company_id AS company_id, count(*) AS sold, max(price_amount) FILTER (nth = 1) AS price FROM d GROUP BY 1),
t AS (SELECT acquiring_company_id AS company_id, count(DISTINCT acquired_company_id) AS bought FROM acquisitions
      WHERE acquiring_company_id <> acquired_company_id GROUP BY 1)
SELECT company_id, name, category_code, status, coalesce(rounds, 0), raised, a, b, coalesce(staff, 0), coalesce(gaps, 0), coalesce(sold, 0), coalesce(bought, 0), price
FROM k LEFT JOIN f USING (company_id) LEFT JOIN s USING (company_id) LEFT JOIN v USING (company_id) LEFT JOIN t USING (company_id)
"""

COMPANY_ULTIMATE_OWNERS_SQL = """
WITH RECURSIVE o AS (
  SELECT acquired_company_id AS c, acquiring_company_id AS p FROM acquisitions WHERE acquiring_company_id <> acquired_company_id
  QUALIFY row_number() OVER (PARTITION BY acquired_company_id ORDER BY acquired_at DESC NULLS LAST, id DESC) = 1),
w AS (SELECT c, p AS spot, 1 AS links, [c, p] AS path, false AS circular FROM o
      UNION ALL SELECT w.c, o.p, w.links + 1, list_append(w.path, o.p), list_contains(w.path, o.p) FROM w JOIN o ON w.spot = o.c WHERE NOT w.circular),
e AS (SELECT * FROM w WHERE circular OR spot NOT IN (SELECT c FROM o))
SELECT o.c, o.p, CASE WHEN NOT circular THEN spot END, CASE WHEN NOT circular THEN links END::INT, circular FROM e JOIN o USING (c)
"""
