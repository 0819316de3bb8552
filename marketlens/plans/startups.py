"""Startup-funding reports: header cleanup, entity split, funding by year, staff education and acquisition prices.

Inputs are the tables of a startup database export: a wide ``company_rounds``
table (companies pre-joined with their funding rounds), ``acquisitions``,
``people``, ``education`` and ``degrees``.  Money is reported in millions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.scalars import cut, strip_token
from marketlens.operators.aggregates import describe
from marketlens.operators.duplicates import keep_first, key_overlap
from marketlens.operators.outliers import trim_by_quantile
from marketlens.operators.ranking import exact_quantiles
from marketlens.operators.relational import cast_columns, normalize_column_names, split_entities, union_all
from marketlens.session import scratch_path
from marketlens.sinks.interim import written
from marketlens.sources.csv import ingest_csv, read_csv
from marketlens.sources.tables import scan_table

COMPANY_COLUMNS = (
    "company_id", "name", "category_code", "status", "founded_at", "closed_at", "domain", "network_username",
    "country_code", "investment_rounds", "funding_rounds", "funding_total", "milestones",
)
ROUND_COLUMNS = (
    "funding_round_id", "round_company_id", "funded_at", "funding_round_type", "raised_amount",
    "pre_money_valuation", "participants", "is_first_round", "is_last_round",
)
# The files of a startup export; the first column of each is its key.
EXPORTS = {
    "company_rounds": "row_id bigint, company_id bigint, name string, category_code string, status string, founded_at date, "
                      "closed_at date, domain string, network_username string, country_code string, investment_rounds int, "
                      "funding_rounds int, funding_total double, milestones int, funding_round_id bigint, company_id_table_2 bigint, "
                      "funded_at date, funding_round_type string, raised_amount double, pre_money_valuation double, participants int, "
                      "is_first_round boolean, is_last_round boolean",
    "acquisitions": "id bigint, acquiring_company_id bigint, acquired_company_id bigint, term_code string, price_amount double, acquired_at date",
    "people": "id bigint, first_name string, last_name string, company_id bigint, network_username string",
    "education": "id bigint, person_id bigint, institution string, graduated_at date",
}
# Headcount bands: (lo, hi] edges and their labels.
HEADCOUNT_EDGES = (0, 1, 2, 3, 5, 10, 25, float("inf"))
HEADCOUNT_BANDS = ("1", "2", "3", "4-5", "6-10", "11-25", "26+")
MILLION = 1e6


def read_company_rounds_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide company-and-rounds CSV export with normalised headers and typed columns.

    Spark's CSV reader appends the column position to headers that differ
    only by case (``company  ID0``, ``company  id13``); the first is the
    company's id, the last the funding round's company.
    """
    raw = read_csv(spark, path)
    ids = [i for i, c in enumerate(raw.columns) if re.fullmatch(r"company_id\d*", c.lower().replace("  ", "_"))]
    overrides = {ids[0]: "company_id", ids[-1]: "round_company_id"} if len(ids) > 1 else {}
    named = normalize_column_names(raw, overrides)
    types = {
        "company_id": "bigint", "round_company_id": "bigint", "funding_round_id": "bigint",
        "investment_rounds": "int", "funding_rounds": "int", "funding_total": "double", "milestones": "int",
        "raised_amount": "double", "pre_money_valuation": "double", "participants": "int",
        "founded_at": "date", "closed_at": "date", "funded_at": "date",
        "is_first_round": "boolean", "is_last_round": "boolean",
    }
    return cast_columns(named, {c: t for c, t in types.items() if c in named.columns})


def load_exports(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """The four CSV exports ``folder/<table>`` as typed tables, written below ``out``.

    Text is kept exactly.  Records without a key, or with a wrong number of fields, are set aside in the quarantine
    beside each table.
    """
    schemas = {name: T.StructType.fromDDL(ddl) for name, ddl in EXPORTS.items()}
    return {name: ingest_csv(spark, f"{folder}/{name}", s, s.names[:1], f"{out}/{name}", missing=())[0] for name, s in schemas.items()}


def fill_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type, rows, values, distinct values and, for text, the characters of all values."""
    def columns_of(name: str, table: DataFrame) -> DataFrame:
        counts = table.agg(F.count(F.lit(1)).alias("rows"), *[a for i, f in enumerate(table.schema) for a in (
            F.count(f.name).alias(f"n{i}"), F.count_distinct(f.name).alias(f"d{i}"),
            (F.coalesce(F.sum(F.length(f.name)), F.lit(0)) if isinstance(f.dataType, T.StringType) else F.lit(None)).cast("long").alias(f"c{i}"))])
        lines = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), "rows",
                          F.col(f"n{i}").alias("non_null"), F.col(f"d{i}").alias("distinct_values"), F.col(f"c{i}").alias("characters"))
                 for i, f in enumerate(table.schema)]
        return counts.select(F.lit(name).alias("table_name"), F.explode(F.array(*lines)).alias("line")).select("table_name", "line.*")

    return reduce(DataFrame.unionByName, [columns_of(name, table) for name, table in tables.items()])


def split_company_rounds(company_rounds: DataFrame) -> dict[str, DataFrame]:
    """Distinct company rows and distinct funding-round rows; rows without the entity's key are dropped."""
    comp = [c for c in COMPANY_COLUMNS if c in company_rounds.columns]
    rnd = [c for c in ROUND_COLUMNS if c in company_rounds.columns]
    return split_entities(company_rounds, {"companies": ("company_id", comp), "rounds": ("funding_round_id", rnd)})


def entity_summary(entities: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct keys of each split entity table."""
    keys = {"companies": "company_id", "rounds": "funding_round_id"}
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(keys[name]).alias("keys")).select(
            F.lit(name).alias("entity"), "rows", "keys")
        for name, df in entities.items()
    ]
    return union_all(parts)


def strip_degree_ids(degrees: DataFrame) -> DataFrame:
    """Degree rows with the ``p:`` prefix stripped from the person reference, as an integer ``person_id``."""
    return degrees.withColumn("person_id", strip_token("object_id", "p:").try_cast("bigint"))


def funding_by_year(rounds: DataFrame, min_rounds: int = 50) -> DataFrame:
    """Per funding year: interpolated median amount raised and number of rounds; years above ``min_rounds``."""
    dated = rounds.where(F.col("funded_at").isNotNull()).withColumn("funded_year", F.year("funded_at"))
    counts = dated.groupBy("funded_year").agg(F.count(F.lit(1)).alias("rounds"))
    med = exact_quantiles(dated, "raised_amount", [0.5], names=["median_raised_amount"], by=["funded_year"])
    return counts.join(med, "funded_year", "left").where(F.col("rounds") > min_rounds).select(
        F.col("funded_year").cast("int"), "median_raised_amount", "rounds")


def _staff(people: DataFrame, education: DataFrame) -> DataFrame:
    """One row per person with company and first education record (lowest education id)."""
    first_edu = keep_first(education.select("person_id", "id", "institution"), ["person_id"], ["id"])
    return people.select("id", "company_id").join(
        first_edu.select(F.col("person_id").alias("id"), F.col("id").alias("education_id"), "institution"),
        "id", "left")


def company_headcounts(people: DataFrame) -> DataFrame:
    """People per company, for people linked to a company."""
    return people.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count_distinct("id").alias("headcount"))


def company_size_distribution(people: DataFrame) -> DataFrame:
    """Number of companies at each headcount."""
    return company_headcounts(people).groupBy("headcount").agg(F.count(F.lit(1)).alias("companies"))


def education_gap_by_company_size(people: DataFrame, education: DataFrame) -> DataFrame:
    """Per headcount band: staff, staff whose first education record is missing or names no institution, and the share.

    Every band is listed; an empty band has a NULL share.
    """
    staff = _staff(people, education).where(F.col("company_id").isNotNull())
    sized = staff.join(company_headcounts(people), "company_id", "inner").withColumn(
        "band", cut("headcount", HEADCOUNT_EDGES, HEADCOUNT_BANDS))
    g = sized.groupBy("band").agg(
        F.count(F.lit(1)).alias("staff"), F.count_if(F.col("institution").isNull()).alias("no_education"))
    bands = sized.sparkSession.createDataFrame([(b, i) for i, b in enumerate(HEADCOUNT_BANDS)],
                                               "band string, band_order int")
    out = bands.join(g, "band", "left")
    return out.select(
        "band", "band_order", F.coalesce("staff", F.lit(0)).cast("bigint").alias("staff"),
        F.coalesce("no_education", F.lit(0)).cast("bigint").alias("no_education"),
        F.try_divide(F.col("no_education").cast("double"), F.col("staff")).alias("share"),
    )


def funded_companies(companies: DataFrame) -> DataFrame:
    """Companies with funding rounds, investment rounds or acquired status; funding in millions."""
    kept = companies.where((F.col("funding_rounds") > 0) | (F.col("investment_rounds") > 0)
                           | (F.col("status") == "acquired"))
    return kept.withColumn("funding_total", F.col("funding_total") / MILLION)


def funded_company_profile(companies: DataFrame) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of total funding (millions) of funded companies."""
    return describe(funded_companies(companies), ["funding_total"])


def token_price_acquisitions(companies: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Deals priced 0 or 1 for funded companies with positive funding; one row per deal."""
    deals = funded_companies(companies).join(
        acquisitions.select(F.col("id").alias("acquisition_id"), F.col("acquired_company_id").alias("company_id"),
                            "price_amount"), "company_id", "inner")
    return deals.where((F.col("funding_total") > 0) & F.col("price_amount").isin(0.0, 1.0)).select(
        "acquisition_id", "company_id", "name", "funding_total", "price_amount")


def token_price_funding_outliers(deals: DataFrame, cap: float = 5000.0) -> DataFrame:
    """On token-price deals below ``cap`` million: IQR fences and their percentiles, summary statistics and p99.

    One exact ranking pass gives the quartiles and the 99th percentile; a
    fence's percentile is the percent of values strictly below it.
    """
    d = deals.where(F.col("funding_total") < cap).select("funding_total")
    q = exact_quantiles(d, "funding_total", [0.25, 0.5, 0.75, 0.99], names=["q1", "median", "q3", "p99"])
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumns({"lower_fence": F.col("q1") - 1.5 * iqr, "upper_fence": F.col("q3") + 1.5 * iqr})
    x = F.col("funding_total")
    # The quantile row is one global aggregate, so broadcasting it is safe.
    stats = d.crossJoin(F.broadcast(q.select("lower_fence", "upper_fence"))).agg(
        F.count(F.lit(1)).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"),
        (F.lit(100.0) * F.count_if(x < F.col("lower_fence")) / F.count(F.lit(1))).alias("lower_fence_pct"),
        (F.lit(100.0) * F.count_if(x < F.col("upper_fence")) / F.count(F.lit(1))).alias("upper_fence_pct"),
    )
    return q.crossJoin(stats).select(
        "lower_fence", "upper_fence", "lower_fence_pct", "upper_fence_pct", "count", "mean", "std", "min", "q1",
        "median", "q3", "max", "p99")


def category_price_leaders(companies: DataFrame, acquisitions: DataFrame, k: int = 10,
                           min_deals: int = 10) -> DataFrame:
    """Top ``k`` categories by median deal price and by price deviation (millions), prices strictly inside p1..p99.

    The per-category statistics are computed once; both rankings run on
    that table, which has one row per category.
    """
    price = (F.col("price_amount") / MILLION).alias("price")
    deals = funded_companies(companies).join(
        acquisitions.select(F.col("acquired_company_id").alias("company_id"), "price_amount"), "company_id", "inner"
    ).select("category_code", price)
    # Written once, so that the cut-offs, medians and deviations do not join the tables again.
    folder = scratch_path(companies.sparkSession, "category-prices")
    trimmed = written(trim_by_quantile(written(deals, f"{folder}/deals"), "price", 0.01, 0.99, inclusive=False), f"{folder}/trimmed")
    med = exact_quantiles(trimmed, "price", [0.5], names=["median"], by=["category_code"])
    g = trimmed.groupBy("category_code").agg(F.stddev_samp("price").alias("std"), F.count(F.lit(1)).alias("deals"))
    stats = g.join(med, "category_code", "left").where(
        (F.col("deals") > min_deals) & F.col("category_code").isNotNull())
    by_median = F.row_number().over(Window.orderBy(F.col("median").desc_nulls_last(), "category_code"))
    by_std = F.row_number().over(Window.orderBy(F.col("std").desc_nulls_last(), "category_code"))
    ranked = stats.withColumns({"__m": by_median, "__s": by_std})
    picks = F.array(
        F.when(F.col("__m") <= k, F.lit("median")), F.when(F.col("__s") <= k, F.lit("std")))
    out = ranked.select("*", F.explode(F.filter(picks, lambda r: r.isNotNull())).alias("ranking"))
    return out.select("ranking", "category_code", "median", "std", "deals")


def rounds_by_status(companies: DataFrame) -> DataFrame:
    """Mean number of funding rounds per company status."""
    return companies.where(F.col("status").isNotNull()).groupBy("status").agg(
        F.avg("funding_rounds").alias("mean_funding_rounds"), F.count(F.lit(1)).alias("companies"))


def username_overlap(companies: DataFrame, people: DataFrame, funds: DataFrame) -> DataFrame:
    """Distinct network usernames of companies, people and funds, and how many each pair shares.

    Judges whether the tables could be joined on the username: one row per
    pair of tables with both key counts and their intersection.
    """
    return key_overlap({
        "companies": companies.select("network_username"),
        "people": people.select("network_username"),
        "funds": funds.select("network_username"),
    })


def scan_company_rounds(spark: SparkSession, root: str) -> DataFrame:
    """The wide export under ``root``: one row per funding round, or one for a company without rounds."""
    return scan_table(spark, root, "company_rounds").withColumnRenamed("company_id_table_2", "round_company_id")


def write_company_tables(wide: DataFrame, out: str) -> dict[str, DataFrame]:
    """Split the wide export and write the tables ``companies`` and ``rounds`` below ``out``; returns them as written."""
    written = {}
    for name, table in split_company_rounds(wide).items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
        written[name] = wide.sparkSession.read.parquet(f"{out}/{name}")
    return written


def _entity(spark: SparkSession, root: str, name: str) -> DataFrame:
    return split_company_rounds(scan_company_rounds(spark, root))[name]


def run_company_rounds_split(spark: SparkSession, root: str) -> DataFrame:
    """Write the company and funding-round tables to the shared folder and count their rows and keys."""
    return entity_summary(write_company_tables(scan_company_rounds(spark, root), scratch_path(spark, "startups")))


def run_funding_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Median amount raised and number of rounds per funding year."""
    return funding_by_year(_entity(spark, root, "rounds"))


def run_company_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of companies at each headcount."""
    return company_size_distribution(scan_table(spark, root, "people"))


def run_education_gap_by_company_size(spark: SparkSession, root: str) -> DataFrame:
    """Share of staff without an education record or institution per headcount band."""
    return education_gap_by_company_size(scan_table(spark, root, "people"), scan_table(spark, root, "education"))


def run_funded_company_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of total funding of funded companies."""
    return funded_company_profile(_entity(spark, root, "companies"))


def run_token_price_acquisitions(spark: SparkSession, root: str) -> DataFrame:
    """Deals at a price of 0 or 1 for companies with funding."""
    return token_price_acquisitions(_entity(spark, root, "companies"), scan_table(spark, root, "acquisitions"))


def run_token_price_funding_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Fences and statistics of the funding behind token-price deals."""
    return token_price_funding_outliers(run_token_price_acquisitions(spark, root))


def run_category_price_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Top categories by median and by deviation of the deal price."""
    return category_price_leaders(_entity(spark, root, "companies"), scan_table(spark, root, "acquisitions"))


def run_rounds_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Mean number of funding rounds per company status."""
    return rounds_by_status(_entity(spark, root, "companies"))
