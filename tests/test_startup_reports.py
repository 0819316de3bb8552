"""Startup reports on small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.plans.startups import (
    category_price_leaders, company_size_distribution, education_gap_by_company_size, funding_by_year,
    token_price_acquisitions, write_company_tables,
)
from marketlens.session import scratch_path


def test_education_gap_counts_the_first_record_of_each_person(spark):
    # Company 1 has one person, company 2 has two, company 3 has four; person 9 has no company.
    people = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, 3), (5, 3), (6, 3), (7, 3), (9, None)], "id long, company_id long")
    # Person 2's first record names no institution, person 3's does; persons 5 to 7 have no record.
    education = spark.createDataFrame(
        [(10, 1, "North"), (12, 2, "South"), (11, 2, None), (13, 3, "East"), (14, 3, None), (15, 4, "West"), (16, 9, None)],
        "id long, person_id long, institution string")
    bands = {r["band"]: (r["staff"], r["no_education"], r["share"]) for r in education_gap_by_company_size(people, education).collect()}
    assert bands == {"1": (1, 0, 0.0), "2": (2, 1, 0.5), "3": (0, 0, None), "4-5": (4, 3, 0.75),
                     "6-10": (0, 0, None), "11-25": (0, 0, None), "26+": (0, 0, None)}
    assert {r["headcount"]: r["companies"] for r in company_size_distribution(people).collect()} == {1: 1, 2: 1, 4: 1}


COMPANY = "company_id long, name string, category_code string, status string, funding_rounds int, investment_rounds int, funding_total double"


def test_price_leaders_leave_out_both_ends_and_small_categories(spark):
    companies = spark.createDataFrame(
        [(1, "a", "web", "operating", 1, 0, 5e6), (2, "b", "bio", "acquired", 0, 0, 0.0), (3, "c", "toys", "closed", 0, 2, 1e6), (4, "d", "web", "closed", 0, 0, 9e6)], COMPANY)
    # In millions: web 0 to 4, bio 10 to 18 in steps of 2, toys a single deal; company 4 was never funded.
    deals = [(1, p * 1e6) for p in range(5)] + [(2, p * 1e6) for p in range(10, 20, 2)] + [(3, 7e6), (4, 1e9)]
    acquisitions = spark.createDataFrame([(i, c, p) for i, (c, p) in enumerate(deals)], "id long, acquired_company_id long, price_amount double")
    leaders = category_price_leaders(companies, acquisitions, k=1, min_deals=2).collect()
    # The lowest web deal (0) and the highest bio deal (18) lie outside the percentiles.
    # Left are web 1 to 4 (median 2.5) and bio 10, 12, 14, 16 (median 13, deviation sqrt(20 / 3)).
    assert {(r["ranking"], r["category_code"], r["median"], r["deals"]) for r in leaders} == {("median", "bio", 13.0, 4), ("std", "bio", 13.0, 4)}
    assert leaders[0]["std"] == pytest.approx((20 / 3) ** 0.5)


def test_token_deals_need_funding(spark):
    companies = spark.createDataFrame([(1, "a", "web", "acquired", 1, 0, 5e6), (2, "b", "web", "acquired", 0, 0, 0.0)], COMPANY)
    acquisitions = spark.createDataFrame([(1, 1, 0.0), (2, 1, 1.0), (3, 1, 2.0), (4, 2, 0.0), (5, 1, None)], "id long, acquired_company_id long, price_amount double")
    assert sorted(r["acquisition_id"] for r in token_price_acquisitions(companies, acquisitions).collect()) == [1, 2]


def test_company_and_round_tables_hold_each_row_once(spark):
    day = dt.date(2020, 1, 2)
    wide = spark.createDataFrame(
        [(1, 1, "a", 7, 1, day, 10.0), (2, 1, "a", 8, 1, day, 30.0), (3, 1, "a", 8, 1, day, 30.0), (4, 2, "b", None, None, None, None), (5, None, None, 9, 3, day, 20.0)],
        "row_id long, company_id long, name string, funding_round_id long, round_company_id long, funded_at date, raised_amount double")
    tables = write_company_tables(wide, scratch_path(spark, "startups-test"))
    assert sorted(map(tuple, tables["companies"].collect())) == [(1, "a"), (2, "b")]
    assert sorted(map(tuple, tables["rounds"].collect())) == [(7, 1, day, 10.0), (8, 1, day, 30.0), (9, 3, day, 20.0)]
    assert [tuple(r) for r in funding_by_year(tables["rounds"], min_rounds=2).collect()] == [(2020, 20.0, 3)]
