"""Physical plans of the fact-table reports: no Python evaluation, pruned scans, pushed filters."""

from __future__ import annotations

import os
import re

import pytest

from marketlens.plans import experiments, game, listings, tickets

FACT_REPORTS = {
    "listing_activity_segments": listings.run_listing_activity_segments,
    "purchase_amount_stats": game.run_purchase_amount_stats,
    "item_popularity": game.run_item_popularity,
    "race_purchase_activity": game.run_race_purchase_activity,
    "daily_activity": tickets.run_daily_activity,
    "device_order_frequency_test": tickets.run_device_order_frequency_test,
    "days_since_previous_order": tickets.run_days_since_previous_order,
    "ab_test_readout": experiments.run_ab_test_readout,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(FACT_REPORTS))
def test_no_python_in_fact_plans(spark, data_root, name):
    plan = _plan(FACT_REPORTS[name](spark, os.path.join(data_root, "sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


@pytest.mark.parametrize("report", [tickets.run_seasonal_mix_shift, tickets.run_seasonal_ticket_revenue_change])
def test_clean_orders_are_deduplicated_without_sorting_them(spark, data_root, report):
    plan = _plan(report(spark, os.path.join(data_root, "sf0.001")))
    assert set(re.findall(r"(\w+Aggregate)\(keys?=\[user_id#", plan)) == {"HashAggregate"}


@pytest.mark.parametrize("report", [tickets.run_seasonal_mix_shift, tickets.run_seasonal_ticket_revenue_change])
def test_orders_are_dealt_out_before_they_are_deduplicated(spark, data_root, report):
    plan = _plan(report(spark, os.path.join(data_root, "sf0.001")))
    below = re.findall(r"Exchange hashpartitioning\(user_id#.*\n\W*(\w+)", plan)
    assert below and not [operator for operator in below if operator.endswith("Aggregate")]


def test_purchase_scans_read_only_used_columns(spark, data_root):
    plan = _plan(game.run_purchase_amount_stats(spark, os.path.join(data_root, "sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^\]\n]*?>)", plan)
    assert schemas and all(s == "struct<amount:double>" for s in schemas)


def test_currency_filter_reaches_the_scan(spark, data_root):
    plan = _plan(tickets.run_daily_activity(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [In(currency_code, [kzt,rub])" in plan


def test_bucketed_quantiles_scan_their_input_once(spark, data_root):
    from marketlens.operators.ranking import exact_quantiles
    from marketlens.sources.tables import scan_table

    orders = scan_table(spark, os.path.join(data_root, "sf0.001"), "ticket_orders")
    q = exact_quantiles(orders, "revenue", [0.5, 0.99], by="currency_code")
    q.collect()
    final = _plan(q).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final
