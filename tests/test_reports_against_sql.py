"""Every report with reference SQL, on the small and the odd tables, against DuckDB."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, duckdb_rows, rows_of
from marketlens.plans import company_network, experiments, game, item_sales, listing_prices, listings, ticket_buyers, tickets

TABLES = ["races", "game_items", "players", "purchases", "ticket_events", "exchange_rates", "ticket_orders",
          "ab_participants", "ab_events", "localities", "flats", "adverts", "company_rounds", "acquisitions", "people", "education"]

REPORTS = {
    "listing_inliers": (listings.run_listing_inliers, listings.LISTING_INLIERS_SQL),
    "listing_activity_segments": (listings.run_listing_activity_segments, listings.LISTING_ACTIVITY_SEGMENTS_SQL),
    "listing_seasonality": (listings.run_listing_seasonality, listings.LISTING_SEASONALITY_SQL),
    "listing_top_towns": (listings.run_listing_top_towns, listings.LISTING_TOP_TOWNS_SQL),
    "flats_null_profile": (listings.run_flats_null_profile, listings.FLATS_NULL_PROFILE_SQL),
    "flats_null_patterns": (listings.run_flats_null_patterns, listings.FLATS_NULL_PATTERNS_SQL),
    "adverts_describe": (listings.run_adverts_describe, listings.ADVERTS_DESCRIBE_SQL),
    "days_on_market_histogram": (listings.run_days_on_market_histogram, listings.DAYS_ON_MARKET_HISTOGRAM_SQL),
    "payer_share": (game.run_payer_share, game.PAYER_SHARE_SQL),
    "payer_share_by_race": (game.run_payer_share_by_race, game.PAYER_SHARE_BY_RACE_SQL),
    "purchase_amount_stats": (game.run_purchase_amount_stats, game.PURCHASE_AMOUNT_STATS_SQL),
    "zero_purchase_share": (game.run_zero_purchase_share, game.ZERO_PURCHASE_SHARE_SQL),
    "payer_activity": (game.run_payer_activity, game.PAYER_ACTIVITY_SQL),
    "item_popularity": (game.run_item_popularity, game.ITEM_POPULARITY_SQL),
    "race_purchase_activity": (game.run_race_purchase_activity, game.RACE_PURCHASE_ACTIVITY_SQL),
    "player_spend_profile": (game.run_player_spend_profile, game.PLAYER_SPEND_PROFILE_SQL),
    "purchases_validate": (game.run_purchases_validate, game.PURCHASES_VALIDATE_SQL),
    "item_name_clashes": (game.run_item_name_clashes, game.ITEM_NAME_CLASHES_SQL),
    "clean_ticket_orders": (tickets.run_clean_ticket_orders, tickets.CLEAN_TICKET_ORDERS_SQL),
    "ticket_cleaning_attrition": (tickets.run_ticket_cleaning_attrition, tickets.TICKET_CLEANING_ATTRITION_SQL),
    "days_since_previous_order": (tickets.run_days_since_previous_order, tickets.DAYS_SINCE_PREVIOUS_ORDER_SQL),
    "monthly_orders": (tickets.run_monthly_orders, tickets.MONTHLY_ORDERS_SQL),
    "seasonal_mix_shift": (tickets.run_seasonal_mix_shift, tickets.SEASONAL_MIX_SHIFT_SQL),
    "seasonal_ticket_revenue_change": (tickets.run_seasonal_ticket_revenue_change,
                                       tickets.SEASONAL_TICKET_REVENUE_CHANGE_SQL),
    "daily_activity": (tickets.run_daily_activity, tickets.DAILY_ACTIVITY_SQL),
    "weekday_activity": (tickets.run_weekday_activity, tickets.WEEKDAY_ACTIVITY_SQL),
    "region_market_share": (tickets.run_region_market_share, tickets.REGION_MARKET_SHARE_SQL),
    "operator_market_share": (tickets.run_operator_market_share, tickets.OPERATOR_MARKET_SHARE_SQL),
    "ticket_revenue_box_summary": (tickets.run_ticket_revenue_box_summary, tickets.TICKET_REVENUE_BOX_SUMMARY_SQL),
    "ticket_orders_table_profile": (tickets.run_ticket_orders_table_profile,
                                    tickets.TICKET_ORDERS_TABLE_PROFILE_SQL),
    "ticket_categorical_values": (tickets.run_ticket_categorical_values, tickets.TICKET_CATEGORICAL_VALUES_SQL),
    "exchange_rate_gaps": (tickets.run_exchange_rate_gaps, tickets.EXCHANGE_RATE_GAPS_SQL),
    "event_key_coverage": (tickets.run_event_key_coverage, tickets.EVENT_KEY_COVERAGE_SQL),
    "ab_arm_balance": (experiments.run_ab_arm_balance, experiments.AB_ARM_BALANCE_SQL),
    "ab_arm_overlap": (experiments.run_ab_arm_overlap, experiments.AB_ARM_OVERLAP_SQL),
    "ab_exclude_cross_test_users": (experiments.run_ab_exclude_cross_test_users,
                                    experiments.AB_EXCLUDE_CROSS_TEST_USERS_SQL),
    "ab_events_within_horizon": (experiments.run_ab_events_within_horizon, experiments.AB_EVENTS_WITHIN_HORIZON_SQL),
    "ab_conversion_by_arm": (experiments.run_ab_conversion_by_arm, experiments.AB_CONVERSION_BY_ARM_SQL),
    "ab_sample_adequacy": (experiments.run_ab_sample_adequacy, experiments.AB_SAMPLE_ADEQUACY_SQL),
    "ab_funnel_by_arm": (experiments.run_ab_funnel_by_arm, experiments.AB_FUNNEL_BY_ARM_SQL),
    "ab_user_key_overlap": (experiments.run_ab_user_key_overlap, experiments.AB_USER_KEY_OVERLAP_SQL),
    "ab_events_duplicate_profile": (experiments.run_ab_events_duplicate_profile,
                                    experiments.AB_EVENTS_DUPLICATE_PROFILE_SQL),
    "ab_participant_duplicate_rows": (experiments.run_ab_participant_duplicate_rows,
                                      experiments.AB_PARTICIPANT_DUPLICATE_ROWS_SQL),
    "ab_cleaning_attrition": (experiments.run_ab_cleaning_attrition, experiments.AB_CLEANING_ATTRITION_SQL),
    "ticket_cohort_retention": (ticket_buyers.run_ticket_cohort_retention, ticket_buyers.TICKET_COHORT_RETENTION_SQL),
    "device_sample_summary": (ticket_buyers.run_device_sample_summary, ticket_buyers.DEVICE_SAMPLE_SUMMARY_SQL),
    "operator_revenue_statement": (ticket_buyers.run_operator_revenue_statement, ticket_buyers.OPERATOR_REVENUE_STATEMENT_SQL),
    "company_dossier": (company_network.run_company_dossier, company_network.COMPANY_DOSSIER_SQL),
    "company_ultimate_owners": (company_network.run_company_ultimate_owners, company_network.COMPANY_ULTIMATE_OWNERS_SQL),
    "items_bought_together": (item_sales.run_items_bought_together, item_sales.ITEMS_BOUGHT_TOGETHER_SQL),
    "player_segments": (item_sales.run_player_segments, item_sales.PLAYER_SEGMENTS_SQL),
    "listing_survival": (listing_prices.run_listing_survival, listing_prices.LISTING_SURVIVAL_SQL),
}


def _folders(root: str) -> list[str]:
    return [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, f))]


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, data_root, name):
    run, sql = REPORTS[name]
    for folder in _folders(data_root):
        path = os.path.join(data_root, folder)
        got = rows_of(run(spark, path))
        expected = duckdb_rows(path, sql, TABLES)
        assert_same_rows(got, expected)
