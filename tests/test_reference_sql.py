"""Every query with a reference SQL statement gives the same multiset of rows as DuckDB.

Run over the smallest tables and over the odd copy (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from ledgerlake import jobs
from ledgerlake.plans import (
    affordability,
    audits,
    checks,
    corrections,
    drift,
    funding,
    history,
    loading,
    marts,
    pipeline,
    player_reviews,
    rates,
    recalls,
    related,
    reports,
    revaluation,
    staging,
    titles,
    validation,
)

CASES = {
    "cashout_funding": (jobs.cashout_funding, funding.CASHOUT_FUNDING_SQL),
    "affordability_checks": (jobs.affordability_checks, affordability.AFFORDABILITY_CHECKS_SQL),
    "recall_delivery": (jobs.recall_delivery, recalls.RECALL_DELIVERY_SQL),
    "related_titles": (jobs.related_titles, related.RELATED_TITLES_SQL),
    "delivery_drift": (jobs.delivery_drift, drift.DELIVERY_DRIFT_SQL),
    "unplayed_cashouts": (jobs.unplayed_cashouts, player_reviews.UNPLAYED_CASHOUTS_SQL),
    "cohort_retention": (jobs.cohort_retention, player_reviews.COHORT_RETENTION_SQL),
    "fx_revaluation": (jobs.fx_revaluation, revaluation.FX_REVALUATION_SQL),
    "correction_impact": (jobs.correction_impact, corrections.CORRECTION_IMPACT_SQL),
    "top_titles": (jobs.top_titles, titles.TOP_TITLES_SQL),
    "monthly_summary": (jobs.monthly_summary, marts.MONTHLY_SUMMARY_SQL),
    "monthly_summary_by_provider": (jobs.monthly_summary_by_provider, marts.MONTHLY_SUMMARY_BY_PROVIDER_SQL),
    "monthly_summary_by_currency": (jobs.monthly_summary_by_currency, marts.MONTHLY_SUMMARY_BY_CURRENCY_SQL),
    "provider_card": (jobs.provider_card, marts.PROVIDER_CARD_SQL),
    "tag_transactions": (jobs.tag_transactions, staging.TAG_TRANSACTIONS_SQL),
    "union_transactions": (jobs.union_transactions, marts.UNION_TRANSACTIONS_SQL),
    "join_player_country": (jobs.join_player_country, marts.JOIN_PLAYER_COUNTRY_SQL),
    "stg_players": (jobs.stg_players, staging.STG_PLAYERS_SQL),
    "stg_providers_map": (jobs.stg_providers_map, staging.STG_PROVIDERS_MAP_SQL),
    "stg_games_map": (jobs.stg_games_map, staging.STG_GAMES_MAP_SQL),
    "stg_currency_rates": (jobs.stg_currency_rates, staging.STG_CURRENCY_RATES_SQL),
    "stg_deposits": (jobs.stg_deposits, staging.STG_DEPOSITS_SQL),
    "stg_withdrawals": (jobs.stg_withdrawals, staging.STG_WITHDRAWALS_SQL),
    "stg_games": (jobs.stg_games, staging.STG_GAMES_SQL),
    "monthly_dynamics": (jobs.monthly_dynamics, reports.MONTHLY_DYNAMICS_SQL),
    "by_country": (jobs.by_country, reports.BY_COUNTRY_SQL),
    "country_card": (jobs.country_card, reports.COUNTRY_CARD_SQL),
    "monthly_card": (jobs.monthly_card, reports.MONTHLY_CARD_SQL),
    "rank_countries": (jobs.rank_countries, reports.RANK_COUNTRIES_SQL),
    "summary_ordered": (jobs.summary_ordered, reports.SUMMARY_ORDERED_SQL),
    "summary_preview": (jobs.summary_preview, reports.SUMMARY_PREVIEW_SQL),
    "summary_probe": (jobs.summary_probe, reports.SUMMARY_PROBE_SQL),
    "require_non_empty": (jobs.require_non_empty, reports.REQUIRE_NON_EMPTY_SQL),
    "check_not_null": (jobs.check_not_null, checks.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, checks.CHECK_UNIQUE_SQL),
    "check_accepted_values": (jobs.check_accepted_values, checks.CHECK_ACCEPTED_VALUES_SQL),
    "check_relationships": (jobs.check_relationships, checks.CHECK_RELATIONSHIPS_SQL),
    "check_non_negative": (jobs.check_non_negative, checks.CHECK_NON_NEGATIVE_SQL),
    "check_unique_grain": (jobs.check_unique_grain, checks.CHECK_UNIQUE_GRAIN_SQL),
    "duplicate_groups": (jobs.duplicate_groups, checks.DUPLICATE_GROUPS_SQL),
    "repeated_lines": (jobs.repeated_lines, checks.REPEATED_LINES_SQL),
    "run_checks": (jobs.run_checks, checks.RUN_CHECKS_SQL),
    "asof_rate_join": (jobs.asof_rate_join, rates.ASOF_RATE_JOIN_SQL),
    "latest_rate": (jobs.latest_rate, rates.LATEST_RATE_SQL),
    "effective_rate_by_day": (jobs.effective_rate_by_day, rates.EFFECTIVE_RATE_BY_DAY_SQL),
    "rate_gaps": (jobs.rate_gaps, rates.RATE_GAPS_SQL),
    "unconverted_transactions": (jobs.unconverted_transactions, rates.UNCONVERTED_TRANSACTIONS_SQL),
    "ignored_rate_offers": (jobs.ignored_rate_offers, rates.IGNORED_RATE_OFFERS_SQL),
    "dedup_report": (jobs.dedup_report, audits.DEDUP_REPORT_SQL),
    "late_arrivals": (jobs.late_arrivals, audits.LATE_ARRIVALS_SQL),
    "ignored_player_changes": (jobs.ignored_player_changes, audits.IGNORED_PLAYER_CHANGES_SQL),
    "summary_as_of_batch": (jobs.summary_as_of_batch, history.SUMMARY_AS_OF_BATCH_SQL),
    "restated_cells": (jobs.restated_cells, history.RESTATED_CELLS_SQL),
    "incremental_summary_refresh": (jobs.incremental_summary_refresh, marts.MONTHLY_SUMMARY_SQL),
    "load_violations": (jobs.load_violations, validation.LOAD_VIOLATIONS_SQL),
    "enforce_not_null": (jobs.enforce_not_null, validation.ENFORCE_NOT_NULL_SQL),
    "enforce_string_limits": (jobs.enforce_string_limits, validation.ENFORCE_STRING_LIMITS_SQL),
    "enforce_foreign_keys": (jobs.enforce_foreign_keys, validation.ENFORCE_FOREIGN_KEYS_SQL),
    "load_report": (jobs.load_report, validation.LOAD_REPORT_SQL),
    "insert_if_absent": (jobs.insert_if_absent, loading.INSERT_IF_ABSENT_SQL),
    "insert_if_absent_composite": (jobs.insert_if_absent_composite, loading.INSERT_IF_ABSENT_COMPOSITE_SQL),
    "insert_if_absent_players": (jobs.insert_if_absent_players, loading.INSERT_IF_ABSENT_PLAYERS_SQL),
    "append_new_batches": (jobs.append_new_batches, loading.APPEND_NEW_BATCHES_SQL),
    "load_raw": (jobs.load_raw, loading.LOAD_RAW_SQL),
    "reload_same_batches": (jobs.reload_same_batches, loading.RELOAD_SAME_BATCHES_SQL),
    "build_models": (jobs.build_models, pipeline.BUILD_MODELS_SQL),
    "monthly_etl_run": (jobs.monthly_etl_run, pipeline.MONTHLY_ETL_RUN_SQL),
    "write_reports": (jobs.write_reports, pipeline.WRITE_REPORTS_SQL),
    "create_raw_tables": (jobs.create_raw_tables, loading.CREATE_RAW_TABLES_SQL),
    "player_activity": (jobs.player_activity, marts.PLAYER_ACTIVITY_SQL),
    "unconverted_by_month": (jobs.unconverted_by_month, rates.UNCONVERTED_BY_MONTH_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = os.path.join(data_root, folder)
    assert_same_rows(job(spark, path), path, sql)
