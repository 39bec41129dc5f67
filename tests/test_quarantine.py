"""Loads that set broken rows aside, and views that follow later loads."""

from __future__ import annotations

from dataclasses import replace

import pytest

from ledger_rows import d, frame, golden, ledger, m
from ledgerlake.plans import loading, pipeline, views
from ledgerlake.plans.quarantine import judge, load_good_rows, quarantine_folder, set_aside_rows
from ledgerlake.schemas import SPECS
from ledgerlake.session import new_run_folder
from ledgerlake.sources.warehouse import RawWarehouse

DAY = d("2023-01-10")


def _broken(spark):
    """One good chain of rows, and around it one row for each reason to be set aside."""
    return ledger(
        spark,
        providers_map=[(1, "Alpha"), (2, None), (3, "x" * 101)],
        games_map=[(1, "Dice", 1), (2, "Cards", 2)],
        players=[(1, DAY, "vip", "DE"), (1, DAY, "vip", "US"), (2, DAY, "vip", "XX"), (3, DAY, None, "DE")],
        currency_rates=[(DAY, "USD", m("1.000000")), (DAY, "EUR", m("0.000000"))],
        deposits=[(1, 1, DAY, 1, m("5.00"), "USD"), (2, 2, DAY, 1, m("5.00"), "USD"), (3, 1, DAY, 1, m("5.00"), "EUR"),
                  (4, 1, DAY, 1, m("-5.00"), "USD"), (1, 1, DAY, 1, m("6.00"), "USD"),
                  # the first offer is broken, so the next one of its key is loaded
                  (5, 1, DAY, 1, None, "USD"), (5, 1, DAY, 1, m("7.00"), "USD")],
        games=[(1, 1, DAY, m("1.00"), "USD", 1, 2), (2, 1, DAY, m("1.00"), "USD", 1, 1)])


def test_each_row_gets_its_first_reason(spark):
    root = new_run_folder(spark, "test-clean")
    report = {(r["stage"], r["item"], r["outcome"]): r["row_count"]
              for r in pipeline.clean_load_etl_run(spark, _broken(spark), root).collect()}
    assert {k[1:]: n for k, n in report.items() if k[0] == "load"} == {
        ("providers_map", "loaded"): 1, ("providers_map", "not_null"): 1, ("providers_map", "too_long"): 1,
        ("games_map", "loaded"): 1, ("games_map", "no_parent"): 1,
        ("players", "loaded"): 1, ("players", "repeat"): 1, ("players", "bad_value"): 1, ("players", "not_null"): 1,
        ("currency_rates", "loaded"): 2,
        ("deposits", "loaded"): 2, ("deposits", "no_parent"): 1, ("deposits", "no_usd"): 2, ("deposits", "repeat"): 1,
        ("deposits", "not_null"): 1, ("games", "loaded"): 1, ("games", "no_parent"): 1}
    assert report["checks", "run_checks", "ok"] == 38
    assert report["models", "stg_deposits", "ok"] == 2
    assert report["reports", "monthly_dynamics", "ok"] == 1 and report["reports", "by_country", "ok"] == 1
    warehouse = RawWarehouse(spark, f"{root}/warehouse")
    aside = spark.read.parquet(quarantine_folder(warehouse, "deposits"))
    assert sorted((r["id"], r["reason"]) for r in aside.collect()) == [
        (2, "no_parent"), (3, "no_usd"), (4, "no_usd"), (5, "not_null")]
    again = pipeline.clean_load_etl_run(spark, _broken(spark), root).where("stage = 'load'").collect()
    assert not [r for r in again if r["outcome"] == "loaded"]
    assert spark.read.parquet(quarantine_folder(warehouse, "deposits")).count() == 4
    assert warehouse.table("deposits").count() == 2


def test_a_stopped_load_sets_nothing_aside_twice(spark, monkeypatch):
    warehouse = RawWarehouse(spark, new_run_folder(spark, "test-stopped"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            load_good_rows(warehouse, _broken(spark), "run")
    load_good_rows(warehouse, _broken(spark), "run").collect()
    assert sorted(r["id"] for r in set_aside_rows(warehouse, "deposits").collect()) == [2, 3, 4, 5]


def test_an_empty_delivery_fails_the_reports(spark):
    report = pipeline.clean_load_etl_run(spark, ledger(spark), new_run_folder(spark, "test-clean")).collect()
    assert [(r["outcome"], r["row_count"]) for r in report if r["stage"] == "reports"] == [("failed", 0)] * 2
    assert not [r for r in report if r["stage"] == "load"]


def test_views_follow_a_load_without_being_published_again(spark):
    root = new_run_folder(spark, "test-views")
    full = golden(spark)
    early = replace(full, deposits=full.deposits.where("id <> 7"))
    loading.load_raw(spark, early, root).collect()
    views.publish_warehouse(RawWarehouse(spark, root))
    assert spark.table("stg_deposits").count() == 6
    # a later deposit that needs a rate delivered with it, after the last date known before
    late = frame(spark, "deposits", [(8, 2, d("2025-01-02"), 1, m("20.00"), "USD", d("2025-01-01"), 1)])
    rate = frame(spark, "currency_rates", [(d("2025-01-01"), "USD", m("2.000000"), d("2025-01-01"), 1)])
    more = replace(full, deposits=full.deposits.unionByName(late), currency_rates=full.currency_rates.unionByName(rate))
    loading.load_raw(spark, more, root, label="later").collect()
    assert spark.table("stg_deposits").count() == 8
    assert spark.sql("SELECT amount_usd FROM stg_deposits WHERE id = 8").first()[0] == m("10.00")


def test_rows_stay_in_place_while_they_are_judged(spark):
    made = _broken(spark)
    judged = judge(made.games_map, SPECS["games_map"], {"providers_map": made.providers_map.where("id = 1")})
    assert "hashpartitioning(provider_id" not in judged._jdf.queryExecution().executedPlan().toString()
    assert {r.id: r.reason for r in judged.collect()} == {1: None, 2: "no_parent"}
