"""Published models follow the stored tables: a later load shows in the views."""

from __future__ import annotations

from dataclasses import replace

from ledger_rows import golden
from ledgerlake.plans import pipeline
from ledgerlake.session import new_run_folder


def test_views_see_rows_loaded_later(spark):
    root = new_run_folder(spark, "test-etl")
    full = golden(spark, drop_unconverted=True)
    early = replace(full, deposits=full.deposits.where("id <> 7"), games=full.games.limit(0))
    pipeline.monthly_etl_run(spark, early, root, label="first").collect()
    assert spark.table("stg_deposits").count() == 4
    assert spark.table("stg_games").count() == 0
    status = {r["stage"]: r["status"] for r in pipeline.monthly_etl_run(spark, full, root, label="second").collect()}
    assert status["load"] == "ok"
    assert spark.table("stg_deposits").count() == 5
    assert spark.table("stg_games").count() == 2
    assert spark.sql("SELECT sum(deposits_cnt) FROM monthly_summary").first()[0] == 5


def test_reports_replace_the_previous_run(spark):
    from ledgerlake.plans import marts
    from ledgerlake.sources.report_store import ReportStore

    store = ReportStore(spark, new_run_folder(spark, "test-reports"))
    full = golden(spark)
    pipeline.write_reports(marts.monthly_summary(full), store)
    assert {r["country"] for r in store.read("by_country").collect()} == {"DE", "US", "RU"}
    only_us = replace(full, players=full.players.where("country = 'US'"))
    pipeline.write_reports(marts.monthly_summary(only_us), store)
    assert [r["country"] for r in store.read("by_country").collect()] == ["US"]
    assert [str(r["total_deposits_usd"]) for r in store.read("monthly_dynamics").collect()] == ["20.00"]
