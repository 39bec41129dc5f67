"""The hand-computed case: exact USD amounts, the monthly summary, reports and checks."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledger_rows import d, golden, ledger, m
from ledgerlake.plans import checks, marts, pipeline, rates, reports, staging
from ledgerlake.session import new_run_folder
from ledgerlake.sources.report_store import ReportStore

EXPECTED_SUMMARY = {
    (d("2023-01-01"), "DE"): ("138.54", "25.00", "0.00", "113.54", 5, 1, 0),
    (d("2023-01-01"), "RU"): ("0.00", "13.33", "0.00", "-13.33", 0, 1, 0),
    (d("2023-02-01"), "DE"): ("0.00", "0.00", "8.00", "0.00", 1, 0, 2),
    (d("2024-02-01"), "US"): ("20.00", "0.00", "0.00", "20.00", 1, 0, 1),
}


def _summary_dict(df):
    out = {}
    for r in df.collect():
        out[(r["month"], r["country"])] = (
            str(r["total_deposits_usd"]), str(r["total_withdrawals_usd"]), str(r["total_bets_usd"]),
            str(r["net_usd"]), r["deposits_cnt"], r["withdrawals_cnt"], r["bets_cnt"])
    return out


def test_staged_deposits_divide_round_per_row_and_look_back(spark):
    rows = {r["id"]: (r["rate_to_usd"], r["amount_usd"]) for r in staging.stg_deposits(golden(spark)).collect()}
    assert rows == {
        1: (m("0.800000"), m("125.00")),  # same-day rate counts; divide, not multiply
        2: (m("0.800000"), m("12.50")),  # a gap looks back to the last rate
        3: (m("2.000000"), m("1.01")),  # exact decimals: doubles would give 1.00
        4: (m("2.000000"), m("0.03")),  # halves away from zero, not to even
        5: (None, None),  # before the first rate
        6: (m("0.000000"), None),  # a zero rate converts nothing, no fallback
        7: (m("1.000000"), m("20.00")),  # long after the last rate
    }


def test_staged_schema(spark):
    staged = staging.stg_games(golden(spark))
    assert [f"{f.name} {f.dataType.simpleString()}" for f in staged.schema.fields] == [
        "id bigint", "player_id bigint", "txn_date date", "provider_id bigint", "amount decimal(18,2)",
        "currency string", "rate_to_usd decimal(18,6)", "amount_usd decimal(25,2)", "game_id bigint"]
    assert {r["id"]: r["amount_usd"] for r in staged.collect()} == {1: m("4.00"), 2: m("4.00"), 3: None}


def test_monthly_summary_golden(spark):
    summary = marts.monthly_summary(golden(spark))
    assert _summary_dict(summary) == EXPECTED_SUMMARY
    assert [f.dataType.simpleString() for f in summary.schema.fields] == [
        "date", "string"] + ["decimal(38,2)"] * 4 + ["bigint"] * 3


def test_counts_add_up_to_joined_rows(spark):
    lg = golden(spark)
    summary = marts.monthly_summary(lg).collect()
    joined = marts.join_player_country(lg).count()
    assert sum(r["deposits_cnt"] + r["withdrawals_cnt"] + r["bets_cnt"] for r in summary) == joined == 12


def test_union_keeps_identical_rows(spark):
    rows = marts.union_transactions(golden(spark)).where("kind = 'bet'").collect()
    assert sorted((r["month"], r["player_id"], r["amount_usd"]) for r in rows).count(
        (d("2023-02-01"), 1, m("4.00"))) == 2


def test_late_rate_fills_the_gap(spark):
    extra = [(d("2023-01-05"), "EUR", m("0.500000"))]
    lg = golden(spark, extra_rates=extra)
    staged = {r["id"]: r["amount_usd"] for r in staging.stg_deposits(lg).collect()}
    assert staged[5] == m("100.00")
    assert _summary_dict(marts.monthly_summary(lg))[(d("2023-01-01"), "DE")][0] == "238.54"


def test_reports_golden(spark):
    summary = marts.monthly_summary(golden(spark))
    dyn = [(r["position"], r["month"], str(r["total_deposits_usd"]), str(r["total_withdrawals_usd"]),
            str(r["total_bets_usd"])) for r in reports.monthly_dynamics(summary).collect()]
    assert dyn == [(1, d("2023-01-01"), "138.54", "38.33", "0.00"), (2, d("2023-02-01"), "0.00", "0.00", "8.00"),
                   (3, d("2024-02-01"), "20.00", "0.00", "0.00")]
    by = [(r["country"], str(r["total_deposits_usd"]), str(r["total_withdrawals_usd"]), str(r["total_bets_usd"]))
          for r in reports.by_country(summary).collect()]
    assert by == [("DE", "138.54", "25.00", "8.00"), ("US", "20.00", "0.00", "0.00"), ("RU", "0.00", "13.33", "0.00")]
    ranks = [(r["rank"], r["country"]) for r in reports.rank_countries(summary).collect()]
    assert ranks == [(1, "DE"), (2, "US"), (3, "RU")]
    ordered = [(r["position"], r["month"], r["country"]) for r in reports.summary_ordered(summary).collect()]
    assert ordered == [(1, d("2023-01-01"), "DE"), (2, d("2023-01-01"), "RU"), (3, d("2023-02-01"), "DE"),
                       (4, d("2024-02-01"), "US")]
    assert reports.summary_preview(summary, 2).count() == 2
    assert [r["month"] for r in reports.monthly_card(summary).collect()] == sorted(k[0] for k in EXPECTED_SUMMARY)


def test_checks_golden_fail_on_unconverted_rows(spark):
    result = {(r["model"], r["column_name"], r["check"]): (r["failures"], r["status"])
              for r in checks.run_checks(golden(spark)).collect()}
    assert len(result) == 38
    failing = {k: v for k, v in result.items() if v[1] != "pass"}
    assert failing == {("stg_deposits", "amount_usd", "not_null"): (2, "fail"),
                       ("stg_games", "amount_usd", "not_null"): (1, "fail")}


def test_checks_golden_pass_without_unconverted_rows(spark):
    result = checks.run_checks(golden(spark, drop_unconverted=True)).collect()
    assert len(result) == 38 and all(r["status"] == "pass" for r in result)


def test_etl_run_blocks_reports_on_failed_checks(spark):
    root = new_run_folder(spark, "test-etl")
    status = {r["stage"]: r["status"] for r in pipeline.monthly_etl_run(spark, golden(spark), root).collect()}
    assert status == {"load": "ok", "models": "ok", "checks": "failed", "reports": "skipped"}
    with pytest.raises(FileNotFoundError):
        ReportStore(spark, f"{root}/reports").read("by_country")


def test_etl_run_writes_reports_and_rerun_adds_nothing(spark):
    root = new_run_folder(spark, "test-etl")
    lg = golden(spark, drop_unconverted=True)
    first = {r["stage"]: r["status"] for r in pipeline.monthly_etl_run(spark, lg, root).collect()}
    assert first == {"load": "ok", "models": "ok", "checks": "ok", "reports": "ok"}
    by = ReportStore(spark, f"{root}/reports").read("by_country")
    assert {r["country"] for r in by.collect()} == {"DE", "US", "RU"}
    assert spark.table("monthly_summary").count() == 4
    again = {r["stage"]: r["status"] for r in pipeline.monthly_etl_run(spark, lg, root, label="rerun").collect()}
    assert again == first
    from ledgerlake.sources.warehouse import RawWarehouse
    log = RawWarehouse(spark, f"{root}/warehouse").commit_log().where("load = 'rerun'").collect()
    assert log and all(r["inserted"] == 0 for r in log)


def test_empty_mart_refuses_reports(spark):
    lg = ledger(spark, providers_map=[(1, "Alpha")], players=[(1, d("2023-01-01"), "vip", "DE")])
    summary = marts.monthly_summary(lg)
    assert summary.count() == 0
    assert all(r["status"] == "pass" for r in checks.run_checks(lg).collect())
    assert [tuple(r) for r in reports.require_non_empty(summary).collect()] == [(0, False)]
    assert [tuple(r) for r in reports.summary_probe(summary).collect()] == [(1,)]
    with pytest.raises(ValueError):
        pipeline.write_reports(summary, ReportStore(spark, new_run_folder(spark, "test-reports")))
    status = {r["stage"]: r["status"] for r in
              pipeline.monthly_etl_run(spark, lg, new_run_folder(spark, "test-etl")).collect()}
    assert status == {"load": "ok", "models": "ok", "checks": "ok", "reports": "failed"}


def test_net_may_be_negative(spark):
    row = _summary_dict(marts.monthly_summary(golden(spark)))[(d("2023-01-01"), "RU")]
    assert Decimal(row[3]) < 0


def test_player_activity_rolls_up_to_the_mart(spark):
    lg = golden(spark)
    rolled = marts.player_activity(lg).groupBy("month", "country").sum(
        "total_deposits_usd", "total_withdrawals_usd", "total_bets_usd", "deposits_cnt", "withdrawals_cnt",
        "bets_cnt").collect()
    got = {(r[0], r[1]): (str(r[2]), str(r[3]), str(r[4]), r[5], r[6], r[7]) for r in rolled}
    assert got == {k: v[:3] + v[4:] for k, v in EXPECTED_SUMMARY.items()}


def test_unconverted_by_month_golden(spark):
    rows = {(r["month"], r["kind"], r["currency"], r["reason"]): (r["rows"], r["amount"])
            for r in rates.unconverted_by_month(golden(spark)).collect()}
    assert rows == {(d("2023-01-01"), "deposit", "EUR", "no_rate"): (1, m("50.00")),
                    (d("2023-02-01"), "deposit", "EUR", "zero_rate"): (1, m("40.00")),
                    (d("2024-02-01"), "bet", "GBP", "no_rate"): (1, m("7.00"))}


def test_checks_do_not_depend_on_the_models_folder(spark):
    lg = golden(spark)
    default = sorted(tuple(r) for r in checks.run_checks(lg).collect())
    written = checks.run_checks(lg, models_folder=new_run_folder(spark, "test-models"))
    assert sorted(tuple(r) for r in written.collect()) == default
