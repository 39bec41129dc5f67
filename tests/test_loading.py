"""All-or-nothing, insert-if-absent loads: rejection, retries, resumed replays and the catalog."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from ledger_rows import d, frame, golden, ledger, m
from ledgerlake.plans import loading
from ledgerlake.session import new_run_folder
from ledgerlake.sources.warehouse import RawWarehouse


def _report(df):
    return {r["table_name"]: (r["offered"], r["inserted"], r["status"]) for r in df.collect()}


def _stored_counts(spark, root):
    return {name: df.count() for name, df in RawWarehouse(spark, root).ledger().items()}


def test_load_then_reload_adds_nothing(spark):
    root = new_run_folder(spark, "test-wh")
    lg = golden(spark)
    first = _report(loading.load_raw(spark, lg, root))
    assert first["deposits"] == (7, 7, "loaded") and first["currency_rates"] == (6, 6, "loaded")
    before = _stored_counts(spark, root)
    second = _report(loading.load_raw(spark, lg, root, label="retry"))
    assert all(v[1] == 0 and v[2] == "loaded" for v in second.values())
    assert {k: v[0] for k, v in second.items()} == {k: v[0] for k, v in first.items()}
    assert _stored_counts(spark, root) == before


def test_unknown_player_rejects_every_table(spark):
    root = new_run_folder(spark, "test-wh")
    lg = golden(spark)
    bad_bet = frame(spark, "games", [(9, 42, d("2023-02-10"), m("1.00"), "EUR", 1, 1)])
    lg = replace(lg, games=lg.games.unionByName(bad_bet))
    report = _report(loading.load_raw(spark, lg, root))
    assert all(v[1] == 0 and v[2] == "rejected" for v in report.values())
    assert all(n == 0 for n in _stored_counts(spark, root).values())


def test_null_value_rejects_the_load(spark):
    root = new_run_folder(spark, "test-wh")
    lg = golden(spark)
    lg = replace(lg, players=lg.players.unionByName(frame(spark, "players", [(5, None, "vip", "DE")])))
    assert {v[2] for v in _report(loading.load_raw(spark, lg, root)).values()} == {"rejected"}


def test_duplicate_naming_unknown_player_is_ignored(spark):
    root = new_run_folder(spark, "test-wh")
    lg = golden(spark)
    dup = frame(spark, "deposits", [(1, 42, d("2023-01-10"), 1, m("1.00"), "EUR", d("2023-02-01"), 1)])
    lg = replace(lg, deposits=lg.deposits.unionByName(dup))
    report = _report(loading.load_raw(spark, lg, root))
    assert report["deposits"] == (8, 7, "loaded")
    stored = RawWarehouse(spark, root).table("deposits").where("id = 1").collect()
    assert [(r["player_id"], r["amount"]) for r in stored] == [(1, m("100.00"))]


def test_corrected_rate_for_a_stored_day_is_ignored(spark):
    lg = golden(spark)
    fix = frame(spark, "currency_rates", [(d("2023-01-10"), "EUR", m("0.900000"), d("2023-02-01"), 1)])
    lg = replace(lg, currency_rates=lg.currency_rates.unionByName(fix))
    rows = loading.insert_if_absent_rates(lg).where("currency = 'EUR' AND date = DATE'2023-01-10'").collect()
    assert [r["rate_to_usd"] for r in rows] == [m("0.800000")]


def _batched(spark):
    """Three monthly deliveries; the second carries a bet for a player only delivered in the third,
    so it is rejected, and the third is loaded."""
    jan, feb, mar = d("2023-01-01"), d("2023-02-01"), d("2023-03-01")
    return ledger(
        spark,
        providers_map=[(1, "Alpha")], games_map=[(1, "Dice", 1)],
        players=[(1, jan, "vip", "DE", jan, 1), (2, jan, "standard", "US", mar, 1)],
        currency_rates=[(jan, "USD", m("1.000000"), jan, 1), (feb, "USD", m("1.000000"), feb, 1)],
        deposits=[(1, 1, jan, 1, m("5.00"), "USD", jan, 1), (2, 1, feb, 1, m("6.00"), "USD", feb, 1),
                  (2, 1, feb, 1, m("7.00"), "USD", mar, 2)],
        games=[(1, 2, feb, m("1.00"), "USD", 1, 1, feb, 2)],
    )


def test_monthly_batch_loads_reject_a_run_and_go_on(spark):
    root = new_run_folder(spark, "test-wh")
    log = {(r["batch_month"], r["table_name"]): (r["offered"], r["inserted"], r["status"])
           for r in loading.monthly_batch_loads(spark, _batched(spark), root).collect()}
    assert log[(d("2023-01-01"), "deposits")] == (1, 1, "loaded")
    assert log[(d("2023-02-01"), "games")] == (1, 0, "rejected")
    assert log[(d("2023-02-01"), "deposits")] == (1, 0, "rejected")
    assert log[(d("2023-03-01"), "deposits")] == (1, 1, "loaded")
    assert log[(d("2023-03-01"), "players")] == (1, 1, "loaded")
    stored = RawWarehouse(spark, root).table("deposits").collect()
    assert sorted((r["id"], r["amount"]) for r in stored) == [(1, m("5.00")), (2, m("7.00"))]


def test_monthly_batch_loads_resume_after_a_stop(spark):
    full = _batched(spark)
    fresh = new_run_folder(spark, "test-wh")
    expected = sorted(tuple(r) for r in loading.monthly_batch_loads(spark, full, fresh).collect())
    resumed = new_run_folder(spark, "test-wh")
    first_only = full.where_offered(F.col("batch_month") <= F.lit(d("2023-01-01")))
    loading.monthly_batch_loads(spark, first_only, resumed).collect()
    got = sorted(tuple(r) for r in loading.monthly_batch_loads(spark, full, resumed).collect())
    assert got == expected
    assert _stored_counts(spark, resumed) == _stored_counts(spark, fresh)


def test_create_raw_tables_is_a_no_op_when_present(spark):
    root = new_run_folder(spark, "test-catalog")
    lg = golden(spark)
    listing = loading.create_raw_tables(spark, lg, root, namespace="raw_test")
    rows = {(r["table_name"], r["column_name"]): (r["position"], r["data_type"]) for r in listing.collect()}
    assert rows[("games", "amount")] == (4, "decimal(18,2)")
    assert rows[("currency_rates", "rate_to_usd")] == (3, "decimal(18,6)")
    assert len(rows) == sum(len(df.columns) for _, df in lg.items())
    lg.providers_map.write.insertInto("raw_test.providers_map")
    again = loading.create_raw_tables(spark, lg, root, namespace="raw_test")
    assert again.count() == len(rows)
    assert spark.table("raw_test.providers_map").count() == 2
