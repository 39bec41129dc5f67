"""The monthly job from CSV files: named tables that change together, and views that are always current."""

from __future__ import annotations

import uuid

import pytest

from compare import spark_rows
from ledger_rows import d, frame, golden, m
from ledgerlake.plans import csv_job, marts
from ledgerlake.schemas import LOAD_ORDER, OFFER_ORDER, SPECS
from ledgerlake.session import new_run_folder
from ledgerlake.sources.csv import write_csv_exports
from ledgerlake.sources.raw_tables import RawTables
from ledgerlake.sources.report_store import ReportStore

NAMES = [(3, ' Gamma, "the third" '), (4, ""), (5, "Игры, ünd möre")]


@pytest.fixture
def raw(spark):
    return RawTables(spark, f"csv_job_{uuid.uuid4().hex[:8]}", new_run_folder(spark, "test-csv-job"), buckets=2)


def _clean(spark):
    """The hand-computed case without transactions that get no amount in dollars, and with names that need quoting."""
    tables = dict(golden(spark, drop_unconverted=True).items())
    tables["providers_map"] = tables["providers_map"].unionByName(frame(spark, "providers_map", NAMES))
    tables["currency_rates"] = tables["currency_rates"].where("rate_to_usd <> 0")
    return tables


def _export(spark, tables) -> str:
    folder = new_run_folder(spark, "test-csv-files")
    write_csv_exports({name: df.coalesce(1) for name, df in tables.items()}, folder)
    return folder


def _state(raw):
    return {name: sorted(raw.table(name).collect(), key=str) for name in [*(s.name for s in LOAD_ORDER), "monthly_summary"]}


def test_files_become_tables_views_and_reports(spark, raw):
    tables = _clean(spark)
    found = csv_job.csv_etl_run(raw, _export(spark, tables), "first")
    expected = marts.monthly_summary(golden(spark, drop_unconverted=True))
    assert found.dtypes == expected.dtypes and sorted(spark_rows(found)[1], key=str) == sorted(spark_rows(expected)[1], key=str)
    assert {(r.id, r.provider_name) for r in raw.table("providers_map").where("id > 2").collect()} == set(NAMES)
    assert ReportStore(spark, f"{raw.location}/reports").read("by_country").count() == 3


def test_the_same_files_change_nothing(spark, raw):
    folder = _export(spark, _clean(spark))
    csv_job.csv_etl_run(raw, folder, "first")
    before = _state(raw)
    csv_job.csv_etl_run(raw, folder, "again")
    assert _state(raw) == before
    assert raw.table("loads").where("label = 'again'").selectExpr("sum(stored)", "sum(offered) = sum(repeats)").first() == (0, True)


def test_other_sessions_see_a_later_load(spark, raw):
    tables = _clean(spark)
    csv_job.csv_etl_run(raw, _export(spark, tables), "first")
    other = spark.newSession()
    read = f"SELECT amount_usd FROM {raw.database}.stg_deposits WHERE id = 90"
    assert other.sql(read).collect() == []
    # the first line of a key is stored; its rate comes with it, after the last date known before
    day = d("2025-01-02")
    tables["deposits"] = frame(spark, "deposits", [(90, 2, day, 1, m("20.00"), "USD"), (90, 2, day, 1, m("99.00"), "USD")])
    tables["currency_rates"] = frame(spark, "currency_rates", [(day, "USD", m("2.000000"))])
    csv_job.load_csv(raw, _export(spark, tables), "later")
    assert [r[0] for r in other.sql(read).collect()] == [m("10.00")]


# Made-up lines: a missing field, a day that does not exist, a number that is none, a code beyond its limit, no such player.
BAD = ["91,1,2023-01-10,1,5.00,EUR,2023-01-01", "91,1,2023-02-30,1,5.00,EUR,2023-01-01,9", "91,1,2023-01-10,1,five,EUR,2023-01-01,9",
       "91,1,2023-01-10,1,5.00,EURO,2023-01-01,9", "91,77,2023-01-10,1,5.00,EUR,2023-01-01,9"]


def test_a_bad_line_leaves_everything_as_it_was(spark, raw):
    tables = _clean(spark)
    csv_job.csv_etl_run(raw, _export(spark, tables), "first")
    before = _state(raw)
    tables["players"] = frame(spark, "players", [(50, d("2023-01-01"), "vip", "DE")])
    for line in BAD:
        folder = _export(spark, tables)
        spark.createDataFrame([("any header",), (line,)], "value string").coalesce(1).write.mode("append").text(f"{folder}/deposits.csv")
        with pytest.raises(Exception):
            csv_job.load_csv(raw, folder, "bad")
    assert _state(raw) == before


def test_a_later_load_does_not_move_stored_rows(spark, raw):
    """Stored rows are read in their buckets: only the delivery is shuffled for the join that finds new keys."""
    raw.create().store("first", golden(spark))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = raw.unstored(golden(spark).deposits, SPECS["deposits"], OFFER_ORDER)
        plan = new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "deposits_rows" in plan and plan.count("Exchange hashpartitioning") == 1
    assert new.count() == 0
