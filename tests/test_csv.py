"""CSV exports: positional scan, exact text round trip, typing and dialect errors."""

from __future__ import annotations

import pytest

from ledger_rows import d, golden, m
from ledgerlake.schemas import LOAD_ORDER
from ledgerlake.session import new_run_folder
from ledgerlake.sources import csv as csv_source


def _write_text(spark, folder, name, lines):
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(
        f"{folder}/{name}.csv")


def test_exports_round_trip_as_text(spark):
    folder = new_run_folder(spark, "test-csv")
    lg = golden(spark)
    tricky = lg.providers_map.sparkSession.createDataFrame(
        [(3, ' Gamma, "the third" '), (4, ""), (5, "line\nbreak")], "id bigint, provider_name string")
    tables = dict(lg.items())
    tables["providers_map"] = tables["providers_map"].unionByName(tricky)
    csv_source.write_csv_exports(tables, folder)
    scanned = csv_source.csv_scan(spark, folder, multi_line=True)
    names = {r["fields"][0]: r["fields"][1] for r in scanned.where("table_name = 'providers_map'").collect()}
    assert names == {"1": "Alpha", "2": "Beta", "3": ' Gamma, "the third" ', "4": "", "5": "line\nbreak"}
    assert scanned.count() == sum(df.count() for df in tables.values())
    dep = [r["fields"] for r in scanned.where("table_name = 'deposits'").collect()]
    assert ["1", "1", "2023-01-10", "1", "100.00", "EUR", "2023-01-01", "1"] in dep


def test_header_names_are_not_checked(spark):
    folder = new_run_folder(spark, "test-csv")
    _write_text(spark, folder, "providers_map", ["whatever,names", "7,Seven"])
    rows = csv_source.csv_scan(spark, folder, tables=["providers_map"]).collect()
    assert [list(r["fields"]) for r in rows] == [["7", "Seven"]]


def test_wrong_field_count_fails_the_scan(spark):
    folder = new_run_folder(spark, "test-csv")
    _write_text(spark, folder, "providers_map", ["id,provider_name", "7,Seven,extra"])
    with pytest.raises(Exception):
        csv_source.csv_scan(spark, folder, tables=["providers_map"]).collect()


def test_missing_file_fails_the_scan(spark):
    folder = new_run_folder(spark, "test-csv")
    _write_text(spark, folder, "providers_map", ["id,provider_name", "7,Seven"])
    with pytest.raises(Exception):
        csv_source.csv_scan(spark, folder, tables=[s.name for s in LOAD_ORDER]).collect()


def test_typed_ingest_flags_unparsable_values(spark):
    folder = new_run_folder(spark, "test-csv")
    # Made-up lines for the test, some deliberately broken.
    _write_text(spark, folder, "games", [
        "a,b,c,d,e,f,g,h,i",
        "1,10,2023-01-05,1.005,EUR,1,5,2023-02-01,1",
        "2,10,2023-02-30,3.00,EUR,1,5,2023-02-01,2",
        "3,10,2023-01-05,abc,,1,5,2023-02-01,3",
        "4,10,2023-01-05 junk,2.00,USD,1,5,2023-02-01,4",
        "5,,2023-01-05,2.00,USD,1,5,2023-02-01,5",
    ])
    rows = {r["id"]: r for r in csv_source.typed_ingest(spark, f"{folder}/games.csv").collect()}
    assert rows[1]["amount"] == m("1.01") and rows[1]["ok"] and rows[1]["game_date"] == d("2023-01-05")
    assert rows[2]["game_date"] is None and not rows[2]["ok"]
    assert rows[3]["amount"] is None and rows[3]["currency"] == "" and not rows[3]["ok"]
    assert rows[4]["game_date"] is None and not rows[4]["ok"]
    assert rows[5]["player_id"] is None and not rows[5]["ok"]


@pytest.mark.parametrize("line", ["7", "7,Name,extra"])
def test_a_wrong_field_count_fails_even_when_few_columns_are_read(spark, line):
    folder = new_run_folder(spark, "test-csv-short")
    _write_text(spark, folder, "providers_map", ["id,provider_name", "1,Alpha", line])
    scan = csv_source.csv_scan(spark, folder, tables=["providers_map"])
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|malformed"):
        scan.count()
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|malformed"):
        csv_source.read_csv_text(spark, f"{folder}/providers_map.csv", 2).select("f1").collect()
