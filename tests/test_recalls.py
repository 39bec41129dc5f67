"""A recalled delivery leaves the named tables and the summary as if it had never come."""

from __future__ import annotations

import os

import pytest

from ledger_rows import d, ledger, m
from ledgerlake.plans import marts, pipeline, recalls, sql_models
from ledgerlake.schemas import OFFERED_TABLES
from ledgerlake.session import new_run_folder
from ledgerlake.sources.raw_tables import RawTables

JAN, FEB, MAR = d("2023-01-01"), d("2023-02-01"), d("2023-03-01")


def _offers(spark):
    """February offers a player, a rate and a deposit first that March offers again, and a bet that nobody else does."""
    return ledger(
        spark, providers_map=[(1, "Alpha")], games_map=[(1, "Dice", 1)],
        players=[(1, JAN, "vip", "DE", JAN, 1), (2, JAN, "vip", "US", FEB, 1), (2, JAN, "vip", "FR", MAR, 1), (3, JAN, "vip", "RU", FEB, 9)],
        currency_rates=[(JAN, "USD", m("1.000000"), JAN, 2), (JAN, "EUR", m("0.800000"), FEB, 2), (JAN, "EUR", m("0.500000"), MAR, 2)],
        deposits=[(1, 1, JAN, 1, m("8.00"), "EUR", JAN, 3), (2, 2, JAN, 1, m("900.00"), "USD", FEB, 3), (2, 2, JAN, 1, m("9.00"), "USD", MAR, 4),
                  (2, 2, JAN, 1, m("7.00"), "USD", MAR, 5), (3, 3, JAN, 1, m("5.00"), "USD", JAN, 6)],
        games=[(1, 1, JAN, m("3.00"), "USD", 1, 1, FEB, 4), (2, 1, JAN, m("4.00"), "USD", 1, 1, MAR, 6)])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_recalled_delivery_was_never_there(spark, monkeypatch):
    offers = _offers(spark)
    folder = new_run_folder(spark, "test-recall")
    raw = RawTables(spark, os.path.basename(folder).replace("-", "_"), folder, buckets=2).create()
    raw.store("kept", pipeline.stored_view(offers))
    sql_models.publish_sql_views(spark, raw.database)
    before = {name: _rows(raw.table(name)) for name in (*OFFERED_TABLES, "monthly_summary")}

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="stopped"):
        broken.setattr(raw, "commit", stop)
        recalls.recall_delivery(raw, offers, FEB)
    assert {name: _rows(raw.table(name)) for name in before} == before

    expected = [("currency_rates", None, JAN, "EUR", 2, MAR, 2), ("deposits", 2, None, None, 3, MAR, 4), ("games", 1, None, None, 4, None, None),
                ("players", 2, None, None, 1, MAR, 1), ("players", 3, None, None, 9, None, None)]
    never = offers.where_offered(f"batch_month <> DATE '{FEB}'")
    kept = pipeline.stored_view(never)
    for _ in range(2):
        assert _rows(recalls.recall_delivery(raw, offers, FEB)) == expected
        for name in OFFERED_TABLES:
            assert _rows(raw.table(name)) == _rows(kept.table(name))
        assert _rows(raw.table("monthly_summary")) == _rows(marts.monthly_summary(never))

    # a second recall does not bring back what the first one took
    assert ("deposits", 2, None, None, 4, None, None) in _rows(recalls.recall_delivery(raw, offers, MAR))
    assert [r.id for r in raw.table("players").collect()] == [1]
