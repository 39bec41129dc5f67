"""Build small ledgers from Python rows for unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerlake.schemas import LOAD_ORDER, SPECS
from ledgerlake.sources.tables import Ledger


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def m(text: str) -> Decimal:
    return Decimal(text)


def frame(spark: SparkSession, table: str, rows: list[tuple]):
    """A DataFrame of ``table``'s schema. Offered tables take rows without the
    bookkeeping columns; they get batch_month 2023-01-01 and line_no in list order,
    unless the row already carries both."""
    spec = SPECS[table]
    width = len(spec.data_columns)
    full = []
    for i, r in enumerate(rows, start=1):
        if spec.offered and len(r) == width:
            r = tuple(r) + (d("2023-01-01"), i)
        full.append(tuple(r))
    return spark.createDataFrame(full, spec.schema)


def ledger(spark: SparkSession, **tables: list[tuple]) -> Ledger:
    """A ledger with the given rows; tables not named are empty."""
    return Ledger(**{s.name: frame(spark, s.name, tables.get(s.name, [])) for s in LOAD_ORDER})


def golden(spark: SparkSession, extra_rates: list[tuple] = (), drop_unconverted: bool = False) -> Ledger:
    """The hand-computed case: four players, a few rates with a gap and a zero, and
    transactions that pin down the as-of lookup, division and per-row rounding."""
    reg = d("2023-01-01")
    players = [(1, reg, "standard", "DE"), (2, reg, "vip", "US"), (3, reg, "premium", "RU"),
               (4, reg, "standard", "FR")]
    rates = [(d("2023-01-01"), "USD", m("1.000000")), (d("2023-01-01"), "RUB", m("75.000000")),
             (d("2023-01-10"), "EUR", m("0.800000")), (d("2023-01-20"), "EUR", m("2.000000")),
             (d("2023-02-01"), "EUR", m("0.000000")), (d("2023-02-10"), "EUR", m("1.250000")), *extra_rates]
    deposits = [(1, 1, d("2023-01-10"), 1, m("100.00"), "EUR"), (2, 1, d("2023-01-19"), 1, m("10.00"), "EUR"),
                (3, 1, d("2023-01-20"), 1, m("2.01"), "EUR"), (4, 1, d("2023-01-31"), 1, m("0.05"), "EUR"),
                (5, 1, d("2023-01-09"), 1, m("50.00"), "EUR"), (6, 1, d("2023-02-05"), 1, m("40.00"), "EUR"),
                (7, 2, d("2024-02-29"), 1, m("20.00"), "USD")]
    withdrawals = [(1, 1, d("2023-01-15"), 1, m("20.00"), "EUR"), (2, 3, d("2023-01-31"), 1, m("1000.00"), "RUB")]
    games = [(1, 1, d("2023-02-10"), m("5.00"), "EUR", 1, 1), (2, 1, d("2023-02-10"), m("5.00"), "EUR", 1, 1),
             (3, 2, d("2024-02-01"), m("7.00"), "GBP", 1, 1)]
    if drop_unconverted:
        deposits = [r for r in deposits if r[0] not in (5, 6)]
        games = [r for r in games if r[0] != 3]
    return ledger(spark, providers_map=[(1, "Alpha"), (2, "Beta")], games_map=[(1, "Dice", 1)],
                  players=players, currency_rates=rates, deposits=deposits, withdrawals=withdrawals, games=games)
