"""Streaming loads and the streaming summary over small landed deliveries, with restarts."""

from __future__ import annotations

from ledger_rows import d, ledger, m
from ledgerlake.plans import loading, marts
from ledgerlake.schemas import SPECS
from ledgerlake.session import new_run_folder
from ledgerlake.streaming.first_offered import run_first_offered_stream
from ledgerlake.streaming.landing import marker_folder
from ledgerlake.streaming.summary import run_summary_stream

JAN, FEB, MAR, APR = d("2023-01-01"), d("2023-02-01"), d("2023-03-01"), d("2023-04-01")


def _deliveries(spark):
    """Four monthly deliveries with a re-offered bet, a late bet, a late player and a late rate."""
    return ledger(
        spark,
        providers_map=[(1, "Alpha")], games_map=[(1, "Dice", 1)],
        players=[(1, JAN, "vip", "DE", JAN, 1), (2, JAN, "standard", "US", MAR, 1), (1, JAN, "vip", "FR", FEB, 1)],
        currency_rates=[(JAN, "USD", m("1.000000"), JAN, 1), (JAN, "EUR", m("0.800000"), JAN, 2),
                        (d("2023-01-15"), "EUR", m("0.500000"), APR, 1), (FEB, "EUR", m("2.000000"), FEB, 2)],
        deposits=[(1, 1, d("2023-01-20"), 1, m("10.00"), "EUR", JAN, 3), (2, 2, d("2023-01-05"), 1, m("4.00"), "USD",
                                                                         FEB, 3)],
        withdrawals=[(1, 1, d("2023-02-03"), 1, m("1.00"), "EUR", FEB, 4)],
        games=[(1, 1, d("2023-01-02"), m("3.00"), "EUR", 1, 1, JAN, 4), (1, 1, d("2023-01-02"), m("9.00"), "EUR", 1, 1,
                                                                            FEB, 5),
               (2, 1, d("2023-01-25"), m("2.00"), "EUR", 1, 1, MAR, 2), (3, 2, d("2023-03-01"), m("5.00"), "USD", 1, 1,
                                                                            APR, 2)],
    )


def _land(spark, lg, landing, batches):
    for name, df in lg.items():
        if SPECS[name].offered:
            df.where(df.batch_month.isin(batches)).write.mode("append").partitionBy("batch_month").parquet(
                f"{landing}/{name}")
        else:
            df.write.mode("ignore").parquet(f"{landing}/{name}")
    for b in batches:
        spark.range(1).selectExpr(f"DATE'{b.isoformat()}' AS batch_month").write.parquet(
            f"{marker_folder(landing)}/{b.isoformat()}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_first_offered_stream_survives_restarts(spark):
    lg = _deliveries(spark)
    root = new_run_folder(spark, "test-stream")
    landing, sink, ckpt = f"{root}/landing", f"{root}/sink", f"{root}/ckpt"
    for batches in ([JAN], [FEB, MAR], [APR]):
        _land(spark, lg, landing, batches)
        out = run_first_offered_stream(spark, f"{landing}/games", "games", sink, ckpt)
    # A restart with nothing new changes nothing.
    again = run_first_offered_stream(spark, f"{landing}/games", "games", sink, ckpt)
    expected = _rows(loading.insert_if_absent_games(lg))
    assert _rows(out) == expected == _rows(again)
    assert [r["amount"] for r in out.where("id = 1").collect()] == [m("3.00")]


def test_summary_stream_restates_earlier_months(spark):
    lg = _deliveries(spark)
    root = new_run_folder(spark, "test-stream")
    landing, sink, ckpt = f"{root}/landing", f"{root}/sink", f"{root}/ckpt"
    seen = []
    for batches in ([JAN], [FEB], [MAR], [APR]):
        _land(spark, lg, landing, batches)
        out = run_summary_stream(spark, landing, sink, ckpt)
        expected = marts.monthly_summary(lg.delivered_by(batches[-1]))
        assert _rows(out) == _rows(expected)
        seen.append(_rows(out))
    # The late EUR rate of 2023-01-15 restates January's deposit from 12.50 to 20.00 USD.
    jan_de = [r for r in seen[-1] if r[0] == JAN and r[1] == "DE"][0]
    assert jan_de[2] == m("20.00")
    assert _rows(run_summary_stream(spark, landing, sink, ckpt)) == seen[-1]
