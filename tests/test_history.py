"""The one-pass restatement events against the mart recomputed as of every run."""

from __future__ import annotations

from test_streaming import _deliveries

from ledgerlake.plans import history, marts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_events_add_up_to_the_summary_of_every_run(spark):
    lg = _deliveries(spark)
    runs = history.run_list(lg)
    events = history.cell_events(lg, runs)
    for run in runs:
        assert _rows(history.summary_from_events(events, run)) == _rows(marts.monthly_summary(lg.delivered_by(run)))


def test_restated_cells_name_late_rate_changes(spark):
    lg = _deliveries(spark)
    rows = {(r["batch_month"], r["month"], r["country"]): (r["change"], r["net_usd_before"], r["net_usd_after"])
            for r in history.restated_cells(lg).collect()}
    # The EUR rate of 2023-01-15, delivered in April, restates January's DE deposit from 12.50 to 20.00 USD.
    runs = history.run_list(lg)
    apr, jan = runs[-1], runs[0]
    change, before, after = rows[(apr, jan, "DE")]
    assert change == "changed" and after - before == 7.5
