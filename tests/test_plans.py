"""Physical plans of the main queries: JVM-only operators, no pairwise joins, pruned scans."""

from __future__ import annotations

import os
import re

from ledger_rows import d, ledger, m
from ledgerlake import jobs
from ledgerlake.operators.quality import missing_key_counts
from ledgerlake.plans import checks, validation

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRWISE_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and f"/{table}.parquet" in line]


def test_flagship_plan_stays_on_the_jvm_and_never_pairs_rows(spark, data_root):
    plan = _plan(jobs.monthly_summary(spark, os.path.join(data_root, "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in PAIRWISE_NODES if n in plan]


def test_flagship_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.monthly_summary(spark, os.path.join(data_root, "sf0.001")))
    games = _scans(plan, "games")
    assert games
    for scan in games:
        columns = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
        assert "game_id" not in columns and "provider_id" not in columns


def test_delivery_cutoff_is_pushed_to_the_scan(spark, data_root):
    plan = _plan(jobs.summary_as_of_batch(spark, os.path.join(data_root, "sf0.001")))
    for table in ("deposits", "games", "players", "currency_rates"):
        scans = _scans(plan, table)
        assert scans and all("batch_month" in s.split("PushedFilters:")[1] for s in scans)


def test_all_queries_free_of_python_and_pairwise_joins(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name in ("tag_transactions", "join_player_country", "run_checks", "restated_cells", "load_violations",
                 "dedup_report", "effective_rate_by_day", "unconverted_transactions"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert not [n for n in PYTHON_NODES + PAIRWISE_NODES if n in plan], name


def _busy_player(spark):
    """One player places nearly all bets; two bets name a player who is missing, one of them only in a later offer."""
    bets = [(i, 1, d("2023-01-10"), m("1.00"), "USD", 1, 1) for i in range(1, 40)]
    bets += [(40, 9, d("2023-01-10"), m("1.00"), "USD", 1, 1), (1, 9, d("2023-01-10"), m("1.00"), "USD", 1, 1)]
    return ledger(spark, providers_map=[(1, "Alpha")], games_map=[(1, "Dice", 1)], games=bets,
                  players=[(1, d("2023-01-01"), "vip", "DE")])


def test_missing_keys_are_counted_without_joining_all_rows(spark):
    made = _busy_player(spark)
    missing = missing_key_counts(made.games, "player_id", made.players)
    assert "Join" not in _plan(missing)
    assert [tuple(r) for r in missing.collect()] == [(9, 2)]


def test_relationship_checks_do_not_gather_a_busy_players_rows(spark):
    found = checks.check_relationships(_busy_player(spark))
    assert "hashpartitioning(player_id" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("games", "player_id", 40, 9)]


def test_foreign_key_search_does_not_gather_a_busy_players_rows(spark):
    found = validation.enforce_foreign_keys(_busy_player(spark))
    assert "hashpartitioning(player_id" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("games", "player_id", 40, 9)]


def test_load_violations_do_not_gather_a_busy_players_rows(spark):
    found = validation.load_violations(_busy_player(spark))
    assert "hashpartitioning(player_id" not in _plan(found)
    assert [(r.id, r.rule) for r in found.collect()] == [(40, "foreign_key:player_id")]
