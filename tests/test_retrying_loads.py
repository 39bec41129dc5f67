"""Monthly loads with waiting rows against a plain replay, run by run, also after a stop."""

from __future__ import annotations

import random
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledger_rows import d, ledger, m
from ledgerlake.plans.retrying import judge_runs, retrying_loads
from ledgerlake.schemas import LOAD_ORDER, SPECS
from ledgerlake.session import new_run_folder
from ledgerlake.sources.raw_tables import RawTables

MONTHS = [d(f"2023-{i:02d}-01") for i in range(1, 7)]


def _made_up_deliveries(seed: int) -> dict[str, list[tuple]]:
    """Made-up rows with few ids, so that keys repeat and parents are late, missing or broken."""
    rng, line = random.Random(seed), iter(range(1, 10_000))
    player = lambda: rng.choice([None, *range(1, 9)])
    out = defaultdict(list, providers_map=[(1, "Alpha"), (2, None), (3, "Beta")], games_map=[(1, "Dice", 1), (2, "Cards", 2), (3, "x" * 101, 1)])
    for month in MONTHS:
        for _ in range(rng.randrange(3)):
            out["players"].append((rng.randrange(1, 9), month, rng.choice(["vip", "x" * 21]), "DE", month, next(line)))
        out["currency_rates"].append((rng.choice(MONTHS), "USD", m("1.000000"), month, next(line)))
        for _ in range(rng.randrange(9)):
            out["deposits"].append((rng.randrange(1, 15), player(), month, rng.choice([1, 1, 2, 3]), m("1.00"), "USD", month, next(line)))
            out["games"].append((rng.randrange(1, 15), player(), month, m("1.00"), "USD", rng.choice([1, 3]), rng.choice([1, 1, 1, 2]), month, next(line)))
    out["deposits"] += out["deposits"][:4]
    return out


def _replay(tables: dict[str, list[tuple]]) -> tuple[dict, dict]:
    """Every run in turn: (counts by month and table, stored rows by table)."""
    stored, waiting, counts = defaultdict(dict), defaultdict(list), {}
    months = sorted({r[-2] for name, rows in tables.items() if SPECS[name].offered for r in rows})
    for month in months:
        for spec in LOAD_ORDER:
            at = {c: i for i, c in enumerate(spec.column_names)}
            new = [r for r in tables[spec.name] if (r[-2] == month if spec.offered else month == months[0])]
            n, waits, good = dict.fromkeys(("inserted", "repeats", "set_aside"), 0), [], []
            for r in new + waiting[spec.name]:
                if any(r[at[c]] is None for c in spec.data_columns) or any(len(r[at[c]]) > k for c, k in spec.limits.items()):
                    n["set_aside"] += 1
                elif any((r[at[fk.column]],) not in stored[fk.parent] for fk in spec.foreign_keys):
                    waits.append(r)
                else:
                    good.append(r)
            for r in sorted(good, key=lambda r: r[-2:] if spec.offered else r[:1]):
                key = tuple(r[at[k]] for k in spec.key)
                n["repeats" if key in stored[spec.name] else "inserted"] += 1
                stored[spec.name].setdefault(key, r)
            waiting[spec.name] = waits
            counts[month, spec.name] = (len(new), n["inserted"], n["repeats"], n["set_aside"], len(waits))
    return counts, {name: sorted(rows.values()) for name, rows in stored.items() if rows}


def _tables(spark) -> RawTables:
    return RawTables(spark, f"retrying_{uuid.uuid4().hex[:8]}", new_run_folder(spark, "test-retrying"), buckets=2)


def _stored(raw) -> dict:
    return {s.name: rows for s in LOAD_ORDER if (rows := sorted(tuple(r) for r in raw.table(s.name).collect()))}


def test_runs_match_a_plain_replay(spark, monkeypatch):
    tables = _made_up_deliveries(3)
    counts, stored = _replay(tables)
    assert any(c[4] for c in counts.values()) and counts[MONTHS[-1], "deposits"][4] < max(counts[k, "deposits"][4] for k in MONTHS)
    offered, raw = ledger(spark, **tables), _tables(spark)
    commit, done = RawTables.commit, []

    def stop_after_three(self, load, label, by_table):
        if len(done) == 3:
            raise RuntimeError("stopped")
        done.append(label)
        commit(self, load, label, by_table)

    with monkeypatch.context() as patch:
        patch.setattr(RawTables, "commit", stop_after_three)
        with pytest.raises(RuntimeError, match="stopped"):
            retrying_loads(raw, offered)
    assert done == [f"{k}" for k in MONTHS[:3]]
    assert _stored(raw) == _replay({n: [r for r in rows if not SPECS[n].offered or r[-2] <= MONTHS[2]] for n, rows in tables.items()})[1]
    found = {(r[0], r[1]): tuple(r[2:]) for r in retrying_loads(raw, offered).collect()}
    assert found == counts and _stored(raw) == stored
    reasons = {(r.id, r.reason) for r in raw.table("providers_map_set_aside").collect()}
    assert reasons == {(2, "not_null:provider_name")}


def test_rows_stay_in_place_while_their_parents_are_looked_up(spark):
    day = d("2024-01-10")
    made = ledger(spark, players=[(1, day, "vip", "DE")],
                  games=[(i, 1 + i % 2, day, m("1.00"), "USD", 1, 1) for i in range(50)])
    parents = {"players": made.players.select("id", F.lit("").alias("load"))}
    parents |= {name: spark.range(1, 2).select("id", F.lit("").alias("load")) for name in ("providers_map", "games_map")}
    offered = made.games.repartition(5).withColumns({"run": F.lit("2024-01-01"), "is_new": F.lit(True)})
    judged = judge_runs(_tables(spark), SPECS["games"], offered, parents, f"{new_run_folder(spark, 'test-judged')}/games")
    assert judged.where("until is null").count() == 25
    assert len(judged.inputFiles()) == 5  # a shuffle would have dealt them anew
