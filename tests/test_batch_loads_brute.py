"""Monthly batch loads against a plain-Python replay of the same rules on random deliveries."""

from __future__ import annotations

import random
from collections import defaultdict

from ledger_rows import d, ledger, m
from ledgerlake.plans import loading
from ledgerlake.schemas import LOAD_ORDER, SPECS
from ledgerlake.session import new_run_folder
from ledgerlake.sources.warehouse import RawWarehouse

BATCHES = [d("2023-01-01"), d("2023-02-01"), d("2023-03-01"), d("2023-04-01")]


def _random_deliveries(seed: int):
    rnd = random.Random(seed)
    rows = defaultdict(list)
    line = defaultdict(int)

    def offer(table, values, batch):
        line[(table, batch)] += 1
        rows[table].append(tuple(values) + (batch, line[(table, batch)]))

    for i, b in enumerate(BATCHES):
        for pid in (i + 1, i + 2, i + 3):  # a player can be offered again in a later batch
            country = rnd.choice(["DE"] * 30 + ["US"] * 30 + ["GBR", None])  # GBR is too long
            offer("players", (pid, b, "vip", country), b)
        for _ in range(4):  # player i + 4 is only delivered in the next batch
            offer("deposits", (rnd.randrange(1, 12), rnd.choice([i + 1] * 10 + [i + 4]), b,
                               rnd.choice([1] * 20 + [3]), m("1.00"), "USD"), b)
        for _ in range(4):
            offer("games", (rnd.randrange(1, 12), rnd.randrange(1, i + 3), b, m("2.00"), "EUR", 1,
                            rnd.choice([1] * 20 + [7])), b)
        offer("currency_rates", (b, "USD", m("1.000000")), b)
    return dict(rows)


def _replay(rows, maps):
    """Each run in batch order: candidates are first offers per key not stored yet; reject on a row
    rule over all offered rows (maps included) or a foreign key of a candidate."""
    stored = {t: {} for t in SPECS}
    log = {}
    for b in BATCHES:
        offered = {t: [r for r in rows.get(t, []) if r[-2] == b] for t in rows}
        offered.update(maps)
        cands = {}
        for spec in LOAD_ORDER:
            pos = {c: i for i, c in enumerate(spec.column_names)}
            firsts = {}
            for r in sorted(offered.get(spec.name, []), key=lambda r: (r[-2], r[-1]) if spec.offered else 0):
                k = tuple(r[pos[c]] for c in spec.key)
                firsts.setdefault(k, r)
            cands[spec.name] = {k: r for k, r in firsts.items() if k not in stored[spec.name]}
        bad = False
        for spec in LOAD_ORDER:
            pos = {c: i for i, c in enumerate(spec.column_names)}
            for r in offered.get(spec.name, []):
                bad |= any(r[pos[c]] is None for c in spec.data_columns)
                bad |= any(r[pos[c]] is not None and len(r[pos[c]]) > n for c, n in spec.limits.items())
            for fk in spec.foreign_keys:
                parents = set(k[0] for k in stored[fk.parent]) | set(k[0] for k in cands[fk.parent])
                bad |= any(r[pos[fk.column]] is not None and r[pos[fk.column]] not in parents
                           for r in cands[spec.name].values())
        for spec in LOAD_ORDER:
            n = 0 if bad else len(cands[spec.name])
            log[(b, spec.name)] = (len(offered.get(spec.name, [])), n, "rejected" if bad else "loaded")
            if not bad:
                stored[spec.name].update(cands[spec.name])
    return log, stored


def test_batch_loads_match_a_plain_replay(spark):
    maps = {"providers_map": [(1, "Alpha"), (2, "Beta")], "games_map": [(1, "Dice", 1)]}
    for seed in (1, 9, 23, 26):  # each mixes loaded and rejected runs
        rows = _random_deliveries(seed)
        lg = ledger(spark, **maps, **rows)
        root = new_run_folder(spark, "test-brute")
        got = {(r["batch_month"], r["table_name"]): (r["offered"], r["inserted"], r["status"])
               for r in loading.monthly_batch_loads(spark, lg, root).collect()}
        expected, stored = _replay(rows, maps)
        assert got == expected, seed
        for name, df in RawWarehouse(spark, root).ledger().items():
            assert sorted(tuple(r) for r in df.collect()) == sorted(stored[name].values()), (seed, name)
