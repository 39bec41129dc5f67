"""The reviews on hand-computed rows, and how well the churn scores tell players apart."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict, deque
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledger_rows import d, ledger, m
from ledgerlake.plans import affordability, churn, corrections, drift, funding, player_reviews, related, revaluation, titles
from ledgerlake.sources.tables import Ledger

JAN, FEB = d("2023-01-01"), d("2023-02-01")


@pytest.fixture(scope="module")
def played(spark):
    """Player 1 bets once between two deposits, player 2 never; player 9 is unknown. Deposit 4 is corrected later."""
    def cashout(ident, player, day):
        return ident, player, d(day), 1, m("1.00"), "USD"

    return ledger(
        spark, providers_map=[(1, "Alpha")], games_map=[(1, "Dice", 1), (2, "Cards", 1)],
        players=[(1, d("2023-01-05"), "vip", "DE"), (2, d("2023-01-20"), "vip", "US"), (3, FEB, "vip", "US")],
        currency_rates=[(JAN, "USD", m("1.000000")), (JAN, "EUR", m("0.500000")), (d("2023-01-31"), "EUR", m("0.800000"))],
        deposits=[(1, 1, d("2023-01-10"), 1, m("10.00"), "EUR"), (2, 1, d("2023-01-10"), 1, m("5.00"), "USD"), (3, 1, d("2023-02-10"), 1, m("8.00"), "USD"),
                  (4, 2, d("2023-01-15"), 1, m("20.00"), "USD"), (4, 2, d("2023-01-15"), 1, m("30.00"), "USD")],
        withdrawals=[cashout(1, 1, "2023-01-20"), cashout(2, 1, "2023-02-10"), cashout(3, 2, "2023-01-14"), cashout(4, 2, "2023-01-15"), cashout(6, 1, "2023-01-11")],
        games=[(1, 1, d("2023-01-12"), m("3.00"), "USD", 1, 1), (2, 9, d("2023-01-05"), m("3.00"), "USD", 1, 2),
               (3, 9, d("2023-02-05"), m("7.00"), "USD", 1, 2), (4, 9, d("2023-02-06"), m("5.00"), "USD", 1, 1)])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cashouts_without_a_bet_since_the_deposit(played):
    assert _rows(player_reviews.unplayed_cashouts(played)) == [
        (2, 1, "DE", d("2023-02-10"), m("1.00"), d("2023-02-10"), m("8.00")),
        (4, 2, "US", d("2023-01-15"), m("1.00"), d("2023-01-15"), m("20.00")),
        (6, 1, "DE", d("2023-01-11"), m("1.00"), d("2023-01-10"), m("25.00"))]


def test_players_of_a_month_who_stay(played):
    assert _rows(player_reviews.cohort_retention(played)) == [(JAN, 0, 2, 2, 1.0, m("45.00"), m("3.00")), (JAN, 1, 2, 1, 0.5, m("8.00"), m("0.00"))]


def test_balances_are_carried_and_revalued(played):
    euro = (m("10.00"), m("20.00"), m("0.800000"), m("12.50"), m("-7.50"))
    assert _rows(revaluation.fx_revaluation(played)) == [
        ("EUR", JAN, *euro), ("EUR", FEB, *euro), ("USD", JAN, m("21.00"), m("21.00"), m("1.000000"), m("21.00"), m("0.00")),
        ("USD", FEB, m("28.00"), m("28.00"), m("1.000000"), m("28.00"), m("0.00"))]


def test_titles_are_ranked_beside_the_month_before(played):
    assert _rows(titles.top_titles(played)) == [
        (JAN, 1, 1, "Dice", m("3.00"), 1, 1, None), (JAN, 2, 2, "Cards", m("3.00"), 1, 1, None),
        (FEB, 1, 2, "Cards", m("7.00"), 1, 1, 2), (FEB, 2, 1, "Dice", m("5.00"), 1, 1, 1)]


def test_only_a_changed_offer_has_an_impact(played):
    nothing = m("0.00")
    assert _rows(corrections.correction_impact(played)) == [(JAN, "US", m("10.00"), nothing, nothing, m("10.00"), 0, 0, 0)]


def _area(score: np.ndarray, hit: np.ndarray) -> float:
    """The chance that a hit scores above a miss, ties counting half."""
    hits, misses = np.sort(score[hit]), score[~hit]
    above = len(hits) - np.searchsorted(hits, misses, "right")
    equal = np.searchsorted(hits, misses, "right") - np.searchsorted(hits, misses, "left")
    return float((above + equal / 2).sum() / (len(hits) * len(misses)))


def test_churn_is_told_from_the_past_alone(spark, data_root):
    given = Ledger.from_parquet(spark, os.path.join(data_root, "sf0.01"))
    found = churn.churn_scores(given).toPandas()
    stopped, chance = found["churned"].to_numpy(bool), found["churn_probability"].to_numpy()
    assert len(found) > 1000 and 0 <= chance.min() and chance.max() <= 1
    assert _area(chance, stopped) > _area(-found["txns_12m"].to_numpy(float), stopped) - 0.01
    assert ((chance - stopped) ** 2).mean() < 0.9 * stopped.mean() * (1 - stopped.mean())
    before = {t: given.table(t).where(F.col(c) < churn.CUTOFF) for t, c in (("deposits", "deposit_date"), ("withdrawals", "withdrawal_date"), ("games", "game_date"))}
    again = churn.churn_scores(replace(given, **before)).toPandas()
    both = found.merge(again, on="player_id")
    assert len(both) == len(found) and np.allclose(both["churn_probability_x"], both["churn_probability_y"], atol=1e-6)


def test_churn_without_a_past_is_even(spark, played):
    assert churn.churn_scores(played).count() == 0
    later = churn.churn_scores(played, dt.date(2023, 2, 1)).collect()
    assert {(r.player_id, r.txns_12m, r.churned, r.churn_probability) for r in later} == {(1, 5, False, 0.5), (2, 3, True, 0.5)}


def test_delivery_drift(spark):
    def line(batch, number, amount, currency):
        return number, 1, JAN, 1, amount and m(amount), currency, batch, number

    first = [line(JAN, 1, "1.00", "USD"), line(JAN, 2, "2.00", "USD"), line(JAN, 3, "3000.00", "USD"), line(JAN, 3, "3000.00", "USD"), line(JAN, 4, "-5.00", None)]
    second = [line(FEB, 1, "2.00", "USD"), line(FEB, 2, "5000.00", "USD"), line(FEB, 3, None, "EUR"), line(FEB, 4, "0.00", None)]
    found = {r.currency: tuple(r)[3:] for r in drift.delivery_drift(ledger(spark, deposits=first + second)).collect()}
    # up to 3000.00 lie all dollar amounts of the first delivery and half of the second
    assert found == {"USD": (2, 3, 0.5), None: (1, 1, 1.0)}


def _random_payments(seed: int, players: int, days: int, n: int) -> list[tuple]:
    """n payments of whole cents, some of them zero, without an amount or without a player."""
    rng = random.Random(seed)
    return [(i, rng.choice([*range(players), None]), JAN + dt.timedelta(rng.randrange(days)), 1,
             None if rng.random() < 0.05 else m(f"{rng.randrange(0, 9000) / 100:.2f}"), rng.choice(["USD", "USD", "EUR"])) for i in range(n)]


def test_withdrawals_use_up_deposits_in_order(spark):
    deposits, withdrawals = _random_payments(1, 4, 12, 150), _random_payments(2, 4, 12, 150)
    expected, purses = [], defaultdict(deque)
    for day, kind, ident, player, amount, currency in sorted(
            (r[2], kind, r[0], r[1], r[4], r[5]) for kind, rows in enumerate((deposits, withdrawals)) for r in rows if r[4] and r[1] is not None):
        purse = purses[player, currency]
        if kind == 0:
            purse.append([ident, day, amount])
            continue
        while amount and purse:
            paid = min(amount, purse[0][2])
            expected.append((ident, purse[0][0], player, currency, day, purse[0][1], paid))
            amount, purse[0][2] = amount - paid, purse[0][2] - paid
            if not purse[0][2]:
                purse.popleft()
        if amount:
            expected.append((ident, None, player, currency, day, None, amount))
    found = [tuple(r) for r in funding.cashout_funding(ledger(spark, deposits=deposits, withdrawals=withdrawals)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_affordability_checks_are_a_year_apart(spark):
    deposits, withdrawals = _random_payments(3, 3, 900, 700), _random_payments(4, 3, 900, 200)
    given = ledger(spark, deposits=deposits, withdrawals=withdrawals, currency_rates=[(JAN, "USD", m("1.000000")), (JAN, "EUR", m("0.500000"))])
    signed = [(r[1], r[2], sign * r[4] * (2 if r[5] == "EUR" else 1)) for sign, rows in ((1, deposits), (-1, withdrawals)) for r in rows if r[4] is not None]
    expected, last = [], {}
    for player, day in sorted({(r[1], r[2]) for r in deposits if r[1] is not None}):
        net = sum(usd for p, at, usd in signed if p == player and 0 <= (day - at).days < 30)
        if net > 200 and (player not in last or (day - last[player][0]).days >= 365):
            last[player] = day, last.get(player, (None, 0))[1] + 1
            expected.append((player, day, last[player][1], net))
    assert expected and _rows(affordability.affordability_checks(given)) == expected


def test_related_titles_in_small_blocks(spark, monkeypatch):
    rng = random.Random(5)
    bets = [(i, rng.choice([*range(40), None]), JAN, m("1.00"), "USD", 1, rng.choice([*range(13), None])) for i in range(400)]
    given = ledger(spark, games_map=[(i, "Dice", 1) for i in range(12)], games=bets)
    players = defaultdict(set)
    for _, player, _, _, _, _, title in bets:
        if player is not None and title is not None and title < 12:
            players[title].add(player)
    expected = []
    for a in players:
        shares = sorted((-len(players[a] & players[b]) / len(players[a] | players[b]), b) for b in players if b != a and players[a] & players[b])
        expected += [(a, i, b, len(players[a] & players[b]), -share) for i, (share, b) in enumerate(shares[:5], 1)]
    assert _rows(related.related_titles(given)) == sorted(expected)
    # several blocks, more of them than a task holds at once
    sets = [sorted(t for t in players if p in players[t]) for p in range(40)]
    for name, value in (("BLOCK", 5), ("PLAYERS", 7), ("HELD", 2)):
        monkeypatch.setattr(related, name, value)
    counted = pd.concat(related.shared_players(iter([pd.DataFrame({"titles": [s for s in sets if s]})]))).groupby(["game_id", "related_game_id"])["players"].sum()
    assert counted.to_dict() == {(a, b): len(players[a] & players[b]) for a in players for b in players if players[a] & players[b]}
