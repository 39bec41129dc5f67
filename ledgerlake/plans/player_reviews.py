"""Reviews of what players do: cash-outs without play, and how many of each month's new players stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import USD_ROW, USD_TOTAL, month_start, zero_if_null
from ledgerlake.plans.marts import pre_aggregate
from ledgerlake.plans.sql_common import SUMMARY_CTES, conv_ctes
from ledgerlake.plans.staging import converted_transactions, kept_players, kept_transactions
from ledgerlake.sources.tables import Ledger

PLAYER_DATES = ("id", "player_id", "txn_date")


def unplayed_cashouts(ledger: Ledger) -> DataFrame:
    """Withdrawals by players who have placed no bet since their latest deposit, both days included.

    Deposits and bets are first combined to one row per player and day. A player's days are as many as the calendar has,
    however busy the player is, so the latest deposit and bet before each day come from a window that stays small.
    """
    paid = converted_transactions(ledger, ("deposit", "withdrawal"), (*PLAYER_DATES, "amount", "currency")).select(
        "kind", *PLAYER_DATES, F.col("amount_usd").cast(USD_ROW).alias("usd"))
    bets = kept_transactions(ledger, ("bet",), PLAYER_DATES).select("kind", *PLAYER_DATES, F.lit(None).cast(USD_ROW).alias("usd"))
    days = paid.unionByName(bets).where("player_id is not null").groupBy("player_id", "txn_date").agg(
        *[F.max(F.col("kind") == k).alias(k) for k in ("deposit", "withdrawal", "bet")],
        zero_if_null(F.sum(F.when(F.col("kind") == "deposit", F.col("usd")))).cast(USD_TOTAL).alias("usd"))
    so_far = Window.partitionBy("player_id").orderBy("txn_date")
    seen = days.select("player_id", "txn_date", "withdrawal", F.max(F.when(F.col("bet"), F.col("txn_date"))).over(so_far).alias("last_bet"),
                       F.max(F.when(F.col("deposit"), F.struct("txn_date", "usd"))).over(so_far).alias("last"))
    unplayed = seen.where(F.col("withdrawal") & F.col("last").isNotNull() & (F.col("last_bet").isNull() | (F.col("last_bet") < F.col("last.txn_date"))))
    players = kept_players(ledger, ("id", "country")).withColumnRenamed("id", "player_id")
    return paid.where("kind = 'withdrawal'").join(unplayed, ["player_id", "txn_date"]).join(players, "player_id", "left").select(
        "id", "player_id", "country", F.col("txn_date").alias("withdrawal_date"), F.col("usd").alias("withdrawal_usd"),
        F.col("last.txn_date").alias("last_deposit_date"), F.col("last.usd").alias("deposit_usd"))


def cohort_retention(ledger: Ledger) -> DataFrame:
    """Per month of registration and months since: how many of its players are active, and their deposits and bets in US dollars.

    Transactions are combined to one row per player and month before they are shuffled, so counting rows counts players.
    """
    players = kept_players(ledger, ("id", "registration_date")).where("registration_date is not null").select(
        F.col("id").alias("player_id"), month_start("registration_date").alias("cohort_month"))
    sizes = players.groupBy("cohort_month").agg(F.count("*").alias("cohort_players"))
    moved = converted_transactions(ledger, columns=(*PLAYER_DATES, "amount", "currency")).select(
        "kind", month_start("txn_date").alias("month"), "player_id", F.col("amount_usd").cast(USD_ROW))
    months = [12 * F.year(c) + F.month(c) for c in ("month", "cohort_month")]
    active = pre_aggregate(moved).join(players, "player_id").withColumn("months_since", months[0] - months[1]).where("months_since >= 0")
    return active.groupBy("cohort_month", "months_since").agg(
        F.count("*").alias("active_players"), *[zero_if_null(F.sum(f"_{c}")).cast(USD_TOTAL).alias(c) for c in ("deposits_usd", "bets_usd")]).join(
        sizes, "cohort_month").select("cohort_month", "months_since", "cohort_players", "active_players",
                                      (F.col("active_players") / F.col("cohort_players")).alias("retention"), "deposits_usd", "bets_usd")


# Reference SQL (DuckDB) stating what the reviews return; tests compare with it.
UNPLAYED_CASHOUTS_SQL = f"""WITH {conv_ctes()},
latest AS (
  SELECT w.id, w.player_id, w.txn_date, w.amount_usd,
         (SELECT max(d.txn_date) FROM conv d WHERE d.kind = 'deposit' AND d.player_id = w.player_id AND d.txn_date <= w.txn_date) AS deposited
  FROM conv w WHERE w.kind = 'withdrawal')
SELECT l.id, l.player_id, p.country, l.txn_date AS withdrawal_date, l.amount_usd AS withdrawal_usd, l.deposited AS last_deposit_date,
  CAST((SELECT coalesce(sum(d.amount_usd), 0) FROM conv d WHERE d.kind = 'deposit' AND d.player_id = l.player_id AND d.txn_date = l.deposited)
       AS DECIMAL(38,2)) AS deposit_usd
FROM latest l LEFT JOIN kept_players p ON p.id = l.player_id
WHERE l.deposited IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM conv b WHERE b.kind = 'bet' AND b.player_id = l.player_id AND b.txn_date BETWEEN l.deposited AND l.txn_date)"""

COHORT_RETENTION_SQL = f"""WITH {SUMMARY_CTES},
cohorts AS (SELECT id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month FROM kept_players WHERE registration_date IS NOT NULL),
active AS (
  SELECT h.cohort_month, datediff('month', h.cohort_month, c.txn_date) AS months_since, c.player_id, c.kind, c.amount_usd
  FROM conv c JOIN cohorts h ON h.id = c.player_id)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, s.n AS cohort_players, count(DISTINCT player_id) AS active_players,
  count(DISTINCT player_id) / s.n AS retention,
  CAST(coalesce(sum(amount_usd) FILTER (WHERE kind = 'deposit'), 0) AS DECIMAL(38,2)) AS deposits_usd,
  CAST(coalesce(sum(amount_usd) FILTER (WHERE kind = 'bet'), 0) AS DECIMAL(38,2)) AS bets_usd
FROM active JOIN (SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY cohort_month) s USING (cohort_month)
WHERE months_since >= 0 GROUP BY cohort_month, months_since, s.n"""
