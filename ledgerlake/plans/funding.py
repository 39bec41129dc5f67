"""Source of funds: which deposits each withdrawal pays back.

A player's deposits in one currency, laid end to end in the order of payment, fill a line of money, and the withdrawals use
it up from its start. Where both lie on the line follows from running sums, so a withdrawal and a deposit belong together
where their stretches of the line overlap. Days are overlaid first and single payments only within two days that meet.
However busy a player is, no step then sorts more than the days of the calendar or the payments of two days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.plans.sql_common import kept_ctes
from ledgerlake.plans.staging import kept_transactions
from ledgerlake.sources.tables import Ledger

PURSE = ("player_id", "currency")


def overlaid(deposits: DataFrame, withdrawals: DataFrame, line: Sequence[str]) -> DataFrame:
    """(*line, deposit, withdrawal, start, end) for each stretch of a ``line`` that one of both sides covers.

    Each side has the ``line``, a struct named for the side, ``start`` and ``end``; stretches of one side do not overlap.
    """
    def marks(side: DataFrame, name: str):
        held = F.struct(name, "end").alias(name)
        return side.where("start < end").select(*line, "start", held)

    order = Window.partitionBy(*line).orderBy("start")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    both = marks(deposits, "deposit").unionByName(marks(withdrawals, "withdrawal"), allowMissingColumns=True).select(
        *line, "start", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("deposit", "withdrawal")], F.lead("start").over(order).alias("next"))
    end = F.least("next", "deposit.end", "withdrawal.end")
    return both.where(F.col("deposit").isNotNull() & F.col("withdrawal").isNotNull() & (end > F.col("start"))).select(
        *line, "deposit.deposit", "withdrawal.withdrawal", "start", end.alias("end"))


def cashout_funding(ledger: Ledger) -> DataFrame:
    """Per withdrawal, the deposits it pays back, oldest first, and what no deposit covers as a row without a deposit.

    Only payments above zero with a player and a currency take part. On one day deposits come before withdrawals, and
    payments of a kind are ordered by id.
    """
    paid = kept_transactions(ledger, ("deposit", "withdrawal"), ("id", *PURSE, "txn_date", "amount")).where(
        "amount > 0 AND player_id IS NOT NULL AND currency IS NOT NULL")
    # the line's length so far, and how far withdrawals have used it up: they fall behind for good where it was too short
    so_far = Window.partitionBy(*PURSE).orderBy("txn_date").rowsBetween(Window.unboundedPreceding, 0)
    days = paid.groupBy(*PURSE, "txn_date").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("amount"))), F.lit(0)).alias(k) for k in ("deposit", "withdrawal")])
    days = days.select(*PURSE, "txn_date", F.sum("deposit").over(so_far).alias("line_end"), F.sum("withdrawal").over(so_far).alias("asked"), "deposit")
    days = days.withColumn("used_end", F.col("asked") + F.least(F.lit(0), F.min(F.col("line_end") - F.col("asked")).over(so_far)))
    days = days.select(*PURSE, "txn_date", (F.col("line_end") - F.col("deposit")).alias("line_start"), "line_end", "used_end",
                       F.coalesce(F.lag("used_end").over(Window.partitionBy(*PURSE).orderBy("txn_date")), F.lit(0)).alias("used_start"))
    met = overlaid(days.select(*PURSE, F.struct("txn_date").alias("deposit"), F.col("line_start").alias("start"), F.col("line_end").alias("end")),
                   days.select(*PURSE, F.struct("txn_date").alias("withdrawal"), F.col("used_start").alias("start"), F.col("used_end").alias("end")), PURSE)
    met = met.select(*PURSE, F.col("deposit.txn_date").alias("deposit_date"), F.col("withdrawal.txn_date").alias("withdrawal_date"),
                     F.col("start").alias("low"), F.col("end").alias("high"))

    of_day = Window.partitionBy(*PURSE, "txn_date", "kind").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    placed = paid.withColumn("through", F.sum("amount").over(of_day)).join(days, [*PURSE, "txn_date"])
    begins = F.when(F.col("kind") == "deposit", F.col("line_start")).otherwise(F.col("used_start")) + F.col("through")
    placed = placed.select("kind", "id", *PURSE, "txn_date", "amount", F.least(begins - F.col("amount"), "line_end").alias("start"),
                           F.least(begins, "line_end").alias("end"))

    def within_days(kind: str) -> DataFrame:
        side = placed.where(F.col("kind") == kind).select(*PURSE, F.col("txn_date").alias(f"{kind}_date"), F.struct("id").alias(kind), "start", "end")
        return side.join(met, [*PURSE, f"{kind}_date"]).where("start < high AND end > low").select(
            *PURSE, "deposit_date", "withdrawal_date", kind, F.greatest("start", "low").alias("start"), F.least("end", "high").alias("end"))

    funded = overlaid(within_days("deposit"), within_days("withdrawal"), (*PURSE, "deposit_date", "withdrawal_date")).select(
        F.col("withdrawal.id").alias("withdrawal_id"), F.col("deposit.id").alias("deposit_id"), *PURSE, "withdrawal_date", "deposit_date",
        (F.col("end") - F.col("start")).cast("decimal(18,2)").alias("amount"))
    won = F.col("amount") - (F.col("end") - F.col("start"))
    winnings = placed.where((F.col("kind") == "withdrawal") & (won > 0)).select(
        F.col("id").alias("withdrawal_id"), F.lit(None).cast("long").alias("deposit_id"), *PURSE, F.col("txn_date").alias("withdrawal_date"),
        F.lit(None).cast("date").alias("deposit_date"), won.cast("decimal(18,2)").alias("amount"))
    return funded.unionByName(winnings)


# Reference SQL (DuckDB) stating what the trace returns; tests compare with it.
CASHOUT_FUNDING_SQL = f"""WITH {kept_ctes()},
paid AS (
  SELECT 0 AS kind, id, player_id, currency, deposit_date AS day, amount, amount AS put, 0 AS asked FROM kept_deposits
  UNION ALL SELECT 1, id, player_id, currency, withdrawal_date, amount, 0, amount FROM kept_withdrawals),
summed AS (
  SELECT *, sum(put) OVER w AS line, sum(asked) OVER w AS wanted FROM paid
  WHERE amount > 0 AND player_id IS NOT NULL AND currency IS NOT NULL
  WINDOW w AS (PARTITION BY player_id, currency ORDER BY day, kind, id)),
used AS (
  SELECT *, wanted + least(0, min(line - wanted) OVER (PARTITION BY player_id, currency ORDER BY day, kind, id)) AS used_end FROM summed),
ranges AS (
  SELECT *, coalesce(lag(used_end) OVER (PARTITION BY player_id, currency ORDER BY day, kind, id), 0) AS used_start FROM used)
SELECT w.id AS withdrawal_id, d.id AS deposit_id, w.player_id, w.currency, w.day AS withdrawal_date, d.day AS deposit_date,
  CAST(least(w.used_end, d.line) - greatest(w.used_start, d.line - d.amount) AS DECIMAL(18,2)) AS amount
FROM ranges w JOIN ranges d ON d.player_id = w.player_id AND d.currency = w.currency AND d.kind = 0 AND w.kind = 1
  AND d.line - d.amount < w.used_end AND d.line > w.used_start
WHERE w.used_end > w.used_start
UNION ALL
SELECT id, NULL, player_id, currency, day, NULL, CAST(amount - (used_end - used_start) AS DECIMAL(18,2))
FROM ranges WHERE kind = 1 AND amount > used_end - used_start"""
