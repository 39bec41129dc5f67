"""Player protection: days on which a player's recent net deposits call for an affordability check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import USD_ROW, USD_TOTAL, zero_if_null
from ledgerlake.plans.sql_common import conv_ctes
from ledgerlake.plans.staging import converted_transactions
from ledgerlake.sources.tables import Ledger

LIMIT_USD, WINDOW_DAYS, DAYS_APART = 200, 30, 365


def affordability_checks(ledger: Ledger, limit_usd: int = LIMIT_USD, window_days: int = WINDOW_DAYS, days_apart: int = DAYS_APART) -> DataFrame:
    """Per player, the deposit days that end ``window_days`` days with net deposits above ``limit_usd`` US dollars.

    A check follows the one before it by ``days_apart`` days or more; days in between need none. Payments are combined to one
    row per player and day first, so a player's row of days is no longer than the calendar.
    """
    paid = converted_transactions(ledger, ("deposit", "withdrawal"), ("id", "player_id", "txn_date", "amount", "currency")).where("player_id IS NOT NULL")
    usd, deposit = F.col("amount_usd").cast(USD_ROW), F.col("kind") == "deposit"
    days = paid.groupBy("player_id", "txn_date").agg(F.max(deposit).alias("deposited"), zero_if_null(F.sum(F.when(deposit, usd).otherwise(-usd))).alias("usd"))
    recent = Window.partitionBy("player_id").orderBy(F.unix_date("txn_date")).rangeBetween(1 - window_days, 0)
    due = days.withColumn("net_usd", F.sum("usd").over(recent).cast(USD_TOTAL)).where(F.col("deposited") & (F.col("net_usd") > limit_usd))

    def check(done, day):
        previous = F.try_element_at(done, F.lit(-1))["txn_date"]
        return F.when(previous.isNull() | (F.date_diff(day["txn_date"], previous) >= days_apart), F.array_append(done, day)).otherwise(done)

    in_order = F.sort_array(F.collect_list(F.struct("txn_date", "net_usd")))
    none = F.array().cast(f"array<struct<txn_date:date,net_usd:{USD_TOTAL}>>")
    checks = due.groupBy("player_id").agg(in_order.alias("days")).select("player_id", F.posexplode(F.aggregate("days", none, check)))
    return checks.select("player_id", F.col("col.txn_date").alias("check_date"), (F.col("pos") + 1).alias("check_no"), "col.net_usd")


# Reference SQL (DuckDB) stating what the review returns; tests compare with it.
AFFORDABILITY_CHECKS_SQL = f"""WITH RECURSIVE {conv_ctes()},
due AS (
  SELECT * FROM (
    SELECT d.player_id, d.txn_date, (
      SELECT sum(CASE WHEN c.kind = 'deposit' THEN c.amount_usd ELSE -c.amount_usd END) FROM conv c
      WHERE c.kind <> 'bet' AND c.player_id = d.player_id AND c.txn_date BETWEEN d.txn_date - {WINDOW_DAYS - 1} AND d.txn_date) AS net_usd
    FROM (SELECT DISTINCT player_id, txn_date FROM conv WHERE kind = 'deposit') d)
  WHERE net_usd > {LIMIT_USD}),
checks AS (
  SELECT player_id, min(txn_date) AS check_date, 1 AS check_no FROM due GROUP BY player_id
  UNION ALL
  SELECT player_id, check_date, check_no FROM (
    SELECT c.player_id, min(d.txn_date) AS check_date, c.check_no + 1 AS check_no
    FROM checks c JOIN due d ON d.player_id = c.player_id AND d.txn_date >= c.check_date + {DAYS_APART} GROUP BY c.player_id, c.check_no))
SELECT c.player_id, c.check_date, CAST(c.check_no AS INTEGER) AS check_no, CAST(d.net_usd AS DECIMAL(38,2)) AS net_usd
FROM checks c JOIN due d ON d.player_id = c.player_id AND d.txn_date = c.check_date"""
