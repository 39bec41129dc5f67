"""The monthly chart of game titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import USD_TOTAL, month_start, zero_if_null
from ledgerlake.plans.sql_common import conv_ctes
from ledgerlake.plans.staging import converted_transactions
from ledgerlake.sources.tables import Ledger

CHART_LENGTH = 10


def top_titles(ledger: Ledger, length: int = CHART_LENGTH) -> DataFrame:
    """Per month, the titles with the highest stakes in US dollars, and their position in the month before.

    Bets are combined per month, title and player first, so that distinct players are counted as rows. Only known titles
    take part; equal sums are ordered by the smaller title id.
    """
    bets = converted_transactions(ledger, ("bet",), ("id", "player_id", "txn_date", "amount", "currency"), ("game_id",))
    per_player = bets.groupBy(month_start("txn_date").alias("month"), "game_id", "player_id").agg(F.sum("amount_usd").alias("usd"), F.count("*").alias("n"))
    per_title = per_player.groupBy("month", "game_id").agg(
        zero_if_null(F.sum("usd")).cast(USD_TOTAL).alias("bets_usd"), F.sum("n").alias("bets_cnt"), F.count("player_id").alias("players"))
    named = per_title.join(ledger.games_map.select(F.col("id").alias("game_id"), "game_name"), "game_id")
    placed = named.withColumn("position", F.row_number().over(Window.partitionBy("month").orderBy(F.desc("bets_usd"), "game_id")))
    before = F.lag(F.struct("month", "position")).over(Window.partitionBy("game_id").orderBy("month"))
    placed = placed.withColumn("before", before).where(F.col("position") <= length)
    previous = F.when(F.col("before.month") == F.add_months("month", -1), F.col("before.position"))
    return placed.select("month", "position", "game_id", "game_name", "bets_usd", "bets_cnt", "players", previous.alias("previous_position"))


# Reference SQL (DuckDB) stating what the chart returns; tests compare with it.
TOP_TITLES_SQL = f"""WITH {conv_ctes()},
titles AS (
  SELECT CAST(date_trunc('month', c.txn_date) AS DATE) AS month, c.game_id, g.game_name, CAST(coalesce(sum(c.amount_usd), 0) AS DECIMAL(38,2)) AS bets_usd,
         count(*) AS bets_cnt, count(DISTINCT c.player_id) AS players
  FROM conv c JOIN games_map g ON g.id = c.game_id WHERE c.kind = 'bet' GROUP BY ALL),
placed AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY bets_usd DESC, game_id) AS INTEGER) AS position FROM titles)
SELECT p.month, p.position, p.game_id, p.game_name, p.bets_usd, p.bets_cnt, p.players, b.position AS previous_position
FROM placed p LEFT JOIN placed b ON b.game_id = p.game_id AND b.month = p.month - INTERVAL 1 MONTH WHERE p.position <= {CHART_LENGTH}"""
