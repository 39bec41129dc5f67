"""The staging models and the monthly summary as SQL views over named raw tables.

The views look up rates and players whenever they are read, so they show every load at once, in any session. They rely on
the stored keys being unique and therefore de-duplicate nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# A rate holds from its day until the next one of its currency. One row per day makes the lookup a plain equality.
RATE_BY_DAY = """
SELECT currency, explode(sequence(date, coalesce(date_sub(next_date, 1), last_date))) AS day, rate_to_usd
FROM (SELECT currency, date, rate_to_usd, lead(date) OVER (PARTITION BY currency ORDER BY date) AS next_date,
             (SELECT max(date) FROM {db}.currency_rates) AS last_date
      FROM {db}.currency_rates)"""

STAGED = """
SELECT t.id, t.player_id, t.{date} AS txn_date, t.provider_id, t.amount, t.currency, r.rate_to_usd,
       CAST(round(try_divide(t.amount, nullif(r.rate_to_usd, 0)), 2) AS DECIMAL(25,2)) AS amount_usd{more}
FROM (SELECT *, CASE WHEN {date} IS NOT NULL THEN least({date}, (SELECT max(date) FROM {{db}}.currency_rates)) END AS rate_day
      FROM {{db}}.{table}) t
LEFT JOIN {{db}}.rate_by_day r ON r.currency = t.currency AND r.day = t.rate_day"""

# Amounts are summed per player and month first, so that one busy player is a few rows when the countries are joined. Each of
# the ``tasks`` holds a bounded number of these sums, and the join keeps the players in memory instead of sorting the sums.
MONTHLY_SUMMARY = """
WITH moved AS (
  SELECT 'deposit' AS kind, player_id, txn_date, amount_usd FROM {db}.stg_deposits
  UNION ALL SELECT 'withdrawal', player_id, txn_date, amount_usd FROM {db}.stg_withdrawals
  UNION ALL SELECT 'bet', player_id, txn_date, amount_usd FROM {db}.stg_games),
dealt AS (
  SELECT /*+ REPARTITION({tasks}player_id, month) */ * FROM (
    SELECT kind, player_id, CAST(trunc(txn_date, 'MM') AS DATE) AS month, amount_usd FROM moved)),
per_player AS (
  SELECT player_id, month,
         sum(amount_usd) FILTER (WHERE kind = 'deposit') AS deposits, sum(amount_usd) FILTER (WHERE kind = 'withdrawal') AS withdrawals,
         sum(amount_usd) FILTER (WHERE kind = 'bet') AS bets, count_if(kind = 'deposit') AS deposits_cnt,
         count_if(kind = 'withdrawal') AS withdrawals_cnt, count_if(kind = 'bet') AS bets_cnt
  FROM dealt GROUP BY player_id, month)
SELECT /*+ SHUFFLE_HASH(p) */ month, country, CAST(coalesce(sum(deposits), 0) AS DECIMAL(38,2)) AS total_deposits_usd,
       CAST(coalesce(sum(withdrawals), 0) AS DECIMAL(38,2)) AS total_withdrawals_usd, CAST(coalesce(sum(bets), 0) AS DECIMAL(38,2)) AS total_bets_usd,
       CAST(coalesce(sum(deposits), 0) - coalesce(sum(withdrawals), 0) AS DECIMAL(38,2)) AS net_usd,
       sum(deposits_cnt) AS deposits_cnt, sum(withdrawals_cnt) AS withdrawals_cnt, sum(bets_cnt) AS bets_cnt
FROM per_player JOIN {db}.stg_players p ON p.id = per_player.player_id
GROUP BY month, country"""

VIEWS = {
    "stg_players": "SELECT id, registration_date, registration_type, country FROM {db}.players",
    "stg_providers_map": "SELECT id, provider_name FROM {db}.providers_map",
    "stg_games_map": "SELECT id, game_name, provider_id FROM {db}.games_map",
    "stg_currency_rates": "SELECT date, currency, rate_to_usd FROM {db}.currency_rates",
    "stg_deposits": STAGED.format(table="deposits", date="deposit_date", more=""),
    "stg_withdrawals": STAGED.format(table="withdrawals", date="withdrawal_date", more=""),
    "stg_games": STAGED.format(table="games", date="game_date", more=", t.game_id"),
    "monthly_summary": MONTHLY_SUMMARY,
}


def publish_sql_views(spark: SparkSession, database: str, tasks: int | None = None) -> list[str]:
    """Create or replace the eight views in the database of the raw tables.

    The monthly summary sums its transactions in so many ``tasks``, by default the session's number of shuffle partitions.
    """
    dealt = "" if tasks is None else f"{tasks}, "
    for name, text in {"rate_by_day": RATE_BY_DAY, **VIEWS}.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {text.format(db=database, tasks=dealt)}")
    return list(VIEWS)


def view_sizes(spark: SparkSession, database: str) -> DataFrame:
    """view_name and row_count of each published view."""
    counts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {database}.{name}") for name in VIEWS]
    return reduce(DataFrame.unionByName, counts)
