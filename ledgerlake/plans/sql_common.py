"""Shared DuckDB SQL fragments for the reference queries that tests compare with.

The fragments restate the rules independently of the Spark plans: kept rows
by ``row_number`` over the offer order, the as-of rate by DuckDB's
``ASOF LEFT JOIN``, and the USD amount by integer arithmetic on cents and
millionths (DuckDB divides decimals as doubles, which would round some
half-cent cases differently). Each reference query is a ``WITH`` list built
from these fragments followed by its own ``SELECT``.
"""

from __future__ import annotations


def kept_sql(table: str, key: str = "id", where: str = "") -> str:
    """The first offered row per ``key`` of ``table`` (optionally of the rows meeting ``where``)."""
    cond = f" WHERE {where}" if where else ""
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY batch_month, line_no) AS _rn FROM {table}{cond}) WHERE _rn = 1")


# Cents of amount / rate, halves away from zero: round(A * 10^6 / R) with A in
# cents and R in millionths, sign handled apart.
USD_CENTS_SQL = """CASE WHEN t.amount IS NULL OR r.rate_to_usd IS NULL OR r.rate_to_usd = 0 THEN NULL
  ELSE CAST(CAST(sign(t.amount) * sign(r.rate_to_usd) *
    ((2 * abs(CAST(t.amount * 100 AS HUGEINT)) * 1000000 + abs(CAST(r.rate_to_usd * 1000000 AS HUGEINT)))
      // (2 * abs(CAST(r.rate_to_usd * 1000000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(25,2)) END"""


def kept_ctes(where: str = "") -> str:
    """kept_players, kept_rates and the three kept fact tables."""
    return f"""kept_players AS ({kept_sql('players', where=where)}),
kept_rates AS ({kept_sql('currency_rates', 'date, currency', where)}),
kept_deposits AS ({kept_sql('deposits', where=where)}),
kept_withdrawals AS ({kept_sql('withdrawals', where=where)}),
kept_games AS ({kept_sql('games', where=where)})"""


TXN_CTE = """txn AS (
  SELECT 'deposit' AS kind, id, player_id, deposit_date AS txn_date, provider_id, amount, currency,
         CAST(NULL AS BIGINT) AS game_id FROM kept_deposits
  UNION ALL SELECT 'withdrawal', id, player_id, withdrawal_date, provider_id, amount, currency, NULL
         FROM kept_withdrawals
  UNION ALL SELECT 'bet', id, player_id, game_date, provider_id, amount, currency, game_id FROM kept_games)"""

CONV_CTE = f"""conv AS (
  SELECT t.*, r.date AS rate_date, r.rate_to_usd, {USD_CENTS_SQL} AS amount_usd
  FROM txn t ASOF LEFT JOIN kept_rates r ON t.currency = r.currency AND t.txn_date >= r.date)"""

JOINED_CTE = """joined AS (
  SELECT c.kind, c.id, CAST(date_trunc('month', c.txn_date) AS DATE) AS month, p.country, c.provider_id,
         c.currency, c.amount_usd
  FROM conv c JOIN kept_players p ON p.id = c.player_id)"""


def measures_sql() -> str:
    """The seven summary measures over a ``joined`` relation."""
    dep = "coalesce(sum(amount_usd) FILTER (WHERE kind = 'deposit'), 0)"
    wd = "coalesce(sum(amount_usd) FILTER (WHERE kind = 'withdrawal'), 0)"
    bet = "coalesce(sum(amount_usd) FILTER (WHERE kind = 'bet'), 0)"
    return f"""CAST({dep} AS DECIMAL(38,2)) AS total_deposits_usd,
    CAST({wd} AS DECIMAL(38,2)) AS total_withdrawals_usd,
    CAST({bet} AS DECIMAL(38,2)) AS total_bets_usd,
    CAST({dep} - {wd} AS DECIMAL(38,2)) AS net_usd,
    CAST(count(*) FILTER (WHERE kind = 'deposit') AS BIGINT) AS deposits_cnt,
    CAST(count(*) FILTER (WHERE kind = 'withdrawal') AS BIGINT) AS withdrawals_cnt,
    CAST(count(*) FILTER (WHERE kind = 'bet') AS BIGINT) AS bets_cnt"""


def conv_ctes(where: str = "") -> str:
    """Kept rows and the converted transactions ``conv``."""
    return f"{kept_ctes(where)},\n{TXN_CTE},\n{CONV_CTE}"


def summary_ctes(where: str = "") -> str:
    """Kept rows, converted transactions, ``joined`` and the monthly ``summary``."""
    return f"""{conv_ctes(where)},
{JOINED_CTE},
summary AS (SELECT month, country, {measures_sql()} FROM joined GROUP BY month, country)"""


SUMMARY_CTES = summary_ctes()


def summary_grain_sql(dim: str) -> str:
    """The monthly summary at grain (month, country, dim), over the SUMMARY_CTES."""
    return f"""WITH {SUMMARY_CTES}
SELECT month, country, {dim}, {measures_sql()}
FROM joined GROUP BY month, country, {dim}"""
