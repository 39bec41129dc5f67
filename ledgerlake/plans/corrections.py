"""What the monthly summary would be if the last offer of each row counted instead of the first."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import USD_ROW, USD_TOTAL, month_start, usd_amount, zero_if_null
from ledgerlake.operators.asof import asof_join
from ledgerlake.plans.marts import KINDS, pre_aggregate
from ledgerlake.plans.sql_common import kept_sql, summary_ctes
from ledgerlake.schemas import OFFER_ORDER, SPECS, TRANSACTION_KINDS
from ledgerlake.sources.tables import Ledger


def first_and_last(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """The first and the last offered row of each key of ``table``, told apart by ``corrected``, in one pass."""
    key = SPECS[table].key
    row = F.struct(*OFFER_ORDER, *[c for c in columns if c not in key])
    ends = df.groupBy(*key).agg(F.min(row).alias("first"), F.max(row).alias("last"))
    both = F.array(F.struct(F.lit(False).alias("corrected"), F.col("first").alias("row")), F.struct(F.lit(True).alias("corrected"), F.col("last").alias("row")))
    return ends.select(*key, F.explode(both).alias("e")).select("e.corrected", *[F.col(c) if c in key else F.col(f"e.row.{c}") for c in columns])


def correction_impact(ledger: Ledger) -> DataFrame:
    """Corrected minus published summary, for each month and country in which any measure differs.

    Both versions of every row go through one plan side by side. The published one counts negative, so rows that no
    correction touches cancel out in the sums per player and month.
    """
    rates = first_and_last(ledger.currency_rates, "currency_rates", ("date", "currency", "rate_to_usd"))
    players = first_and_last(ledger.players, "players", ("id", "country")).withColumnRenamed("id", "player_id")
    moved = reduce(DataFrame.unionByName, [
        first_and_last(ledger.table(table), table, ("id", "player_id", date, "amount", "currency")).withColumnRenamed(date, "txn_date").withColumn("kind", F.lit(kind))
        for kind, table, date in TRANSACTION_KINDS])
    rated = asof_join(moved, rates, ["corrected", "currency"], "txn_date", "date", ["rate_to_usd"])
    tagged = rated.select("corrected", "kind", month_start("txn_date").alias("month"), "player_id", usd_amount("amount", "rate_to_usd").cast(USD_ROW).alias("amount_usd"))
    joined = pre_aggregate(tagged, ("corrected",)).join(players, ["player_id", "corrected"])

    def change(column: str, data_type: str):
        value = zero_if_null(column)
        return F.sum(F.when(F.col("corrected"), value).otherwise(-value)).cast(data_type)

    changes = joined.groupBy("month", "country").agg(
        *[change(f"_{k}_usd", USD_TOTAL).alias(f"{k}_usd_change") for _, k in KINDS], *[change(f"_{k}_cnt", "bigint").alias(f"{k}_cnt_change") for _, k in KINDS])
    differs = reduce(lambda a, b: a | b, [F.col(f"{k}_{m}_change") != 0 for _, k in KINDS for m in ("usd", "cnt")])
    net = (F.col("deposits_usd_change") - F.col("withdrawals_usd_change")).cast(USD_TOTAL)
    return changes.where(differs).select("month", "country", *[f"{k}_usd_change" for _, k in KINDS], net.alias("net_usd_change"), *[f"{k}_cnt_change" for _, k in KINDS])


# Reference SQL (DuckDB) stating what the comparison returns; tests compare with it. The corrected summary is the published
# one's SQL over the last offered rows.
_LAST = {s: kept_sql(s, ", ".join(SPECS[s].key)).replace("ORDER BY batch_month, line_no", "ORDER BY batch_month DESC, line_no DESC")
         for s in ("players", "currency_rates", "deposits", "withdrawals", "games")}
_MEASURES = {"total_deposits_usd": "deposits_usd_change", "total_withdrawals_usd": "withdrawals_usd_change", "total_bets_usd": "bets_usd_change",
             "net_usd": "net_usd_change", "deposits_cnt": "deposits_cnt_change", "withdrawals_cnt": "withdrawals_cnt_change", "bets_cnt": "bets_cnt_change"}


def _correction_sql() -> str:
    last = summary_ctes()
    for table, rows in _LAST.items():
        last = last.replace(kept_sql(table, ", ".join(SPECS[table].key)), rows)
    cells = ", ".join(f"CAST(coalesce(c.{m}, 0) - coalesce(s.{m}, 0) AS {'BIGINT' if m.endswith('cnt') else 'DECIMAL(38,2)'}) AS {name}" for m, name in _MEASURES.items())
    return f"""SELECT * FROM (
  SELECT coalesce(c.month, s.month) AS month, coalesce(c.country, s.country) AS country, {cells}
  FROM (WITH {last} SELECT * FROM summary) c FULL JOIN (WITH {summary_ctes()} SELECT * FROM summary) s
  ON c.month = s.month AND c.country IS NOT DISTINCT FROM s.country)
WHERE {' OR '.join(f'{name} <> 0' for name in _MEASURES.values())}"""


CORRECTION_IMPACT_SQL = _correction_sql()
