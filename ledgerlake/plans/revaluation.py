"""Month-end revaluation of the cash held in each currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import USD_TOTAL, month_start, round_money, to_usd, zero_if_null
from ledgerlake.operators.asof import asof_join
from ledgerlake.plans.sql_common import conv_ctes
from ledgerlake.plans.staging import converted_transactions, kept_rates
from ledgerlake.sources.tables import Ledger

# Wide enough for any balance, and narrow enough that its quotient keeps the decimals that decide the rounding.
BALANCE = "decimal(20,2)"


def fx_revaluation(ledger: Ledger) -> DataFrame:
    """Per currency and month: deposits minus withdrawals so far, booked at each day's rate and revalued at the month's last.

    Only rows with an amount in US dollars count. Months without rows carry the balance on, up to the last month of any
    currency. Transactions are summed by currency and month first; all that follows is as small as the calendar.
    """
    moved = converted_transactions(ledger, ("deposit", "withdrawal"), ("id", "txn_date", "amount", "currency")).where("amount_usd is not null")
    signed = [F.when(F.col("kind") == "deposit", F.col(c)).otherwise(-F.col(c)) for c in ("amount", "amount_usd")]
    monthly = moved.groupBy("currency", month_start("txn_date").alias("month")).agg(
        F.sum(signed[0]).cast(USD_TOTAL).alias("amount"), F.sum(signed[1]).cast(USD_TOTAL).alias("usd"))
    following = F.lead("month").over(Window.partitionBy("currency").orderBy("month"))
    last = F.max("month").over(Window.partitionBy())
    so_far = Window.partitionBy("currency").orderBy("month")
    held = monthly.select("currency", "month", *[F.sum(c).over(so_far).cast(USD_TOTAL).alias(n) for c, n in (("amount", "balance"), ("usd", "booked_usd"))],
                          F.coalesce(F.add_months(following, -1), last).alias("through"))
    months = held.select("currency", F.explode(F.sequence("month", "through", F.expr("interval 1 month"))).alias("month"), "balance", "booked_usd")
    rated = asof_join(months.withColumn("closing", F.last_day("month")), kept_rates(ledger), ["currency"], "closing", "date", ["rate_to_usd"])
    revalued = round_money(to_usd(F.col("balance").cast(BALANCE), "rate_to_usd")).cast(USD_TOTAL)
    return rated.select("currency", "month", "balance", "booked_usd", "rate_to_usd", revalued.alias("revalued_usd"),
                        (revalued - F.col("booked_usd")).cast(USD_TOTAL).alias("fx_gain_usd"))


# Reference SQL (DuckDB) stating what the revaluation returns; tests compare with it. Halves are rounded in whole numbers.
FX_REVALUATION_SQL = f"""WITH {conv_ctes()},
cash AS (
  SELECT currency, CAST(date_trunc('month', txn_date) AS DATE) AS month, CASE kind WHEN 'deposit' THEN amount ELSE -amount END AS amount,
         CASE kind WHEN 'deposit' THEN amount_usd ELSE -amount_usd END AS usd
  FROM conv WHERE kind <> 'bet' AND amount_usd IS NOT NULL),
spans AS (SELECT currency, min(month) AS lo, (SELECT max(month) FROM cash) AS hi FROM cash GROUP BY currency),
months AS (SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans),
held AS (
  SELECT m.currency, m.month, last_day(m.month) AS closing, CAST(sum(c.amount) AS DECIMAL(38,2)) AS balance, CAST(sum(c.usd) AS DECIMAL(38,2)) AS booked_usd
  FROM months m JOIN cash c ON c.currency = m.currency AND c.month <= m.month GROUP BY m.currency, m.month),
rated AS (
  SELECT h.*, r.rate_to_usd, CAST(abs(balance) * 100 AS HUGEINT) AS cents, CAST(abs(r.rate_to_usd) * 1000000 AS HUGEINT) AS rate
  FROM held h ASOF LEFT JOIN kept_rates r ON r.currency = h.currency AND h.closing >= r.date),
revalued AS (
  SELECT *, CASE WHEN rate <> 0 THEN CAST(CAST(sign(balance) * sign(rate_to_usd) * ((2 * cents * 1000000 + rate) // (2 * rate)) AS DECIMAL(38,0)) * 0.01
                                          AS DECIMAL(38,2)) END AS revalued_usd
  FROM rated)
SELECT currency, month, balance, booked_usd, rate_to_usd, revalued_usd, CAST(revalued_usd - booked_usd AS DECIMAL(38,2)) AS fx_gain_usd FROM revalued"""
