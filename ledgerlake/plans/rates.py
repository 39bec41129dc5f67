"""Exchange-rate queries: lookups, calendars, gaps and audits of ignored offers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.asof import asof_join, daily_fill, series_span
from ledgerlake.functions.money import month_start
from ledgerlake.operators.dedup import first_offered
from ledgerlake.plans import staging
from ledgerlake.plans.sql_common import conv_ctes, kept_ctes
from ledgerlake.schemas import OFFER_ORDER
from ledgerlake.sources.tables import Ledger

LATEST_RATE_CUTOFF = dt.date(2024, 5, 20)


def asof_rate_join(ledger: Ledger) -> DataFrame:
    """Every kept transaction with the latest kept rate of its currency on or before its date."""
    txns = staging.kept_transactions(ledger, columns=("id", "txn_date", "currency"))
    joined = asof_join(txns, staging.kept_rates(ledger), ["currency"], "txn_date", "date", ["rate_to_usd"],
                       date_col="rate_date")
    return joined.select("kind", "id", "txn_date", "currency", "rate_date", "rate_to_usd")


def latest_rate(ledger: Ledger, as_of: dt.date = LATEST_RATE_CUTOFF) -> DataFrame:
    """Per currency, the kept rate with the greatest date on or before ``as_of``."""
    rates = staging.kept_rates(ledger).where(F.col("date") <= F.lit(as_of))
    best = rates.groupBy("currency").agg(F.max(F.struct("date", "rate_to_usd")).alias("_r"))
    return best.select("currency", "_r.date", "_r.rate_to_usd")


def effective_rate_by_day(ledger: Ledger) -> DataFrame:
    """Per currency and day, from its first kept date through the last kept date of any
    currency: the rate in force (rate_date, rate_to_usd)."""
    rates = staging.kept_rates(ledger)
    span = series_span(rates, ["currency"], "date")
    if span.last_date is None:
        return rates.select("currency", F.col("date").alias("day"), F.col("date").alias("rate_date"),
                            "rate_to_usd").limit(0)
    return daily_fill(rates, ["currency"], "date", ["rate_to_usd"], span.last_date)


def rate_gaps(ledger: Ledger) -> DataFrame:
    """Maximal runs of days strictly inside a currency's kept span with no own rate."""
    dates = staging.kept_rates(ledger).select("currency", "date")
    nxt = F.lead("date").over(Window.partitionBy("currency").orderBy("date"))
    pairs = dates.select("currency", "date", nxt.alias("_next")).where(F.datediff("_next", "date") > 1)
    return pairs.select("currency", F.date_add("date", 1).alias("gap_start"),
                        F.date_sub("_next", 1).alias("gap_end"),
                        (F.datediff("_next", "date") - 1).cast("int").alias("days"))


def unconverted_transactions(ledger: Ledger) -> DataFrame:
    """Kept transactions without a USD amount and why: no_rate, null_rate, zero_rate, null_amount."""
    conv = staging.converted_transactions(ledger, columns=("id", "txn_date", "amount", "currency"))
    reason = (F.when(F.col("rate_date").isNull(), "no_rate")
              .when(F.col("rate_to_usd").isNull(), "null_rate")
              .when(F.col("rate_to_usd") == 0, "zero_rate")
              .when(F.col("amount").isNull(), "null_amount"))
    return conv.where(F.col("amount_usd").isNull()).select("kind", "id", "txn_date", "currency", "amount",
                                                           reason.alias("reason"))


def unconverted_by_month(ledger: Ledger) -> DataFrame:
    """Rate coverage per month: kept transactions without a USD amount by kind, currency and
    reason, with their number and local amount (NULL amounts skipped, 0 when none)."""
    missing = unconverted_transactions(ledger)
    return missing.groupBy(month_start("txn_date").alias("month"), "kind", "currency", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"))


def ignored_rate_offers(ledger: Ledger) -> DataFrame:
    """Distinct offered rate lines that lose to an earlier offer of their (date, currency)."""
    offered = ledger.currency_rates.select("date", "currency", "rate_to_usd", *OFFER_ORDER)
    kept = first_offered(offered, ("date", "currency")).select(
        "date", "currency", F.col("rate_to_usd").alias("kept_rate"),
        F.col("batch_month").alias("_kb"), F.col("line_no").alias("_kl"))
    lines = offered.dropDuplicates(list(OFFER_ORDER))
    joined = lines.join(kept, ["date", "currency"], "inner")
    lost = joined.where((F.col("batch_month") != F.col("_kb")) | (F.col("line_no") != F.col("_kl")))
    return lost.select("date", "currency", "batch_month", "line_no", F.col("rate_to_usd").alias("offered_rate"),
                       "kept_rate")



# Reference SQL (DuckDB) stating what the rate queries return; tests compare with it.
ASOF_RATE_JOIN_SQL = f"WITH {conv_ctes()}\nSELECT kind, id, txn_date, currency, rate_date, rate_to_usd FROM conv"

LATEST_RATE_SQL = f"""WITH {kept_ctes()},
best AS (SELECT currency, max(date) AS date FROM kept_rates
         WHERE date <= DATE '{LATEST_RATE_CUTOFF.isoformat()}' GROUP BY currency)
SELECT k.currency, k.date, k.rate_to_usd FROM kept_rates k JOIN best b ON k.currency = b.currency AND k.date = b.date"""

EFFECTIVE_RATE_BY_DAY_SQL = f"""WITH {kept_ctes()},
spans AS (SELECT currency, min(date) AS lo, (SELECT max(date) FROM kept_rates) AS hi FROM kept_rates GROUP BY currency),
days AS (SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT d.currency, d.day, r.date AS rate_date, r.rate_to_usd
FROM days d ASOF LEFT JOIN kept_rates r ON d.currency = r.currency AND d.day >= r.date"""

RATE_GAPS_SQL = f"""WITH {kept_ctes()},
nexts AS (SELECT currency, date, lead(date) OVER (PARTITION BY currency ORDER BY date) AS nxt FROM kept_rates)
SELECT currency, date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - date - 1 AS INTEGER) AS days
FROM nexts WHERE nxt - date > 1"""

UNCONVERTED_TRANSACTIONS_SQL = f"""WITH {conv_ctes()}
SELECT kind, id, txn_date, currency, amount,
  CASE WHEN rate_date IS NULL THEN 'no_rate' WHEN rate_to_usd IS NULL THEN 'null_rate'
       WHEN rate_to_usd = 0 THEN 'zero_rate' WHEN amount IS NULL THEN 'null_amount' END AS reason
FROM conv WHERE amount_usd IS NULL"""

IGNORED_RATE_OFFERS_SQL = f"""WITH {kept_ctes()},
lines AS (SELECT DISTINCT date, currency, rate_to_usd, batch_month, line_no FROM currency_rates)
SELECT l.date, l.currency, l.batch_month, l.line_no, l.rate_to_usd AS offered_rate, k.rate_to_usd AS kept_rate
FROM lines l JOIN kept_rates k ON l.date = k.date AND l.currency = k.currency
WHERE NOT (l.batch_month = k.batch_month AND l.line_no = k.line_no)"""

UNCONVERTED_BY_MONTH_SQL = f"""WITH u AS ({UNCONVERTED_TRANSACTIONS_SQL})
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, kind, currency, reason, CAST(count(*) AS BIGINT) AS rows,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
FROM u GROUP BY ALL"""
