"""Report and dashboard queries over the monthly summary.

All of them read a summary DataFrame (one row per month and country), which
is small by construction: months in the span times country values. Global
orderings happen on these report-sized frames only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import USD_TOTAL
from ledgerlake.operators.ordering import ordered_position
from ledgerlake.plans.sql_common import SUMMARY_CTES

TOTALS = ("total_deposits_usd", "total_withdrawals_usd", "total_bets_usd")


def _sum_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).cast(USD_TOTAL).alias(c) for c in TOTALS])


def monthly_dynamics(summary: DataFrame) -> DataFrame:
    """The three totals summed over all countries per month, oldest first, with position."""
    return ordered_position(_sum_totals(summary, "month"), "month").select("position", "month", *TOTALS)


def by_country(summary: DataFrame) -> DataFrame:
    """The three totals per (non-NULL) country over all months, largest deposits first."""
    per = _sum_totals(summary.where(F.col("country").isNotNull()), "country")
    return per.orderBy(F.desc("total_deposits_usd"), F.asc("country"))


def country_card(summary: DataFrame) -> DataFrame:
    """Dashboard card: deposits, withdrawals, bets per country (NULL its own row)."""
    per = _sum_totals(summary, "country")
    return per.select("country", F.col("total_deposits_usd").alias("deposits"),
                      F.col("total_withdrawals_usd").alias("withdrawals"),
                      F.col("total_bets_usd").alias("bets")).orderBy(F.desc("deposits"), F.asc_nulls_last("country"))


def monthly_card(summary: DataFrame) -> DataFrame:
    """Dashboard card: month and the three totals per mart row, by month, not grouped."""
    return summary.select("month", *TOTALS).orderBy("month")


def rank_countries(summary: DataFrame) -> DataFrame:
    """by_country with rank = 1 + countries with strictly larger deposits (ties share)."""
    per = by_country(summary)
    rank = F.rank().over(Window.orderBy(F.desc("total_deposits_usd")))
    return per.select(rank.cast("bigint").alias("rank"), "country", "total_deposits_usd").orderBy("rank", "country")


def summary_ordered(summary: DataFrame) -> DataFrame:
    """The whole mart with a position in (month, country) order, NULL country last."""
    return ordered_position(summary, "month", [F.col("country").asc_nulls_last()])


def summary_preview(summary: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the ordered mart (a distributed top-k, then numbered)."""
    top = summary.orderBy(F.asc("month"), F.asc_nulls_last("country")).limit(n)
    pos = F.row_number().over(Window.orderBy(F.asc("month"), F.asc_nulls_last("country")))
    return top.select(pos.cast("bigint").alias("position"), *summary.columns).orderBy("position")


def summary_probe(summary: DataFrame) -> DataFrame:
    """One row, probe = 1, whenever the mart can be queried, even when it is empty."""
    return summary.agg(F.count(F.lit(1)).alias("_rows")).select(F.lit(1).cast("int").alias("probe"))


def require_non_empty(summary: DataFrame) -> DataFrame:
    """One row: the mart's row count and whether reports may be written from it."""
    counted = summary.agg(F.count(F.lit(1)).cast("bigint").alias("summary_rows"))
    return counted.select("summary_rows", (F.col("summary_rows") > 0).alias("reports_allowed"))


# Reference SQL (DuckDB) stating what the reports return; tests compare with it.
def _over_summary(select: str) -> str:
    return f"WITH {SUMMARY_CTES}\n{select}"


_SUMS = ", ".join(f"CAST(sum({c}) AS DECIMAL(38,2)) AS {c}" for c in TOTALS)
MONTHLY_DYNAMICS_SQL = _over_summary(
    f"SELECT CAST(row_number() OVER (ORDER BY month) AS BIGINT) AS position, month, {_SUMS} "
    "FROM summary GROUP BY month")
BY_COUNTRY_SQL = _over_summary(f"SELECT country, {_SUMS} FROM summary WHERE country IS NOT NULL GROUP BY country")
COUNTRY_CARD_SQL = _over_summary(
    "SELECT country, CAST(sum(total_deposits_usd) AS DECIMAL(38,2)) AS deposits, "
    "CAST(sum(total_withdrawals_usd) AS DECIMAL(38,2)) AS withdrawals, "
    "CAST(sum(total_bets_usd) AS DECIMAL(38,2)) AS bets FROM summary GROUP BY country")
MONTHLY_CARD_SQL = _over_summary(f"SELECT month, {', '.join(TOTALS)} FROM summary")
RANK_COUNTRIES_SQL = _over_summary(
    f"SELECT CAST(rank() OVER (ORDER BY total_deposits_usd DESC) AS BIGINT) AS rank, country, total_deposits_usd "
    f"FROM (SELECT country, {_SUMS} FROM summary WHERE country IS NOT NULL GROUP BY country)")
SUMMARY_ORDERED_SQL = _over_summary(
    "SELECT CAST(row_number() OVER (ORDER BY month, country NULLS LAST) AS BIGINT) AS position, * FROM summary")
SUMMARY_PREVIEW_SQL = _over_summary(
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY month, country NULLS LAST) AS BIGINT) AS position, * "
    "FROM summary) WHERE position <= 20")
SUMMARY_PROBE_SQL = _over_summary("SELECT CAST(1 AS INTEGER) AS probe FROM (SELECT count(*) FROM summary)")
REQUIRE_NON_EMPTY_SQL = _over_summary(
    "SELECT CAST(count(*) AS BIGINT) AS summary_rows, count(*) > 0 AS reports_allowed FROM summary")
