"""The monthly summary mart and its grain extensions.

Plan, and why it holds at scale:

1. Each fact table is de-duplicated on its id (one hash shuffle per table,
   carrying only the columns the mart needs).
2. The as-of rate comes from a broadcast of the daily-filled rate series
   (currencies x days, size-checked), so facts are not shuffled for it;
   amounts are converted and rounded per row.
3. Transactions are pre-aggregated by (player_id, month[, extra dims])
   before the player join. The partial aggregate runs map-side, so a player
   who places a large share of all bets collapses to a handful of rows per
   task instead of skewing the join.
4. The small pre-aggregate joins the kept players (shuffle join; players
   grow with the data and are never force-broadcast), then rolls up to
   (month, country[, extra dims]).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import USD_ROW, USD_TOTAL, month_start, net_usd, zero_if_null
from ledgerlake.plans.sql_common import SUMMARY_CTES, conv_ctes, measures_sql, summary_grain_sql
from ledgerlake.plans.staging import converted_transactions, kept_players, tag_transactions
from ledgerlake.sources.tables import Ledger

KINDS = (("deposit", "deposits"), ("withdrawal", "withdrawals"), ("bet", "bets"))
SUMMARY_MEASURES = ("total_deposits_usd", "total_withdrawals_usd", "total_bets_usd", "net_usd",
                    "deposits_cnt", "withdrawals_cnt", "bets_cnt")


def conditional_sum(value: Column, cond: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; NULLs skipped, NULL when none."""
    return F.sum(F.when(cond, value))


def conditional_count(cond: Column) -> Column:
    """Rows meeting ``cond``, including rows whose measure is NULL."""
    return F.count_if(cond)


def union_transactions(ledger: Ledger) -> DataFrame:
    """kind, month, player_id, amount_usd of all staged transactions; identical rows all stay."""
    return tag_transactions(ledger).select("kind", "month", "player_id", "amount_usd")


def join_player_country(ledger: Ledger) -> DataFrame:
    """Tagged transactions with their kept player's country; unknown players dropped."""
    tagged = tag_transactions(ledger).where(F.col("player_id").isNotNull())
    players = kept_players(ledger, ("id", "country")).withColumnRenamed("id", "player_id")
    return tagged.join(players, "player_id", "inner").select("kind", "id", "month", "country", "amount_usd")


def pre_aggregate(tagged: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """Per-kind sums and counts by (player_id, month, *dims), rows without player dropped."""
    kind = F.col("kind")
    aggs = []
    for k, plural in KINDS:
        aggs.append(conditional_sum(F.col("amount_usd"), kind == k).alias(f"_{plural}_usd"))
        aggs.append(conditional_count(kind == k).alias(f"_{plural}_cnt"))
    return tagged.where(F.col("player_id").isNotNull()).groupBy("player_id", "month", *dims).agg(*aggs)


def roll_up(pre: DataFrame, players: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """Join pre-aggregates to the kept players and finish the (month, country, *dims) mart."""
    joined = pre.join(players.select(F.col("id").alias("player_id"), "country"), "player_id", "inner")
    aggs = []
    for _, plural in KINDS:
        aggs.append(F.sum(f"_{plural}_usd").alias(f"_{plural}_usd"))
        aggs.append(F.sum(f"_{plural}_cnt").alias(f"_{plural}_cnt"))
    out = joined.groupBy("month", "country", *dims).agg(*aggs)
    return finish_measures(out, ["month", "country", *dims])


def finish_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn ``_<kind>_usd``/``_<kind>_cnt`` sums into the published measure columns."""
    dep = zero_if_null(F.col("_deposits_usd")).cast(USD_TOTAL)
    wd = zero_if_null(F.col("_withdrawals_usd")).cast(USD_TOTAL)
    bet = zero_if_null(F.col("_bets_usd")).cast(USD_TOTAL)
    return df.select(
        *keys,
        dep.alias("total_deposits_usd"),
        wd.alias("total_withdrawals_usd"),
        bet.alias("total_bets_usd"),
        net_usd(dep, wd).cast(USD_TOTAL).alias("net_usd"),
        zero_if_null(F.col("_deposits_cnt")).cast("bigint").alias("deposits_cnt"),
        zero_if_null(F.col("_withdrawals_cnt")).cast("bigint").alias("withdrawals_cnt"),
        zero_if_null(F.col("_bets_cnt")).cast("bigint").alias("bets_cnt"),
    )


def summary_by(ledger: Ledger, dims: Sequence[str] = ()) -> DataFrame:
    """Monthly summary at grain (month, country, *dims); dims are transaction columns."""
    conv = converted_transactions(ledger, columns=("id", "player_id", "txn_date", "amount", "currency"),
                                  extra=tuple(d for d in dims if d != "currency"))
    tagged = conv.select("kind", month_start("txn_date").alias("month"), "player_id",
                         F.col("amount_usd").cast(USD_ROW), *dims)
    return roll_up(pre_aggregate(tagged, dims), kept_players(ledger, ("id", "country")), dims)


def summary_of_staged(staged: dict[str, DataFrame], players: DataFrame) -> DataFrame:
    """The monthly summary from staged transactions per kind (``stg_*`` frames) and kept players.

    Lets a caller that already holds the staged models (the check suite)
    share their de-duplication and rate join with the mart in one plan.
    """
    parts = [df.select(F.lit(kind).alias("kind"), month_start("txn_date").alias("month"), "player_id", "amount_usd")
             for kind, df in staged.items()]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    return roll_up(pre_aggregate(tagged), players)


def monthly_summary(ledger: Ledger) -> DataFrame:
    """USD deposits, withdrawals, bets, net and counts per month and player country."""
    return summary_by(ledger)


def player_activity(ledger: Ledger) -> DataFrame:
    """Per kept player and month: the summary measures of that player's transactions.

    The grain below the mart: summing a month's players of one country gives
    that (month, country) mart row. Built from the same map-side pre-aggregate
    as the mart, so a player with a large share of all bets is no hot spot.
    """
    conv = converted_transactions(ledger, columns=("id", "player_id", "txn_date", "amount", "currency"))
    tagged = conv.select("kind", month_start("txn_date").alias("month"), "player_id", F.col("amount_usd").cast(USD_ROW))
    players = kept_players(ledger, ("id", "country")).select(F.col("id").alias("player_id"), "country")
    joined = pre_aggregate(tagged).join(players, "player_id", "inner")
    return finish_measures(joined, ["month", "player_id", "country"])


def monthly_summary_by_provider(ledger: Ledger) -> DataFrame:
    """The summary split further by the transaction's own provider id."""
    return summary_by(ledger, ("provider_id",))


def monthly_summary_by_currency(ledger: Ledger) -> DataFrame:
    """The summary split further by the transaction's own currency code."""
    return summary_by(ledger, ("currency",))


def provider_card(ledger: Ledger) -> DataFrame:
    """The summary measures per month and provider name.

    Names are taken exactly as stored and providers that share one share a row. Transactions whose provider is
    NULL or unknown stay, under a NULL name. The by-provider mart is aggregated first, so names meet a few rows only.
    """
    names = ledger.providers_map.select(F.col("id").alias("provider_id"), "provider_name")
    measures = [F.sum(c).cast(USD_TOTAL if c.endswith("_usd") else "bigint").alias(c) for c in SUMMARY_MEASURES]
    named = monthly_summary_by_provider(ledger).join(names, "provider_id", "left")
    return named.groupBy("month", "provider_name").agg(*measures)


# Reference SQL (DuckDB) stating what the marts return; tests compare with it.
MONTHLY_SUMMARY_SQL = f"WITH {SUMMARY_CTES}\nSELECT * FROM summary"
MONTHLY_SUMMARY_BY_PROVIDER_SQL = summary_grain_sql("provider_id")
MONTHLY_SUMMARY_BY_CURRENCY_SQL = summary_grain_sql("currency")
PROVIDER_CARD_SQL = f"""WITH {SUMMARY_CTES}
SELECT month, provider_name, {measures_sql()}
FROM joined LEFT JOIN providers_map ON providers_map.id = joined.provider_id GROUP BY month, provider_name"""
UNION_TRANSACTIONS_SQL = (f"WITH {conv_ctes()}\nSELECT kind, CAST(date_trunc('month', txn_date) AS DATE) AS month, "
                          "player_id, amount_usd FROM conv")
JOIN_PLAYER_COUNTRY_SQL = f"WITH {SUMMARY_CTES}\nSELECT kind, id, month, country, amount_usd FROM joined"
PLAYER_ACTIVITY_SQL = f"""WITH {SUMMARY_CTES},
per_player AS (
  SELECT c.kind, CAST(date_trunc('month', c.txn_date) AS DATE) AS month, c.player_id, p.country, c.amount_usd
  FROM conv c JOIN kept_players p ON p.id = c.player_id)
SELECT month, player_id, country, {measures_sql()} FROM per_player GROUP BY month, player_id, country"""
