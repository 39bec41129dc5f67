"""Staging models: the kept rows of each table, and transactions in US dollars.

"Kept" means the first offered row per key (smallest ``batch_month``, then
``line_no``), which is what an insert-if-absent load would store. The two
maps are taken as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import USD_ROW, cast_date, cast_money, month_start, usd_amount
from ledgerlake.operators.asof import asof_join
from ledgerlake.operators.dedup import first_offered
from ledgerlake.plans.sql_common import conv_ctes, kept_ctes
from ledgerlake.schemas import OFFER_ORDER, SPECS, TRANSACTION_KINDS
from ledgerlake.sources.tables import Ledger

KIND_TABLE = {kind: (table, date_col) for kind, table, date_col in TRANSACTION_KINDS}
ALL_KINDS = tuple(kind for kind, _, _ in TRANSACTION_KINDS)
STAGED_COLUMNS = ("id", "player_id", "txn_date", "provider_id", "amount", "currency")


def kept(df: DataFrame, table: str, keep_offer_columns: bool = False, unique: bool = False) -> DataFrame:
    """Kept rows of an offered table; maps pass through. With ``unique``, each key is known to be on one row."""
    spec = SPECS[table]
    if not spec.offered:
        return df
    out = df if unique else first_offered(df, spec.key)
    return out if keep_offer_columns else out.drop(*OFFER_ORDER)


def kept_rates(ledger: Ledger) -> DataFrame:
    """date, currency, rate_to_usd: the first offered rate per (date, currency)."""
    rates = ledger.currency_rates.select("date", "currency", "rate_to_usd", *OFFER_ORDER)
    return kept(rates, "currency_rates", unique=ledger.unique_keys)


def kept_players(ledger: Ledger, columns: Sequence[str] = ("id", "registration_date", "registration_type",
                                                           "country")) -> DataFrame:
    return kept(ledger.players.select(*columns, *OFFER_ORDER), "players", unique=ledger.unique_keys)


def kept_transactions(ledger: Ledger, kinds: Sequence[str] = ALL_KINDS,
                      columns: Sequence[str] = STAGED_COLUMNS, extra: Sequence[str] = (),
                      with_kind: bool = True, with_batch: bool = False) -> DataFrame:
    """Union of the kept rows of the chosen kinds, dates renamed to ``txn_date``.

    Only ``columns`` (plus ``extra``) are carried, so the de-duplication
    shuffle moves no column the caller does not need. Each table is
    de-duplicated on its own ids, since ids repeat across tables. With
    ``with_batch`` the kept row's ``batch_month`` is carried as ``kept_batch``.
    """
    parts = []
    for kind in kinds:
        table, date_col = KIND_TABLE[kind]
        src = ledger.table(table)
        cols = [F.col(date_col).alias("txn_date") if c == "txn_date" else F.col(c) for c in columns]
        cols += [F.col(c) for c in extra]
        deduped = kept(src.select(*cols, *OFFER_ORDER), table, True, ledger.unique_keys).drop("line_no")
        deduped = deduped.withColumnRenamed("batch_month", "kept_batch") if with_batch else deduped.drop("batch_month")
        parts.append(deduped.select(F.lit(kind).alias("kind"), "*") if with_kind else deduped)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attach_rates(txns: DataFrame, rates: DataFrame) -> DataFrame:
    """Add rate_date, rate_to_usd (as-of, same currency) and the rounded amount_usd."""
    joined = asof_join(txns, rates, ["currency"], "txn_date", "date", ["rate_to_usd"], date_col="rate_date")
    return joined.withColumn("amount_usd", usd_amount("amount", "rate_to_usd"))


def converted_transactions(ledger: Ledger, kinds: Sequence[str] = ALL_KINDS,
                           columns: Sequence[str] = STAGED_COLUMNS, extra: Sequence[str] = ()) -> DataFrame:
    """Kept transactions of ``kinds`` with kind, rate_date, rate_to_usd and amount_usd."""
    return attach_rates(kept_transactions(ledger, kinds, columns, extra), kept_rates(ledger))


def stage_transactions(ledger: Ledger, kind: str) -> DataFrame:
    extra = ("game_id",) if kind == "bet" else ()
    staged = converted_transactions(ledger, (kind,), STAGED_COLUMNS, extra)
    typed = [cast_money(c).alias(c) if c == "amount" else c for c in STAGED_COLUMNS]
    return staged.select(*typed, "rate_to_usd", F.col("amount_usd").cast(USD_ROW), *extra)


def stg_deposits(ledger: Ledger) -> DataFrame:
    """Kept deposits with their as-of rate and amount in US dollars."""
    return stage_transactions(ledger, "deposit")


def stg_withdrawals(ledger: Ledger) -> DataFrame:
    """Kept withdrawals with their as-of rate and amount in US dollars (amounts stay positive)."""
    return stage_transactions(ledger, "withdrawal")


def stg_games(ledger: Ledger) -> DataFrame:
    """Kept bets with their as-of rate, amount in US dollars and game title id."""
    return stage_transactions(ledger, "bet")


def stg_players(ledger: Ledger) -> DataFrame:
    """One row per kept player, values exactly as first offered."""
    return kept_players(ledger).withColumn("registration_date", cast_date("registration_date"))


def stg_providers_map(ledger: Ledger) -> DataFrame:
    return ledger.providers_map.select("id", "provider_name")


def stg_games_map(ledger: Ledger) -> DataFrame:
    return ledger.games_map.select("id", "game_name", "provider_id")


def stg_currency_rates(ledger: Ledger) -> DataFrame:
    """One row per kept (date, currency); later corrections are ignored."""
    return kept_rates(ledger).withColumn("date", cast_date("date"))


def tag_transactions(ledger: Ledger) -> DataFrame:
    """kind, id, month, player_id, amount_usd for every staged transaction."""
    conv = converted_transactions(ledger, columns=("id", "player_id", "txn_date", "amount", "currency"))
    return conv.select("kind", "id", month_start("txn_date").alias("month"), "player_id",
                       F.col("amount_usd").cast(USD_ROW))


# Reference SQL (DuckDB) stating what the staging models return; tests compare with it.
def _staged_sql(kind: str, extra: str = "") -> str:
    return (f"WITH {conv_ctes()}\nSELECT id, player_id, txn_date, provider_id, amount, currency, rate_to_usd, "
            f"amount_usd{extra} FROM conv WHERE kind = '{kind}'")


STG_DEPOSITS_SQL = _staged_sql("deposit")
STG_WITHDRAWALS_SQL = _staged_sql("withdrawal")
STG_GAMES_SQL = _staged_sql("bet", ", game_id")
STG_PLAYERS_SQL = (f"WITH {kept_ctes()}\n"
                   "SELECT id, registration_date, registration_type, country FROM kept_players")
STG_PROVIDERS_MAP_SQL = "SELECT id, provider_name FROM providers_map"
STG_GAMES_MAP_SQL = "SELECT id, game_name, provider_id FROM games_map"
STG_CURRENCY_RATES_SQL = f"WITH {kept_ctes()}\nSELECT date, currency, rate_to_usd FROM kept_rates"
TAG_TRANSACTIONS_SQL = (f"WITH {conv_ctes()}\nSELECT kind, id, CAST(date_trunc('month', txn_date) AS DATE) AS month, "
                        "player_id, amount_usd FROM conv")
