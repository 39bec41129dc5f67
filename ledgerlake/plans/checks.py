"""The ledger's data checks and the declared 38-check suite.

``run_checks`` evaluates every check as one Spark plan: row-level rules of a
model (not-null, accepted values, non-negative) share a single aggregate over
that model; key rules (unique, relationships, grain) are one aggregate or
anti-join each. Identical model sub-plans are computed once per run through
Spark's exchange reuse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.quality import (
    check_accepted_values as accepted_values,
    check_non_negative as non_negative,
    check_not_null as not_null,
    check_relationships as relationships,
    duplicate_groups,
    first_offered_orphans,
    missing_key_counts,
)
from ledgerlake.plans import staging
from ledgerlake.plans.marts import monthly_summary, summary_of_staged
from ledgerlake.plans.sql_common import kept_ctes, summary_ctes
from ledgerlake.schemas import ACCEPTED_COUNTRIES, ACCEPTED_CURRENCIES, ACCEPTED_TIERS, OFFER_ORDER, OFFERED_TABLES, SPECS
from ledgerlake.session import new_run_folder
from ledgerlake.sources.tables import Ledger

TOTAL_COLUMNS = ("total_deposits_usd", "total_withdrawals_usd", "total_bets_usd")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null_players(ledger: Ledger) -> DataFrame:
    """Kept players missing an id, country or registration tier: column_name, id."""
    players = staging.stg_players(ledger)
    return _union_all([not_null(players, c, carry=["id"]) for c in ("id", "country", "registration_type")])


def check_unique_offered_ids(ledger: Ledger) -> DataFrame:
    """Ids on more than one offered row per transaction table (no de-duplication)."""
    frames = []
    for table in ("deposits", "withdrawals", "games"):
        dup = duplicate_groups(ledger.table(table).where(F.col("id").isNotNull()).select("id"), ["id"])
        frames.append(dup.select(F.lit(table).alias("table_name"), "id", "n"))
    return _union_all(frames)


def accepted_value_uses(ledger: Ledger, summary: DataFrame | None = None) -> list[tuple[str, str, DataFrame, tuple]]:
    summary = monthly_summary(ledger) if summary is None else summary
    players = staging.stg_players(ledger)
    return [
        ("stg_players", "country", players, ACCEPTED_COUNTRIES),
        ("stg_players", "registration_type", players, ACCEPTED_TIERS),
        ("stg_currency_rates", "currency", staging.stg_currency_rates(ledger), ACCEPTED_CURRENCIES),
        ("stg_deposits", "currency", staging.kept_transactions(ledger, ("deposit",), ("id", "currency"),
                                                               with_kind=False), ACCEPTED_CURRENCIES),
        ("monthly_summary", "country", summary, ACCEPTED_COUNTRIES),
    ]


def check_accepted_values(ledger: Ledger) -> DataFrame:
    """Country, tier and currency values outside their lists: model, column_name, value, n."""
    frames = [accepted_values(df, col, values).select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                                                      "value", "n")
              for model, col, df, values in accepted_value_uses(ledger)]
    return _union_all(frames)


# The six declared referential checks: child table, column, parent table.
RELATIONSHIPS = (
    ("games_map", "provider_id", "providers_map"),
    ("deposits", "player_id", "players"),
    ("deposits", "provider_id", "providers_map"),
    ("withdrawals", "player_id", "players"),
    ("games", "player_id", "players"),
    ("games", "game_id", "games_map"),
)


def check_relationships(ledger: Ledger) -> DataFrame:
    """Kept child rows whose non-NULL key has no parent: model, column_name, id, value."""
    frames = []
    for model, col, parent in RELATIONSHIPS:
        child, parents = ledger.table(model), ledger.table(parent)  # each parent id offered is kept once
        if SPECS[model].offered:
            orphans = first_offered_orphans(child.select("id", col, *OFFER_ORDER), ("id",), col, parents)
            orphans = orphans.select("id", F.col(col).alias("value"))
        else:
            orphans = relationships(child, col, parents, carry=["id"])
        frames.append(orphans.select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "id", "value"))
    return _union_all(frames)


def check_non_negative(summary: DataFrame) -> DataFrame:
    """Mart rows with a negative USD total: month, country, column_name, value."""
    frames = [non_negative(summary, c, carry=["month", "country"]).select(
        "month", "country", F.lit(c).alias("column_name"), "value") for c in TOTAL_COLUMNS]
    return _union_all(frames)


def check_unique_grain(summary: DataFrame) -> DataFrame:
    """(month, country) pairs found on more than one mart row, with n."""
    return duplicate_groups(summary, ["month", "country"])


def duplicate_rate_offers(ledger: Ledger) -> DataFrame:
    """(date, currency) pairs offered more than once, repeated lines included."""
    return duplicate_groups(ledger.currency_rates, ["date", "currency"])


def repeated_lines(ledger: Ledger) -> DataFrame:
    """Offered lines (batch_month, line_no) delivered more than once, per table."""
    frames = [duplicate_groups(ledger.table(t), ["batch_month", "line_no"]).select(
        F.lit(t).alias("table_name"), "batch_month", "line_no", "n") for t in OFFERED_TABLES]
    return _union_all(frames)


# ---------------------------------------------------------------- the suite

@dataclass(frozen=True)
class _RowRule:
    column: str
    check: str
    failures: Column  # an aggregate over the model's rows


def _row_rules_frame(model: str, df: DataFrame, rules: list[_RowRule]) -> DataFrame:
    """One aggregate over ``df`` giving one (model, column_name, check, failures) row per rule."""
    agg = df.agg(*[r.failures.cast("bigint").alias(f"_f{i}") for i, r in enumerate(rules)])
    rows = F.explode(F.array(*[F.struct(F.lit(r.column).alias("column_name"), F.lit(r.check).alias("check"),
                                        F.col(f"_f{i}").alias("failures")) for i, r in enumerate(rules)]))
    return agg.select(rows.alias("r")).select(F.lit(model).alias("model"), "r.column_name", "r.check", "r.failures")


def _nulls(c: str) -> _RowRule:
    return _RowRule(c, "not_null", F.count_if(F.col(c).isNull()))


def _accepted(c: str, values) -> _RowRule:
    bad = F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)), F.col(c))
    return _RowRule(c, "accepted_values", F.count_distinct(bad))


def _non_negative(c: str) -> _RowRule:
    return _RowRule(c, "non_negative", F.count_if(F.col(c) < 0))


def _key_frame(model: str, column: str, check: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(check).alias("check"), "failures")


ROW_MODELS = {
    "stg_players": staging.stg_players,
    "stg_currency_rates": staging.stg_currency_rates,
    "stg_deposits": staging.stg_deposits,
    "stg_withdrawals": staging.stg_withdrawals,
    "stg_games": staging.stg_games,
}


def materialize_models(ledger: Ledger, folder: str) -> dict[str, DataFrame]:
    """Write the row-level staging models once under ``folder`` and read them back.

    Every check reads a model, and each prunes it differently, so left lazy a
    model's de-duplication and rate join would run once per check. Written
    once, each check reads only the columns it needs from the files.
    """
    spark = ledger.players.sparkSession
    out = {}
    for name, build in ROW_MODELS.items():
        df = build(ledger)
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        out[name] = spark.read.schema(df.schema).parquet(path)
    return out


def run_checks(ledger: Ledger, summary: DataFrame | None = None, models_folder: str | None = None) -> DataFrame:
    """The 38 declared checks: model, column_name, check, failures, status.

    The row-level models are first written to ``models_folder`` (by default a new folder of the
    session's shared one), so each table is de-duplicated once however many checks read it.
    """
    spark = ledger.games.sparkSession
    models = materialize_models(ledger, models_folder or new_run_folder(spark, "models"))
    models |= {"stg_providers_map": staging.stg_providers_map(ledger), "stg_games_map": staging.stg_games_map(ledger)}
    return check_models(models, summary)


def check_models(models: dict[str, DataFrame], summary: DataFrame | None = None) -> DataFrame:
    """The 38 declared checks over the seven staging models by name, and the monthly summary of them."""
    players = models["stg_players"]
    providers = models["stg_providers_map"]
    titles = models["stg_games_map"]
    rates = models["stg_currency_rates"]
    deposits = models["stg_deposits"]
    withdrawals = models["stg_withdrawals"]
    games = models["stg_games"]
    if summary is None:
        staged = {"deposit": deposits, "withdrawal": withdrawals, "bet": games}
        summary = summary_of_staged(staged, players.select("id", "country"))

    def uniq(model, df):
        return _key_frame(model, "id", "unique", duplicate_groups(df.where(F.col("id").isNotNull()).select("id"),
                                                                    ["id"]))

    def rel(model, child, col, parent):
        missing = missing_key_counts(child, col, parent)
        return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("failures")).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.lit("relationships").alias("check"),
            "failures")

    frames = [
        _row_rules_frame("stg_players", players, [
            _nulls("id"), _nulls("country"), _nulls("registration_type"),
            _accepted("country", ACCEPTED_COUNTRIES), _accepted("registration_type", ACCEPTED_TIERS)]),
        uniq("stg_players", players),
        _row_rules_frame("stg_providers_map", providers, [_nulls("id")]),
        uniq("stg_providers_map", providers),
        _row_rules_frame("stg_games_map", titles, [_nulls("id")]),
        uniq("stg_games_map", titles),
        rel("stg_games_map", titles, "provider_id", providers),
        _row_rules_frame("stg_currency_rates", rates, [
            _nulls("rate_to_usd"), _accepted("currency", ACCEPTED_CURRENCIES)]),
        _row_rules_frame("stg_deposits", deposits, [
            _nulls("id"), _nulls("amount_usd"), _accepted("currency", ACCEPTED_CURRENCIES)]),
        uniq("stg_deposits", deposits),
        rel("stg_deposits", deposits, "player_id", players),
        rel("stg_deposits", deposits, "provider_id", providers),
        _row_rules_frame("stg_withdrawals", withdrawals, [_nulls("id"), _nulls("amount_usd")]),
        uniq("stg_withdrawals", withdrawals),
        rel("stg_withdrawals", withdrawals, "player_id", players),
        _row_rules_frame("stg_games", games, [_nulls("id"), _nulls("amount_usd")]),
        uniq("stg_games", games),
        rel("stg_games", games, "player_id", players),
        rel("stg_games", games, "game_id", titles),
        _row_rules_frame("monthly_summary", summary, [
            _nulls("month"), _nulls("country"), *[_nulls(c) for c in TOTAL_COLUMNS],
            _accepted("country", ACCEPTED_COUNTRIES), *[_non_negative(c) for c in TOTAL_COLUMNS]]),
        _key_frame("monthly_summary", "month,country", "unique_grain", check_unique_grain(summary)),
    ]
    out = _union_all(frames)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return out.select("model", "column_name", "check", "failures", status.alias("status"))


# Reference SQL (DuckDB) stating what the checks return; tests compare with it.
def _in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


CHECK_NOT_NULL_SQL = f"""WITH {kept_ctes()}
SELECT 'id' AS column_name, id FROM kept_players WHERE id IS NULL
UNION ALL SELECT 'country', id FROM kept_players WHERE country IS NULL
UNION ALL SELECT 'registration_type', id FROM kept_players WHERE registration_type IS NULL"""

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, CAST(count(*) AS BIGINT) AS n FROM {t} WHERE id IS NOT NULL "
    f"GROUP BY id HAVING count(*) > 1" for t in ("deposits", "withdrawals", "games"))

_ACCEPTED_USES = (
    ("stg_players", "country", "kept_players", ACCEPTED_COUNTRIES),
    ("stg_players", "registration_type", "kept_players", ACCEPTED_TIERS),
    ("stg_currency_rates", "currency", "kept_rates", ACCEPTED_CURRENCIES),
    ("stg_deposits", "currency", "kept_deposits", ACCEPTED_CURRENCIES),
    ("monthly_summary", "country", "summary", ACCEPTED_COUNTRIES),
)
CHECK_ACCEPTED_VALUES_SQL = f"WITH {summary_ctes()}\n" + "\nUNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS n FROM {rel} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({_in_list(v)}) GROUP BY {c}" for m, c, rel, v in _ACCEPTED_USES)

_RELATIONSHIP_USES = (
    ("games_map", "provider_id", "games_map", "providers_map"),
    ("deposits", "player_id", "kept_deposits", "kept_players"),
    ("deposits", "provider_id", "kept_deposits", "providers_map"),
    ("withdrawals", "player_id", "kept_withdrawals", "kept_players"),
    ("games", "player_id", "kept_games", "kept_players"),
    ("games", "game_id", "kept_games", "games_map"),
)
CHECK_RELATIONSHIPS_SQL = f"WITH {kept_ctes()}\n" + "\nUNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, id, {c} AS value FROM {child} c "
    f"WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{c})"
    for m, c, child, parent in _RELATIONSHIP_USES)

CHECK_NON_NEGATIVE_SQL = f"WITH {summary_ctes()}\n" + "\nUNION ALL ".join(
    f"SELECT month, country, '{c}' AS column_name, {c} AS value FROM summary WHERE {c} < 0" for c in TOTAL_COLUMNS)

CHECK_UNIQUE_GRAIN_SQL = (f"WITH {summary_ctes()}\nSELECT month, country, CAST(count(*) AS BIGINT) AS n "
                          "FROM summary GROUP BY month, country HAVING count(*) > 1")

DUPLICATE_GROUPS_SQL = ("SELECT date, currency, CAST(count(*) AS BIGINT) AS n FROM currency_rates "
                        "GROUP BY date, currency HAVING count(*) > 1")

REPEATED_LINES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, batch_month, line_no, CAST(count(*) AS BIGINT) AS n FROM {t} "
    "GROUP BY batch_month, line_no HAVING count(*) > 1" for t in OFFERED_TABLES)


def _suite_sql() -> str:
    rows = []

    def add(model, column, check, failures):
        rows.append(f"SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS \"check\", "
                    f"CAST(({failures}) AS BIGINT) AS failures")

    def not_null(model, rel, c):
        add(model, c, "not_null", f"SELECT count(*) FROM {rel} WHERE {c} IS NULL")

    def unique(model, rel):
        add(model, "id", "unique",
            f"SELECT count(*) FROM (SELECT id FROM {rel} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)")

    def accepted(model, rel, c, values):
        add(model, c, "accepted_values",
            f"SELECT count(DISTINCT {c}) FROM {rel} WHERE {c} IS NOT NULL AND {c} NOT IN ({_in_list(values)})")

    def rel(model, child, c, parent):
        add(model, c, "relationships", f"SELECT count(*) FROM {child} c WHERE {c} IS NOT NULL AND NOT EXISTS "
                                       f"(SELECT 1 FROM {parent} p WHERE p.id = c.{c})")

    for c in ("id", "country", "registration_type"):
        not_null("stg_players", "kept_players", c)
    unique("stg_players", "kept_players")
    accepted("stg_players", "kept_players", "country", ACCEPTED_COUNTRIES)
    accepted("stg_players", "kept_players", "registration_type", ACCEPTED_TIERS)
    for model, table in (("stg_providers_map", "providers_map"), ("stg_games_map", "games_map")):
        not_null(model, table, "id")
        unique(model, table)
    rel("stg_games_map", "games_map", "provider_id", "providers_map")
    not_null("stg_currency_rates", "kept_rates", "rate_to_usd")
    accepted("stg_currency_rates", "kept_rates", "currency", ACCEPTED_CURRENCIES)
    for model, kind in (("stg_deposits", "deposit"), ("stg_withdrawals", "withdrawal"), ("stg_games", "bet")):
        staged = f"(SELECT * FROM conv WHERE kind = '{kind}')"
        not_null(model, staged, "id")
        not_null(model, staged, "amount_usd")
        unique(model, staged)
        rel(model, staged, "player_id", "kept_players")
    accepted("stg_deposits", "(SELECT * FROM conv WHERE kind = 'deposit')", "currency", ACCEPTED_CURRENCIES)
    rel("stg_deposits", "(SELECT * FROM conv WHERE kind = 'deposit')", "provider_id", "providers_map")
    rel("stg_games", "(SELECT * FROM conv WHERE kind = 'bet')", "game_id", "games_map")
    for c in ("month", "country", *TOTAL_COLUMNS):
        not_null("monthly_summary", "summary", c)
    accepted("monthly_summary", "summary", "country", ACCEPTED_COUNTRIES)
    for c in TOTAL_COLUMNS:
        add("monthly_summary", c, "non_negative", f"SELECT count(*) FROM summary WHERE {c} < 0")
    add("monthly_summary", "month,country", "unique_grain",
        "SELECT count(*) FROM (SELECT 1 FROM summary GROUP BY month, country HAVING count(*) > 1)")
    body = "\nUNION ALL ".join(rows)
    return (f"WITH {summary_ctes()},\nsuite AS ({body})\n"
            "SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM suite")


RUN_CHECKS_SQL = _suite_sql()
