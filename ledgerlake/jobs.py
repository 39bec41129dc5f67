"""Ready-to-run jobs: each takes a session and the folder holding the offered
tables (``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that store tables (loads, reports, refreshes) write under a fresh folder
inside the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import (
    affordability,
    audits,
    checks,
    churn,
    corrections,
    drift,
    funding,
    history,
    loading,
    marts,
    pipeline,
    player_reviews,
    rates,
    recalls,
    related,
    reports,
    retrying,
    revaluation,
    sql_models,
    staging,
    titles,
    validation,
)
from ledgerlake.session import new_run_folder
from ledgerlake.sources.raw_tables import RawTables, buckets_for
from ledgerlake.sources.report_store import ReportStore
from ledgerlake.sources.tables import Ledger


def _ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger.from_parquet(spark, folder)


def _raw_tables(spark: SparkSession, label: str, offers: Ledger) -> RawTables:
    """Raw tables large enough for ``offers``, not created yet, in a database and a folder of their own."""
    folder = new_run_folder(spark, label)
    return RawTables(spark, folder.rsplit("/", 1)[1].replace("-", "_"), folder, buckets_for(offers))


# Marts -------------------------------------------------------------------

def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """USD deposits, withdrawals, bets, net and counts per calendar month and player country."""
    return marts.monthly_summary(_ledger(spark, folder))


def monthly_summary_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly summary split further by each transaction's own provider id."""
    return marts.monthly_summary_by_provider(_ledger(spark, folder))


def provider_card(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly summary by provider name."""
    return marts.provider_card(_ledger(spark, folder))


def monthly_summary_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly summary split further by each transaction's own currency code."""
    return marts.monthly_summary_by_currency(_ledger(spark, folder))


def player_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept player and month, the summary measures of that player's transactions."""
    return marts.player_activity(_ledger(spark, folder))


def tag_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged deposit, withdrawal and bet as kind, id, month, player_id and amount_usd."""
    return staging.tag_transactions(_ledger(spark, folder))


def union_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The tagged transactions stacked without ids; identical rows are separate payments and all stay."""
    return marts.union_transactions(_ledger(spark, folder))


def join_player_country(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged transactions with their kept player's country; transactions of unknown players drop out."""
    return marts.join_player_country(_ledger(spark, folder))


# Staging models ------------------------------------------------------------

def stg_players(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept player (first offered record), values exactly as offered."""
    return staging.stg_players(_ledger(spark, folder))


def stg_providers_map(spark: SparkSession, folder: str) -> DataFrame:
    """The providers as delivered."""
    return staging.stg_providers_map(_ledger(spark, folder))


def stg_games_map(spark: SparkSession, folder: str) -> DataFrame:
    """The game titles as delivered."""
    return staging.stg_games_map(_ledger(spark, folder))


def stg_currency_rates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept (date, currency) rate; later corrections are ignored."""
    return staging.stg_currency_rates(_ledger(spark, folder))


def stg_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Kept deposits with their as-of rate and per-row rounded USD amount."""
    return staging.stg_deposits(_ledger(spark, folder))


def stg_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Kept withdrawals with their as-of rate and per-row rounded USD amount."""
    return staging.stg_withdrawals(_ledger(spark, folder))


def stg_games(spark: SparkSession, folder: str) -> DataFrame:
    """Kept bets with their as-of rate, per-row rounded USD amount and game title."""
    return staging.stg_games(_ledger(spark, folder))


# Reports -------------------------------------------------------------------

def _summary(spark, folder):
    return marts.monthly_summary(_ledger(spark, folder))


def monthly_dynamics(spark: SparkSession, folder: str) -> DataFrame:
    """Report data: the three USD totals per month over all countries, oldest first."""
    return reports.monthly_dynamics(_summary(spark, folder))


def by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Report data: the three USD totals per known country over all months, largest deposits first."""
    return reports.by_country(_summary(spark, folder))


def country_card(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard card: deposits, withdrawals and bets per country (NULL country included)."""
    return reports.country_card(_summary(spark, folder))


def monthly_card(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard card: month and the three totals per mart row, ordered by month, not grouped."""
    return reports.monthly_card(_summary(spark, folder))


def rank_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Countries ranked by all-time USD deposits; ties share a rank."""
    return reports.rank_countries(_summary(spark, folder))


def summary_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The whole mart with its position in (month, country) order, NULL country last."""
    return reports.summary_ordered(_summary(spark, folder))


def summary_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the ordered mart."""
    return reports.summary_preview(_summary(spark, folder))


def summary_probe(spark: SparkSession, folder: str) -> DataFrame:
    """One constant row whenever the mart can be queried, even when it is empty."""
    return reports.summary_probe(_summary(spark, folder))


def require_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """The mart's row count and whether reports may be written from it."""
    return reports.require_non_empty(_summary(spark, folder))


def write_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly_dynamics and by_country as the new current reports; refuses an empty mart."""
    store = ReportStore(spark, new_run_folder(spark, "reports"))
    return pipeline.write_reports(_summary(spark, folder).checkpoint(), store)


# Checks --------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Kept players missing an id, country or tier."""
    return checks.check_not_null_players(_ledger(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids found on more than one offered row, per table."""
    return checks.check_unique_offered_ids(_ledger(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Country, tier and currency values outside their accepted lists, with counts."""
    return checks.check_accepted_values(_ledger(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Kept child rows whose non-NULL key names no parent row."""
    return checks.check_relationships(_ledger(spark, folder))


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows with a negative USD total."""
    return checks.check_non_negative(_summary(spark, folder))


def check_unique_grain(spark: SparkSession, folder: str) -> DataFrame:
    """(month, country) pairs found on more than one mart row."""
    return checks.check_unique_grain(_summary(spark, folder))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """(date, currency) pairs offered more than once in the exchange rates."""
    return checks.duplicate_rate_offers(_ledger(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Offered lines delivered more than once, the trace of a restarted export."""
    return checks.repeated_lines(_ledger(spark, folder))


def run_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The declared suite of 38 checks with failure count and status per check."""
    return checks.run_checks(_ledger(spark, folder))


# Rates ---------------------------------------------------------------------

def asof_rate_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept transaction with the latest kept rate of its currency on or before its date."""
    return rates.asof_rate_join(_ledger(spark, folder))


def latest_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency, the latest kept rate on or before the lookup cutoff day."""
    return rates.latest_rate(_ledger(spark, folder))


def effective_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency and calendar day, the rate in force (the last rate on or before the day)."""
    return rates.effective_rate_by_day(_ledger(spark, folder))


def rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of calendar days inside a currency's span without a rate of their own."""
    return rates.rate_gaps(_ledger(spark, folder))


def unconverted_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Kept transactions without a USD amount, with the reason."""
    return rates.unconverted_transactions(_ledger(spark, folder))


def unconverted_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, kind, currency and reason: kept transactions without a USD amount and their local amount."""
    return rates.unconverted_by_month(_ledger(spark, folder))


def ignored_rate_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offered rate lines the load ignores because their (date, currency) was offered earlier."""
    return rates.ignored_rate_offers(_ledger(spark, folder))


# Audits --------------------------------------------------------------------

def dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, offered rows kept, dropped as exact repeats, and dropped despite different values."""
    return audits.dedup_report(_ledger(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and delivery, the rows dated more than a month before the delivery."""
    return audits.late_arrivals(_ledger(spark, folder))


def ignored_player_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Player lines offered again with other values, which the first-offer load ignores."""
    return audits.ignored_player_changes(_ledger(spark, folder))


# History -------------------------------------------------------------------

def summary_as_of_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly summary as the run after one delivery saw it, from rows delivered by then."""
    return history.summary_as_of_batch(_ledger(spark, folder))


def restated_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly run, the closed (month, country) cells it adds or changes, with net USD before and after."""
    return history.restated_cells(_ledger(spark, folder))


def incremental_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summary as of a delivery, then refresh it with all later deliveries by merging only the
    cells they change."""
    return history.incremental_summary_refresh(spark, _ledger(spark, folder), new_run_folder(spark, "mart"))


# Load validation -----------------------------------------------------------

def load_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every offered row breaking a load rule (not-NULL, text length, foreign key), with the rule."""
    return validation.load_violations(_ledger(spark, folder))


def enforce_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count per table and required column over all offered rows."""
    return validation.enforce_not_null(_ledger(spark, folder))


def enforce_string_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Offered text values longer than their column's limit, with counts."""
    return validation.enforce_string_limits(_ledger(spark, folder))


def enforce_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Kept child rows naming a parent that the load would not hold."""
    return validation.enforce_foreign_keys(_ledger(spark, folder))


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows offered per table, repeats and re-offers included."""
    return validation.load_report(_ledger(spark, folder))


# Loads ---------------------------------------------------------------------

def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Bets an insert-if-absent load puts into an empty table: the first offered row per id."""
    return loading.insert_if_absent_games(_ledger(spark, folder))


def insert_if_absent_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Rates loaded on (date, currency): the first offer wins."""
    return loading.insert_if_absent_rates(_ledger(spark, folder))


def insert_if_absent_players(spark: SparkSession, folder: str) -> DataFrame:
    """Players loaded on id: the first offered record wins."""
    return loading.insert_if_absent_players(_ledger(spark, folder))


def append_new_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits a later load adds on top of those stored from earlier deliveries."""
    return loading.append_new_batches(_ledger(spark, folder))


def load_raw(spark: SparkSession, folder: str) -> DataFrame:
    """One all-or-nothing load of the seven tables into empty raw tables, parents first."""
    return loading.load_raw(spark, _ledger(spark, folder), new_run_folder(spark, "warehouse"))


def reload_same_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The same load run twice, as after a retry; reports the second run, which adds nothing."""
    return loading.reload_same_batches(spark, _ledger(spark, folder), new_run_folder(spark, "warehouse"))


def monthly_batch_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the monthly deliveries in order, each an all-or-nothing load on what earlier runs stored."""
    return loading.monthly_batch_loads(spark, _ledger(spark, folder), new_run_folder(spark, "warehouse"))


def create_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the raw namespace and seven empty typed tables when absent; list their columns."""
    return loading.create_raw_tables(spark, _ledger(spark, folder), new_run_folder(spark, "catalog"))


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Store the kept rows, publish the staging models and the mart as SQL views over them; row count per view."""
    offers = _ledger(spark, folder)
    raw = _raw_tables(spark, "models", offers).create()
    raw.store_first("kept", offers)
    sql_models.publish_sql_views(spark, raw.database, raw.tasks)
    return sql_models.view_sizes(spark, raw.database)


def recall_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Store the kept rows, then take back one faulty delivery; the rows that went and what is stored instead."""
    offers = _ledger(spark, folder)
    raw = _raw_tables(spark, "recall", offers).create()
    raw.store_first("kept", offers)
    sql_models.publish_sql_views(spark, raw.database, raw.tasks)
    return recalls.recall_delivery(raw, offers)


def quarantine_retry_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the monthly deliveries; rows whose parent has not arrived wait and are tried again in every later run."""
    offers = _ledger(spark, folder)
    return retrying.retrying_loads(_raw_tables(spark, "retrying", offers), offers)


def monthly_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly job: load, models, checks and reports, with a status per stage."""
    return pipeline.monthly_etl_run(spark, _ledger(spark, folder), new_run_folder(spark, "etl"))


def clean_load_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly job on the rows that keep all rules; the others are set aside with a reason and counted."""
    return pipeline.clean_load_etl_run(spark, _ledger(spark, folder), new_run_folder(spark, "clean-etl"))


# Reviews ---------------------------------------------------------------------

def churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every active player with the learned probability of stopping within a quarter."""
    return churn.churn_scores(_ledger(spark, folder))


def unplayed_cashouts(spark: SparkSession, folder: str) -> DataFrame:
    """Withdrawals by players who have placed no bet since their latest deposit."""
    return player_reviews.unplayed_cashouts(_ledger(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many players of each month of registration are active in each later month."""
    return player_reviews.cohort_retention(_ledger(spark, folder))


def fx_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """The cash held per currency at each month's end, revalued, with the exchange gain or loss."""
    return revaluation.fx_revaluation(_ledger(spark, folder))


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How far the monthly summary is off because later corrections are ignored."""
    return corrections.correction_impact(_ledger(spark, folder))


def top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten titles with the highest stakes of each month."""
    return titles.top_titles(_ledger(spark, folder))


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the amounts of each delivery lie from those of the delivery before, per table and currency."""
    return drift.delivery_drift(_ledger(spark, folder))


def cashout_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Which deposits each withdrawal pays back, oldest first, and how much of it is winnings."""
    return funding.cashout_funding(_ledger(spark, folder))


def affordability_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The days on which a player's net deposits call for an affordability check, at most one a year."""
    return affordability.affordability_checks(_ledger(spark, folder))


def related_titles(spark: SparkSession, folder: str) -> DataFrame:
    """For each title, the five others whose players overlap most with its own."""
    return related.related_titles(_ledger(spark, folder))
