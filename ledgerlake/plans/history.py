"""The monthly summary through time: as of a delivery, and what each run restates.

A run happens after every delivery (batch month). Because a load keeps the
first offered row per key and the first offer has the smallest batch month,
the summary after run B is the summary of all rows delivered up to B. It
changes between runs when late transactions or players arrive, or when a
late rate changes the as-of rate of transactions already counted.

Instead of recomputing the mart once per run, ``cell_events`` makes one pass
over the kept transactions and emits, per (month, country), the change each
run brings: a transaction is counted from the run where both it and its
player are present, and its USD amount follows the versions of its as-of
rate. The versions come from a small table, one row per currency, day and
change of rate across runs, which is broadcast after a size check. Summing
events up to a run gives that run's summary for every run at once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.money import USD_TOTAL, month_start, usd_amount
from ledgerlake.operators.asof import daily_fill, series_span
from ledgerlake.operators.dedup import first_offered
from ledgerlake.operators.sizing import broadcast_if_small
from ledgerlake.plans.marts import KINDS, finish_measures, monthly_summary
from ledgerlake.plans.staging import kept_transactions
from ledgerlake.plans.sql_common import USD_CENTS_SQL, kept_ctes, measures_sql, summary_ctes
from ledgerlake.plans.incremental import apply_deltas, summary_deltas
from ledgerlake.schemas import OFFER_ORDER, OFFERED_TABLES, SPECS
from ledgerlake.sources.mart_store import VersionedMart, new_version
from ledgerlake.sources.tables import Ledger

AS_OF_BATCH = dt.date(2025, 1, 1)
REFRESH_FROM_BATCH = dt.date(2025, 6, 1)
_EVENT_MEASURES = [f"_{plural}_{m}" for _, plural in KINDS for m in ("usd", "cnt")]


def summary_as_of_batch(ledger: Ledger, as_of_batch: dt.date = AS_OF_BATCH) -> DataFrame:
    """The monthly summary using only rows delivered in batches up to ``as_of_batch``."""
    return monthly_summary(ledger.delivered_by(as_of_batch))


def runs(ledger: Ledger) -> DataFrame:
    """run (a batch month present in any offered table) and prev_run, one row per run."""
    months = reduce(DataFrame.unionByName,
                    [ledger.table(t).select(F.col("batch_month").alias("run")).distinct() for t in OFFERED_TABLES])
    months = months.distinct()
    # One row per delivered month: a small, bounded table ordered as a whole.
    return months.select("run", F.lag("run").over(Window.orderBy("run")).alias("prev_run"))


def run_list(ledger: Ledger) -> list[dt.date]:
    """The runs, ascending (one per delivered month; bounded by the calendar)."""
    return [r["run"] for r in runs(ledger).orderBy("run").collect()]


def rate_versions(ledger: Ledger, run_months: list[dt.date]):
    """Per currency and day, each as-of rate in force from run ``from_b`` until ``to_b``.

    Columns: currency, day, from_b, to_b (NULL: still in force), rate_to_usd,
    first_version. Returns (versions, last rate date, row count).
    """
    rates = first_offered(ledger.currency_rates.select("date", "currency", "rate_to_usd", *OFFER_ORDER),
                          ("date", "currency"))
    span = series_span(rates, ["currency"], "date")
    if span.last_date is None or not run_months:
        return None, None, 0
    known_by = F.filter(F.array(*[F.lit(r) for r in run_months]), lambda r: r >= F.col("batch_month"))
    known = rates.select("date", "currency", "rate_to_usd", F.explode(known_by).alias("as_of"))
    fill = daily_fill(known, ["as_of", "currency"], "date", ["rate_to_usd"], span.last_date)
    w = Window.partitionBy("currency", "day").orderBy("as_of")
    changes = fill.withColumn("_prev", F.lag("rate_date").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("rate_date")))
    versions = changes.select(
        "currency", "day", F.col("as_of").alias("from_b"), F.lead("as_of").over(w).alias("to_b"),
        "rate_to_usd", (F.row_number().over(w) == 1).alias("first_version"))
    versions = versions.checkpoint()  # counted here and joined later
    n = versions.count()
    return versions, span.last_date, n


def cell_events(ledger: Ledger, run_months: list[dt.date] | None = None) -> DataFrame:
    """Per (month, country, batch): what run ``batch`` adds to each summary measure.

    Columns: month, country, batch and ``_<kind>_usd`` / ``_<kind>_cnt``
    deltas for deposits, withdrawals and bets.
    """
    run_months = run_list(ledger) if run_months is None else run_months
    versions, last_date, n_versions = rate_versions(ledger, run_months)
    txns = kept_transactions(ledger, columns=("id", "player_id", "txn_date", "amount", "currency"),
                             with_batch=True).where(F.col("player_id").isNotNull())
    if versions is None:
        joined = txns.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                    (("from_b", "date"), ("to_b", "date"), ("rate_to_usd", "decimal(18,6)"),
                                     ("first_version", "boolean"))])
    else:
        v = broadcast_if_small(versions, n_versions)
        lookup = F.when(F.col("txn_date").isNotNull(), F.least(F.col("txn_date"), F.lit(last_date)))
        keyed = txns.withColumn("_lookup", lookup)
        # A version that ends by the transaction's delivery never applies to it, so it is left out of the
        # match; the last version of a day has no end, so every matched transaction keeps one.
        applies = v["to_b"].isNull() | (v["to_b"] > keyed["kept_batch"])
        joined = keyed.join(v, (keyed["currency"] == v["currency"]) & (keyed["_lookup"] == v["day"]) & applies, "left").select(
            keyed["kind"], keyed["player_id"], keyed["txn_date"], keyed["amount"], keyed["kept_batch"],
            v["from_b"], v["to_b"], v["rate_to_usd"], v["first_version"])

    # A transaction is counted once: on the version in force at its delivery, or on its first version
    # when none was yet.
    counted = F.coalesce(F.col("first_version") | (F.col("from_b") <= F.col("kept_batch")), F.lit(True))
    # Pre-aggregate per player before the player join (map-side combine absorbs heavy players).
    pre = joined.groupBy("player_id", month_start("txn_date").alias("month"), "kind", "kept_batch", "from_b",
                         "to_b").agg(
        F.sum(usd_amount("amount", "rate_to_usd")).alias("usd"),
        F.count_if(counted).alias("n"))
    players = first_offered(ledger.players.select("id", "country", *OFFER_ORDER), ("id",)).select(
        F.col("id").alias("player_id"), "country", F.col("batch_month").alias("player_batch"))
    cells = pre.join(players, "player_id", "inner")

    start = F.greatest("kept_batch", "player_batch")
    eff_from = F.greatest(start, F.col("from_b"))
    live = F.col("to_b").isNull() | (eff_from < F.col("to_b"))
    zero = F.lit(0).cast("decimal(38,2)")
    events = F.array_compact(F.array(
        F.when(F.col("n") > 0, F.struct(start.alias("batch"), zero.alias("dusd"), F.col("n").alias("dn"))),
        F.when(live & F.col("usd").isNotNull(),
               F.struct(eff_from.alias("batch"), F.col("usd").cast("decimal(38,2)").alias("dusd"),
                        F.lit(0).cast("bigint").alias("dn"))),
        F.when(live & F.col("to_b").isNotNull() & F.col("usd").isNotNull(),
               F.struct(F.col("to_b").alias("batch"), (-F.col("usd")).cast("decimal(38,2)").alias("dusd"),
                        F.lit(0).cast("bigint").alias("dn"))),
    ))
    exploded = cells.select("month", "country", "kind", F.explode(events).alias("e")).select(
        "month", "country", "kind", "e.batch", "e.dusd", "e.dn")
    aggs = []
    for kind, plural in KINDS:
        aggs.append(F.sum(F.when(F.col("kind") == kind, F.col("dusd"))).alias(f"_{plural}_usd"))
        aggs.append(F.sum(F.when(F.col("kind") == kind, F.col("dn"))).alias(f"_{plural}_cnt"))
    out = exploded.groupBy("month", "country", "batch").agg(*aggs)
    return out.select("month", "country", "batch", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                                      for c in _EVENT_MEASURES])


def _nonzero(cols) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c) != 0 for c in cols])


def cumulate(events: DataFrame) -> DataFrame:
    """Running measures per cell after each event batch, plus the value before it.

    Adds ``cum_<m>`` for every measure and ``rows_before`` (transactions
    counted before the batch). Cells are (month, country); each holds at most
    one row per run, so no window partition grows with the data.
    """
    w = Window.partitionBy("month", "country").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    cnt = sum(F.col(f"_{p}_cnt") for _, p in KINDS)
    out = events.select("*", *[F.sum(c).over(w).alias(f"cum{c}") for c in _EVENT_MEASURES],
                        F.sum(cnt).over(w).alias("_rows_after"))
    return out.withColumn("rows_before", F.col("_rows_after") - cnt)


def restated_cells(ledger: Ledger) -> DataFrame:
    """For each run after the first: the closed (month, country) cells it adds or changes.

    A cell is closed at run B when its month is before the previous run P.
    Columns: batch_month, month, country, change ('new' or 'changed'),
    net_usd_before (NULL for 'new'), net_usd_after.
    """
    run_months = run_list(ledger)
    events = cumulate(cell_events(ledger, run_months)).where(_nonzero(_EVENT_MEASURES))
    run_table = runs(ledger).where(F.col("prev_run").isNotNull())
    joined = events.join(F.broadcast(run_table), events["batch"] == run_table["run"], "inner")
    closed = joined.where(F.col("month") < F.col("prev_run"))
    net_after = (F.col("cum_deposits_usd") - F.col("cum_withdrawals_usd")).cast(USD_TOTAL)
    net_before = (net_after - (F.col("_deposits_usd") - F.col("_withdrawals_usd"))).cast(USD_TOTAL)
    is_new = F.col("rows_before") == 0
    return closed.select(
        F.col("batch").alias("batch_month"), "month", "country",
        F.when(is_new, F.lit("new")).otherwise(F.lit("changed")).alias("change"),
        F.when(is_new, F.lit(None).cast(USD_TOTAL)).otherwise(net_before).alias("net_usd_before"),
        net_after.alias("net_usd_after"))


def summary_from_events(events: DataFrame, through=None) -> DataFrame:
    """The summary as of run ``through`` (all runs when None) from cell events."""
    if through is not None:
        events = events.where(F.col("batch") <= F.lit(through).cast("date"))
    sums = events.groupBy("month", "country").agg(*[F.sum(c).alias(c) for c in _EVENT_MEASURES])
    present = sum(F.col(f"_{p}_cnt") for _, p in KINDS) > 0
    return finish_measures(sums.where(present), ["month", "country"])


SUMMARY_SCHEMA = ("month date, country string, total_deposits_usd decimal(38,2), "
                  "total_withdrawals_usd decimal(38,2), total_bets_usd decimal(38,2), net_usd decimal(38,2), "
                  "deposits_cnt bigint, withdrawals_cnt bigint, bets_cnt bigint")


def summary_store(spark, root: str) -> VersionedMart:
    """The stored monthly summary at ``root`` (an append-only log of row versions)."""
    return VersionedMart(spark, root, T.StructType.fromDDL(SUMMARY_SCHEMA), ("month", "country"))


def incremental_summary_refresh(spark, ledger: Ledger, root: str,
                                stored_batch: dt.date = REFRESH_FROM_BATCH) -> DataFrame:
    """Store the summary as of ``stored_batch`` at ``root``, then refresh it with all later
    deliveries by merging only the cells they change. Returns the refreshed stored mart.

    The kept rows as of ``stored_batch`` stand for the stored raw tables.
    """
    store = summary_store(spark, root)
    store.append(summary_as_of_batch(ledger, stored_batch))
    earlier = ledger.delivered_by(stored_batch)
    stored = replace(earlier, **{t: first_offered(earlier.table(t), SPECS[t].key) for t in OFFERED_TABLES})
    later = ledger.where_offered(F.col("batch_month") > F.lit(stored_batch).cast("date"))
    deltas, _ = summary_deltas(stored, later)
    apply_deltas(store, deltas, new_version())
    return store.current()


# Reference SQL (DuckDB) stating what the history queries return; tests compare with it.
SUMMARY_AS_OF_BATCH_SQL = (f"WITH {summary_ctes(f'batch_month <= DATE {AS_OF_BATCH.isoformat()!r}')}\n"
                           "SELECT * FROM summary")


def _restated_cells_sql() -> str:
    runs = " UNION ".join(f"SELECT batch_month AS run FROM {t}" for t in OFFERED_TABLES)
    measures = ("total_deposits_usd", "total_withdrawals_usd", "total_bets_usd", "net_usd", "deposits_cnt",
                "withdrawals_cnt", "bets_cnt")
    differs = " OR ".join(f"a.{m} IS DISTINCT FROM b.{m}" for m in measures)
    return f"""WITH {kept_ctes()},
runs AS (SELECT run, lag(run) OVER (ORDER BY run) AS prev FROM ({runs})),
txn AS (
  SELECT 'deposit' AS kind, player_id, deposit_date AS txn_date, amount, currency, batch_month AS kb FROM kept_deposits
  UNION ALL SELECT 'withdrawal', player_id, withdrawal_date, amount, currency, batch_month FROM kept_withdrawals
  UNION ALL SELECT 'bet', player_id, game_date, amount, currency, batch_month FROM kept_games),
txn_runs AS (SELECT r.run, t.* FROM txn t JOIN runs r ON t.kb <= r.run),
rate_runs AS (SELECT r.run, k.date, k.currency, k.rate_to_usd FROM kept_rates k JOIN runs r ON k.batch_month <= r.run),
conv AS (
  SELECT t.run, t.kind, t.player_id, t.txn_date, {USD_CENTS_SQL} AS amount_usd
  FROM txn_runs t ASOF LEFT JOIN rate_runs r ON t.run = r.run AND t.currency = r.currency AND t.txn_date >= r.date),
joined AS (
  SELECT c.run, c.kind, CAST(date_trunc('month', c.txn_date) AS DATE) AS month, p.country, c.amount_usd
  FROM conv c JOIN kept_players p ON p.id = c.player_id AND p.batch_month <= c.run),
s AS (SELECT run, month, country, {measures_sql()} FROM joined GROUP BY run, month, country)
SELECT b.run AS batch_month, b.month, b.country,
       CASE WHEN a.month IS NULL THEN 'new' ELSE 'changed' END AS change,
       a.net_usd AS net_usd_before, b.net_usd AS net_usd_after
FROM s b JOIN runs r ON b.run = r.run AND r.prev IS NOT NULL
LEFT JOIN s a ON a.run = r.prev AND a.month = b.month AND a.country IS NOT DISTINCT FROM b.country
WHERE b.month < r.prev AND (a.month IS NULL OR {differs})"""


RESTATED_CELLS_SQL = _restated_cells_sql()
