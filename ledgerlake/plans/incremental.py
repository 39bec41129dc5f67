"""Incremental upkeep of the monthly summary.

Given the kept rows already stored and a new delivery, ``summary_deltas``
finds what the delivery changes in the summary without recomputing it:

* new kept rows: the delivery's first offer per key whose key is not stored
  (an anti-join on the key);
* stored transactions whose as-of rate changes: a new rate dated d changes
  the as-of rate of its currency's days from d up to the next known rate;
  these days form a small table (currencies x days) that is broadcast after
  a size check and equi-joined with the stored transactions, which are not
  shuffled for it;
* stored transactions of newly delivered players, which join the summary
  for the first time.

Per-row USD amounts are recomputed only for these transactions, and their
changes are pre-aggregated per player and month before the player join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import month_start, usd_amount
from ledgerlake.operators.asof import SeriesSpan, asof_join
from ledgerlake.operators.dedup import insert_if_absent
from ledgerlake.operators.sizing import broadcast_if_small
from ledgerlake.plans.marts import KINDS, finish_measures
from ledgerlake.plans.staging import KIND_TABLE
from ledgerlake.schemas import OFFERED_TABLES, SPECS
from ledgerlake.sources.mart_store import VersionedMart
from ledgerlake.sources.tables import Ledger

_MEASURES = [f"_{plural}_{m}" for _, plural in KINDS for m in ("usd", "cnt")]


def new_kept_rows(stored: Ledger, delivery: Ledger) -> dict[str, DataFrame]:
    """Per offered table, the delivery's rows an insert-if-absent load adds to ``stored``."""
    return {t: insert_if_absent(stored.table(t), delivery.table(t), SPECS[t].key) for t in OFFERED_TABLES}


def _transactions(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for kind, (table, date_col) in KIND_TABLE.items():
        parts.append(tables[table].select(F.lit(kind).alias("kind"), "player_id",
                                          F.col(date_col).alias("txn_date"), "amount", "currency"))
    return reduce(DataFrame.unionByName, parts)


def rate_spans(old_rates: DataFrame, new_rates: DataFrame) -> tuple[SeriesSpan, SeriesSpan, bool]:
    """The ``series_span`` of the stored rates and of stored plus new rates, from one small
    aggregate (one row per currency and side), and whether any new rate exists."""
    sides = old_rates.select("currency", "date", F.lit(False).alias("is_new")).unionByName(
        new_rates.select("currency", "date", F.lit(True).alias("is_new")))
    bounds = sides.where(F.col("date").isNotNull()).groupBy("currency", "is_new").agg(
        F.min("date").alias("lo"), F.max("date").alias("hi")).collect()

    def span(rows) -> SeriesSpan:
        if not rows:
            return SeriesSpan(0, None, 0)
        lo = {}
        for r in rows:
            lo[r["currency"]] = min(lo.get(r["currency"], r["lo"]), r["lo"])
        last = max(r["hi"] for r in rows)
        return SeriesSpan(len(lo), last, sum((last - d).days + 1 for d in lo.values()))

    return span([r for r in bounds if not r["is_new"]]), span(bounds), any(r["is_new"] for r in bounds)


def changed_rate_days(old_rates: DataFrame, new_rates: DataFrame, last) -> DataFrame:
    """(currency, day) whose as-of rate differs once ``new_rates`` join ``old_rates``.

    ``last`` is the last rate date of both together; days after it are looked
    up on it, as the as-of join does.
    """
    both = old_rates.select("date", "currency", F.lit(False).alias("is_new")).unionByName(
        new_rates.select("date", "currency", F.lit(True).alias("is_new")))
    nxt = F.lead("date").over(Window.partitionBy("currency").orderBy("date"))
    windows = both.withColumn("_next", nxt).where("is_new").select(
        "currency", F.col("date").alias("start"), F.coalesce(F.date_sub("_next", 1), F.lit(last)).alias("end"))
    return windows.select("currency", F.explode(F.sequence("start", "end")).alias("day"))


def _per_player(rows: DataFrame) -> DataFrame:
    kind = F.col("kind")
    aggs = []
    for k, plural in KINDS:
        aggs.append(F.sum(F.when(kind == k, F.col("dusd"))).alias(f"_{plural}_usd"))
        aggs.append(F.sum(F.when(kind == k, F.col("dcnt"))).alias(f"_{plural}_cnt"))
    return rows.groupBy("player_id", "month").agg(*aggs)


def summary_deltas(stored: Ledger, delivery: Ledger) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Per (month, country), what ``delivery`` adds to each summary measure.

    ``stored`` holds kept rows only. Returns (deltas, new kept rows per table);
    deltas has month, country and ``_<kind>_usd`` / ``_<kind>_cnt``.
    """
    new = new_kept_rows(stored, delivery)
    return deltas_of_new_rows(stored, new), new


def deltas_of_new_rows(stored: Ledger, new: dict[str, DataFrame]) -> DataFrame:
    """Per (month, country), what adding the kept rows ``new`` (per offered table, keys not
    in ``stored``) changes in each summary measure."""
    old_rates = stored.currency_rates.select("date", "currency", "rate_to_usd")
    new_rates = new["currency_rates"].select("date", "currency", "rate_to_usd")
    all_rates = old_rates.unionByName(new_rates)
    old_txn = _transactions({t: stored.table(t) for t in OFFERED_TABLES}).where(F.col("player_id").isNotNull())
    new_txn = _transactions(new).where(F.col("player_id").isNotNull())
    new_players = new["players"].select("id", "country")
    all_players = stored.players.select("id", "country").unionByName(new_players)

    old_span, all_span, has_new_rates = rate_spans(old_rates, new_rates)
    spans = {"old": old_span, "new": all_span}

    def converted(txns: DataFrame, rates: DataFrame, name: str) -> DataFrame:
        out = asof_join(txns, rates, ["currency"], "txn_date", "date", ["rate_to_usd"], date_col=f"_{name}_date",
                        span=spans[name])
        return out.withColumn(f"_{name}", F.coalesce(usd_amount("amount", "rate_to_usd"), F.lit(0))).drop(
            "rate_to_usd", f"_{name}_date")

    parts = []
    last = all_span.last_date
    if has_new_rates:
        # The changed days are a subset of the daily fill of all rates, whose size is known.
        days = changed_rate_days(old_rates, new_rates, last)
        n_days = all_span.filled_rows
        lookup = F.when(F.col("txn_date").isNotNull(), F.least(F.col("txn_date"), F.lit(last)))
        keyed = old_txn.withColumn("_lookup", lookup)
        hit_days = broadcast_if_small(days.withColumnRenamed("currency", "_cur"), n_days)
        rate_hit = keyed.join(hit_days, (keyed["currency"] == hit_days["_cur"]) & (keyed["_lookup"] == hit_days["day"]),
                              "left_semi").drop("_lookup")
        rate_only = rate_hit.join(new_players.select(F.col("id").alias("player_id")), "player_id", "left_anti")
        both = converted(converted(rate_only, old_rates, "old"), all_rates, "new")
        parts.append(both.select("kind", "player_id", "txn_date", (F.col("_new") - F.col("_old")).alias("dusd"),
                                 F.lit(0).alias("dcnt")))
    player_hit = old_txn.join(new_players.select(F.col("id").alias("player_id")), "player_id", "left_semi")
    for added in (player_hit, new_txn):
        conv = converted(added, all_rates, "new")
        parts.append(conv.select("kind", "player_id", "txn_date", F.col("_new").alias("dusd"),
                                 F.lit(1).alias("dcnt")))
    rows = reduce(DataFrame.unionByName, parts).withColumn("month", month_start("txn_date"))
    joined = _per_player(rows).join(all_players.withColumnRenamed("id", "player_id"), "player_id", "inner")
    deltas = joined.groupBy("month", "country").agg(*[F.sum(c).alias(c) for c in _MEASURES])
    nonzero = reduce(lambda a, b: a | b, [F.coalesce(F.col(c), F.lit(0)) != 0 for c in _MEASURES])
    return deltas.where(nonzero)


def apply_deltas(store: VersionedMart, deltas: DataFrame, version: str, committed=None) -> DataFrame:
    """Write ``version`` of the stored summary: changed cells as stored before it plus deltas.

    Only versions before ``version`` (and in ``committed``, when given) form
    the base, so rewriting a version after an interruption gives the same rows.
    Returns the rows written.
    """
    base = store.current(before=version, committed=committed)
    cur = base.select(F.col("month").alias("_m"), F.col("country").alias("_c"),
                      *[F.col(f"total_{p}_usd").alias(f"_s_{p}_usd") for _, p in KINDS],
                      *[F.col(f"{p}_cnt").alias(f"_s_{p}_cnt") for _, p in KINDS])
    joined = deltas.join(cur, (deltas["month"] == cur["_m"]) & deltas["country"].eqNullSafe(cur["_c"]), "left")
    merged = joined.select("month", "country", *[
        (F.coalesce(F.col(f"_s{c}"), F.lit(0)) + F.coalesce(F.col(c), F.lit(0))).alias(c) for c in _MEASURES])
    store.append(finish_measures(merged, ["month", "country"]), version)
    return store.log().where(F.col("_version") == version).drop("_version")
