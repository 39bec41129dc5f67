"""Delivery audits: what the first-row-wins load keeps or drops, and late deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import first_offered
from ledgerlake.plans.sql_common import kept_sql
from ledgerlake.schemas import OFFER_ORDER, OFFERED_TABLES, SPECS
from ledgerlake.sources.tables import Ledger


def _union_all(frames):
    return reduce(DataFrame.unionByName, frames)


def dedup_report(ledger: Ledger) -> DataFrame:
    """Per offered table: offered, kept, same_values and changed_values row counts.

    Offered rows are first counted per key and distinct set of values (NULL
    equal to NULL), keeping the earliest offer of each set. That aggregate
    combines map-side, so repeated copies collapse before any shuffle however
    many there are. Per key, the set holding the earliest offer is the kept
    row: its other copies are ``same_values``, every other set is
    ``changed_values``.
    """
    frames = []
    for table in OFFERED_TABLES:
        spec = SPECS[table]
        values = [c for c in spec.data_columns if c not in spec.key]
        df = ledger.table(table)
        sets = df.groupBy(*spec.key, *values).agg(
            F.count(F.lit(1)).alias("_n"), F.min(F.struct(*OFFER_ORDER)).alias("_first"))
        per_key = sets.groupBy(*spec.key).agg(
            F.min(F.struct("_first", "_n")).alias("_kept"), F.sum("_n").alias("_all"))
        frames.append(per_key.agg(
            F.sum("_all").alias("offered"),
            F.count(F.lit(1)).alias("kept"),
            F.sum(F.col("_kept._n") - 1).alias("same_values"),
            F.sum(F.col("_all") - F.col("_kept._n")).alias("changed_values"),
        ).select(F.lit(table).alias("table_name"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                                                      ("offered", "kept", "same_values", "changed_values")]))
    return _union_all(frames)


def late_arrivals(ledger: Ledger) -> DataFrame:
    """Per table and batch: offered rows and those dated before the month preceding the batch."""
    frames = []
    for table in OFFERED_TABLES:
        own = F.col(SPECS[table].own_date)
        cutoff = F.add_months(F.trunc(F.col("batch_month"), "month"), -1)
        frames.append(ledger.table(table).groupBy("batch_month").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(own < cutoff).cast("bigint").alias("late_rows"),
        ).select(F.lit(table).alias("table_name"), "batch_month", "rows", "late_rows"))
    return _union_all(frames)


def ignored_player_changes(ledger: Ledger) -> DataFrame:
    """Distinct offered player lines whose values differ from the kept (first) record.

    Lines are made distinct first (copies collapse map-side), then joined with
    the kept record of their id; NULL equals NULL in the comparison.
    """
    values = ["registration_date", "registration_type", "country"]
    lines = ledger.players.select("id", *values, *OFFER_ORDER).dropDuplicates(["id", *OFFER_ORDER])
    kept = first_offered(ledger.players.select("id", *values, *OFFER_ORDER), ("id",)).select(
        "id", *[F.col(c).alias(f"_kept_{c}") for c in values])
    joined = lines.join(kept, "id", "inner")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_kept_{c}")) for c in values])
    return joined.where(~same).select(
        "id", "batch_month", "line_no", F.col("country").alias("offered_country"),
        F.col("_kept_country").alias("kept_country"), F.col("registration_type").alias("offered_type"),
        F.col("_kept_registration_type").alias("kept_type"))


# Reference SQL (DuckDB) stating what the audits return; tests compare with it.
def _dedup_sql(table: str) -> str:
    spec = SPECS[table]
    key = ", ".join(spec.key)
    values = [c for c in spec.data_columns if c not in spec.key]
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM k.{c}" for c in values)
    on = " AND ".join(f"o.{c} = k.{c}" for c in spec.key)
    return f"""SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS offered,
  CAST(count(*) FILTER (WHERE rn = 1) AS BIGINT) AS kept,
  CAST(count(*) FILTER (WHERE rn > 1 AND same) AS BIGINT) AS same_values,
  CAST(count(*) FILTER (WHERE rn > 1 AND NOT same) AS BIGINT) AS changed_values
FROM (SELECT row_number() OVER (PARTITION BY {', '.join('o.' + c for c in spec.key)}
                                ORDER BY o.batch_month, o.line_no) AS rn, {same} AS same
      FROM {table} o JOIN ({kept_sql(table, key)}) k ON {on})"""


DEDUP_REPORT_SQL = "\nUNION ALL ".join(_dedup_sql(t) for t in OFFERED_TABLES)

LATE_ARRIVALS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, batch_month, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {SPECS[t].own_date} < "
    f"CAST(date_trunc('month', batch_month) - INTERVAL 1 MONTH AS DATE)) AS BIGINT) AS late_rows "
    f"FROM {t} GROUP BY batch_month" for t in OFFERED_TABLES)

IGNORED_PLAYER_CHANGES_SQL = f"""WITH kept AS ({kept_sql('players')}),
lines AS (SELECT DISTINCT id, registration_date, registration_type, country, batch_month, line_no FROM players)
SELECT l.id, l.batch_month, l.line_no, l.country AS offered_country, k.country AS kept_country,
       l.registration_type AS offered_type, k.registration_type AS kept_type
FROM lines l JOIN kept k ON l.id = k.id
WHERE l.registration_date IS DISTINCT FROM k.registration_date
   OR l.registration_type IS DISTINCT FROM k.registration_type OR l.country IS DISTINCT FROM k.country"""
