"""Idempotent insert-if-absent loads of the offered tables.

Every load keeps the first offered row per key and never updates a stored
row. A load is validated as a whole before anything is written, and is
written through the warehouse's commit log, so it is stored entirely or not
at all. Rerunning a load adds nothing: every key it offers is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import insert_if_absent
from ledgerlake.plans.sql_common import kept_sql
from ledgerlake.plans.validation import LOAD_VIOLATIONS_SQL, candidates, foreign_key_orphans, row_rule_violations
from ledgerlake.plans.views import follow_load
from ledgerlake.schemas import LOAD_ORDER, MAP_TABLES, OFFERED_TABLES, SPECS
from ledgerlake.sources.tables import Ledger
from ledgerlake.sources.warehouse import RawWarehouse

REPORT_COLUMNS = ("table_name", "offered", "inserted", "status")
APPEND_CUTOFF = dt.date(2024, 12, 1)


def insert_if_absent_games(ledger: Ledger) -> DataFrame:
    """Bets an insert-if-absent load puts into an empty table: first offered row per id."""
    return insert_if_absent(None, ledger.games, SPECS["games"].key)


def insert_if_absent_rates(ledger: Ledger) -> DataFrame:
    """Rates loaded on (date, currency): the first offer wins, later corrections are ignored."""
    rates = insert_if_absent(None, ledger.currency_rates, SPECS["currency_rates"].key)
    return rates.select("date", "currency", "rate_to_usd", "batch_month", "line_no")


def insert_if_absent_players(ledger: Ledger) -> DataFrame:
    """Players loaded on id: the first offered record wins, later changes are ignored."""
    return insert_if_absent(None, ledger.players, SPECS["players"].key)


def append_new_batches(ledger: Ledger, stored_through: dt.date = APPEND_CUTOFF) -> DataFrame:
    """Deposits a later load inserts on top of those stored from batches up to ``stored_through``."""
    cutoff = F.lit(stored_through).cast("date")
    stored = insert_if_absent(None, ledger.deposits.where(F.col("batch_month") <= cutoff), ("id",))
    return insert_if_absent(stored, ledger.deposits.where(F.col("batch_month") > cutoff), ("id",))


def load(warehouse: RawWarehouse, offered: Ledger, label: str, row_rules_checked: bool = False) -> DataFrame:
    """One all-or-nothing load of ``offered`` on top of what ``warehouse`` stores.

    Validates every offered row first; on any violation the load is recorded
    as rejected and nothing is written. Each rule check stops at the first
    violation found. Published views of this warehouse show the new rows at
    once. Returns the commit record.
    """
    stored = warehouse.ledger()
    rejected = not row_rules_checked and not row_rule_violations(offered).isEmpty()
    rejected = rejected or not foreign_key_orphans(offered, stored).isEmpty()
    inserts = {}
    if not rejected:
        for spec in LOAD_ORDER:
            inserts[spec.name] = candidates(offered, spec.name, spec.column_names, stored)
    status = "rejected" if rejected else "loaded"
    record = warehouse.write(label, inserts, {s.name: offered.table(s.name) for s in LOAD_ORDER}, status)
    if not rejected:
        follow_load(warehouse)
    return record


def load_raw(spark: SparkSession, ledger: Ledger, root: str, label: str = "full") -> DataFrame:
    """Load the seven offered tables into the raw tables at ``root``, parents first.

    One row per table: table_name, offered, inserted, status ('loaded' or 'rejected').
    """
    return load(RawWarehouse(spark, root), ledger, label).orderBy("position").select(*REPORT_COLUMNS)


def reload_same_batches(spark: SparkSession, ledger: Ledger, root: str) -> DataFrame:
    """Run the same load twice, as after a retry; report the second run (it inserts nothing)."""
    warehouse = RawWarehouse(spark, root)
    load(warehouse, ledger, "first").collect()
    return load(warehouse, ledger, "second").orderBy("position").select(*REPORT_COLUMNS)


def delivered_batches(ledger: Ledger) -> list:
    """The batch months present in the offered tables, ascending (one per monthly run)."""
    months = None
    for t in OFFERED_TABLES:
        part = ledger.table(t).select("batch_month").distinct()
        months = part if months is None else months.unionByName(part)
    return [r["batch_month"] for r in months.distinct().orderBy("batch_month").collect()]


def batch_delivery(ledger: Ledger, batch) -> Ledger:
    """What the run of ``batch`` offers: both maps whole plus that batch's rows."""
    return ledger.where_offered(F.col("batch_month") == F.lit(batch).cast("date"))


def runs_breaking_row_rules(ledger: Ledger) -> set:
    """Batch months whose run offers a row breaking a not-null or length rule.

    One pass over the tables; the maps are offered whole in every run, so a
    broken map row breaks every run.
    """
    broken = row_rule_violations(ledger)
    maps_broken = not broken.where(F.col("table_name").isin(list(MAP_TABLES))).isEmpty()
    if maps_broken:
        return set(delivered_batches(ledger))
    rows = broken.where(F.col("batch_month").isNotNull()).select("batch_month").distinct().collect()
    return {r["batch_month"] for r in rows}


def monthly_batch_loads(spark: SparkSession, ledger: Ledger, root: str) -> DataFrame:
    """Replay the monthly deliveries in order, each an all-or-nothing load on what came before.

    A run already committed at ``root`` is not repeated, so a stopped replay
    resumes from its first uncommitted run. Row rules do not depend on what
    is stored, so they are checked for all runs in one pass; runs they reject
    are committed together, and only the others are validated for foreign
    keys and written, one after another. One row per (batch_month, table).
    """
    warehouse = RawWarehouse(spark, root)
    done = warehouse.committed_loads()
    broken = runs_breaking_row_rules(ledger)
    pending = []
    for batch in delivered_batches(ledger):
        label = batch.isoformat()
        if label in done:
            continue
        if batch in broken:
            pending.append(batch)
            continue
        if pending:
            warehouse.reject_batches(ledger, pending)
            pending = []
        load(warehouse, batch_delivery(ledger, batch), label, row_rules_checked=True)
    if pending:
        warehouse.reject_batches(ledger, pending)
    log = warehouse.commit_log()
    return log.select(F.col("load").cast("date").alias("batch_month"), *REPORT_COLUMNS).orderBy(
        "batch_month", "table_name")


def create_raw_tables(spark: SparkSession, offered: Ledger, root: str, namespace: str = "raw") -> DataFrame:
    """Create the raw namespace and one empty table per offered table, with exactly its
    columns and types, when absent; never drop or truncate an existing table.

    Returns the catalog's columns: table_name, column_name, position, data_type.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    rows = []
    for spec in LOAD_ORDER:
        schema = offered.table(spec.name).schema
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{spec.name} ({cols}) USING parquet "
                  f"LOCATION '{root.rstrip('/')}/{spec.name}'")
        created = spark.table(f"{namespace}.{spec.name}").schema
        rows += [(spec.name, f.name, i, f.dataType.simpleString()) for i, f in enumerate(created.fields, start=1)]
    # The catalog listing: a few dozen rows of metadata.
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


# Reference SQL (DuckDB) stating what the loads return; tests compare with it.
INSERT_IF_ABSENT_SQL = kept_sql("games")
INSERT_IF_ABSENT_COMPOSITE_SQL = (f"SELECT date, currency, rate_to_usd, batch_month, line_no "
                                  f"FROM ({kept_sql('currency_rates', 'date, currency')})")
INSERT_IF_ABSENT_PLAYERS_SQL = kept_sql("players")
APPEND_NEW_BATCHES_SQL = (f"SELECT * FROM ({kept_sql('deposits')}) "
                          f"WHERE batch_month > DATE '{APPEND_CUTOFF.isoformat()}'")


def _load_raw_sql(second_run: bool) -> str:
    counts = "\nUNION ALL ".join(
        f"SELECT {i} AS position, '{s.name}' AS table_name, (SELECT count(*) FROM {s.name}) AS offered, "
        f"(SELECT count(*) FROM ({kept_sql(s.name, ', '.join(s.key)) if s.offered else s.name})) AS kept"
        for i, s in enumerate(LOAD_ORDER, start=1))
    inserted = "0" if second_run else "CASE WHEN bad THEN 0 ELSE kept END"
    return f"""WITH counts AS ({counts}),
verdict AS (SELECT EXISTS (SELECT 1 FROM ({LOAD_VIOLATIONS_SQL})) AS bad)
SELECT table_name, CAST(offered AS BIGINT) AS offered, CAST({inserted} AS BIGINT) AS inserted,
       CASE WHEN bad THEN 'rejected' ELSE 'loaded' END AS status
FROM counts, verdict"""


LOAD_RAW_SQL = _load_raw_sql(second_run=False)
RELOAD_SAME_BATCHES_SQL = _load_raw_sql(second_run=True)

# The input tables' columns as DuckDB's catalog lists them, in Spark's type names.
CREATE_RAW_TABLES_SQL = f"""SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
  CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ({', '.join(f"'{s.name}'" for s in LOAD_ORDER)})"""
