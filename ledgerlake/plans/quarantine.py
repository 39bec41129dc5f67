"""A load that sets broken rows aside instead of rejecting the whole delivery.

Tables are judged parents first, so a row set aside takes the rows that name it along. What passes
is loaded on top of what is stored; what does not is kept with its reason beside the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import first_offered, not_stored
from ledgerlake.operators.quality import missing_key_counts, written_once
from ledgerlake.plans.staging import attach_rates
from ledgerlake.schemas import (ACCEPTED_COUNTRIES, ACCEPTED_CURRENCIES, ACCEPTED_TIERS, LOAD_ORDER, OFFER_ORDER, TRANSACTION_KINDS,
                                TableSpec)
from ledgerlake.sources.tables import Ledger
from ledgerlake.sources.warehouse import RawWarehouse

# Values that the check suite accepts; a row with another one is set aside.
ACCEPTED = {
    "players": {"country": ACCEPTED_COUNTRIES, "registration_type": ACCEPTED_TIERS},
    "currency_rates": {"currency": ACCEPTED_CURRENCIES},
    "deposits": {"currency": ACCEPTED_CURRENCIES},
}
TRANSACTION_DATES = {table: date for _, table, date in TRANSACTION_KINDS}


def judge(offered: DataFrame, spec: TableSpec, loaded: dict[str, DataFrame]) -> DataFrame:
    """``offered`` with the first ``reason`` that speaks against each row, null for a good one.

    Reasons, in order: not_null, too_long, bad_value, no_parent (no row of ``loaded`` has the key it names) and, for
    transactions, no_usd (no amount in dollars by the loaded rates, or a negative one).
    """
    rules = [(F.col(c).isNull(), "not_null") for c in spec.data_columns]
    rules += [(F.char_length(c) > n, "too_long") for c, n in spec.limits.items()]
    rules += [(~F.col(c).isin(list(values)), "bad_value") for c, values in ACCEPTED.get(spec.name, {}).items()]
    rows = offered
    for i, fk in enumerate(spec.foreign_keys):
        missing = missing_key_counts(offered, fk.column, loaded[fk.parent], fk.parent_column)
        missing, _ = written_once(missing.select(F.col("_missing").alias(f"_missing{i}")), "missing-keys")
        rows = rows.join(missing, F.col(fk.column) == F.col(f"_missing{i}"), "left")
        rules.append((F.col(f"_missing{i}").isNotNull(), "no_parent"))
    if spec.name in TRANSACTION_DATES:
        rows = attach_rates(rows.withColumn("txn_date", F.col(TRANSACTION_DATES[spec.name])), loaded["currency_rates"])
        rules.append((F.col("amount_usd").isNull() | (F.col("amount_usd") < 0), "no_usd"))
    return rows.select(*spec.column_names, F.coalesce(*[F.when(broken, F.lit(reason)) for broken, reason in rules]).alias("reason"))


def load_good_rows(warehouse: RawWarehouse, offered: Ledger, label: str) -> DataFrame:
    """Load the good rows of one delivery: table_name, outcome, row_count, adding up to the offered rows.

    Outcomes are the reasons of ``judge``, 'loaded' (the first offer of a key that is not stored yet) and 'repeat'. Rows
    set aside are written to ``quarantine_folder``. A label that is committed already stores nothing again.
    """
    spark, stored = warehouse.spark, warehouse.ledger()
    repeated = label in warehouse.committed_loads()
    loaded, folders, judged, attempt = {}, {}, {}, None
    for spec in LOAD_ORDER:
        name = spec.name
        # written once, as the counts, the quarantine and the load all read it
        target = f"{warehouse.root}/judged/{name}/{label}-{warehouse.new_attempt()}"
        judge(offered.table(name), spec, loaded).write.parquet(target)
        judged[name] = spark.read.parquet(target)
        good = judged[name].where("reason is null").drop("reason")
        order = OFFER_ORDER if spec.offered else [c for c in spec.column_names if c not in spec.key]
        new = not_stored(first_offered(good, spec.key, order), stored.table(name), spec.key)
        attempt, folder = warehouse.write_rows(label, {name: new})
        folders |= folder
        loaded[name] = stored.table(name).unionByName(warehouse.written_rows(name, folder[name]))
        if not repeated:
            judged[name].where("reason is not null").write.parquet(f"{quarantine_folder(warehouse, name)}/load={label}-{attempt}")
    record = warehouse.commit(label, attempt, folders, {s.name: offered.table(s.name) for s in LOAD_ORDER}, "loaded")
    counts = None
    for name, rows in judged.items():
        part = rows.groupBy(F.coalesce("reason", F.lit("good")).alias("outcome")).count().select(F.lit(name).alias("table_name"), "*")
        counts = part if counts is None else counts.unionByName(part)
    inserted = record.select("table_name", "inserted")
    good = counts.where("outcome = 'good'").join(inserted, "table_name")
    return (counts.where("outcome <> 'good'")
            .unionByName(good.select("table_name", F.lit("loaded").alias("outcome"), F.col("inserted").alias("count")))
            .unionByName(good.select("table_name", F.lit("repeat").alias("outcome"), (F.col("count") - F.col("inserted")).alias("count")))
            .where("count > 0").withColumnRenamed("count", "row_count"))


def quarantine_folder(warehouse: RawWarehouse, table: str) -> str:
    """Where the rows of ``table`` that were set aside lie, by load, with their ``reason``."""
    return f"{warehouse.root}/quarantine/{table}"


def set_aside_rows(warehouse: RawWarehouse, table: str) -> DataFrame:
    """The rows of ``table`` that committed loads have set aside; a load that stopped before its commit is not among them."""
    loads = [c.folder.rsplit("/", 1)[1] for c in warehouse.commits() if c.table_name == table and c.folder]
    return warehouse.spark.read.parquet(quarantine_folder(warehouse, table)).where(F.col("load").isin(loads))
