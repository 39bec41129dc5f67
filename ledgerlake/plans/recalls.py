"""Take back a faulty monthly delivery after later ones have been loaded."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import first_offered
from ledgerlake.plans.sql_common import kept_sql
from ledgerlake.schemas import OFFERED_TABLES, SPECS
from ledgerlake.sources.raw_tables import STORED, RawTables, at_once
from ledgerlake.sources.tables import Ledger

FAULTY_DELIVERY = dt.date(2025, 3, 1)


def _same_key(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    """Both rows have the same key; a null is a key of its own, as it is when rows are loaded."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_{k}"]) for k in key])


def recall_delivery(raw: RawTables, offers: Ledger, delivery: dt.date = FAULTY_DELIVERY) -> DataFrame:
    """Leave the raw tables, and all views over them, as if ``delivery`` had never been offered. Returns ``recalled_rows``.

    Where other deliveries in ``offers`` have the key of a row that goes, the first of those rows takes its place. The rows
    are written first and one commit then changes all tables, so a recall that stops half way changes nothing and can be run
    again. A delivery that is recalled already stays so. Load rules are not judged again. Only the delivery's own keys are
    looked up among the offers; stored rows of other deliveries are not touched.
    """
    recalled = raw.recalled()
    if delivery not in recalled:
        label = f"recall-{delivery.isoformat()}"
        load = raw.new_load(label)

        def bring_back(name: str) -> int:
            key = SPECS[name].key
            gone = raw.table(name).where(F.col("batch_month") == F.lit(delivery)).select(*[F.col(k).alias(f"_{k}") for k in key])
            others = offers.table(name).where(~F.col("batch_month").isin([delivery, *recalled]))
            again = first_offered(others.join(gone, _same_key(others, gone, key), "left_semi"), key)
            return raw.write(load, name, again.repartition(raw.buckets[name], *key))

        back = at_once(bring_back, OFFERED_TABLES)
        raw.commit(load, label, {name: {"stored": n} for name, n in back.items()}, recalls=delivery)
    return recalled_rows(raw, delivery)


def recalled_rows(raw: RawTables, delivery: dt.date) -> DataFrame:
    """Per key whose stored row came from the recalled ``delivery``, the line that went and the place of the row stored instead."""
    loads = raw.table("loads").select("load", "recalled").distinct()
    parts = []
    for name in OFFERED_TABLES:
        key = SPECS[name].key
        rows = raw.table(f"{name}_rows").where(F.col("outcome") == STORED).join(F.broadcast(loads), "load")
        gone = rows.where(F.col("batch_month") == F.lit(delivery))
        back = rows.where(F.col("recalled") == F.lit(delivery)).select(
            *[F.col(k).alias(f"_{k}") for k in key], F.col("batch_month").alias("new_batch_month"), F.col("line_no").alias("new_line_no"))
        shown = [F.col(c) if c in key else F.lit(None).cast(t).alias(c) for c, t in (("id", "long"), ("date", "date"), ("currency", "string"))]
        parts.append(gone.join(back, _same_key(gone, back, key), "left").select(
            F.lit(name).alias("table_name"), *shown, F.col("line_no").alias("removed_line_no"), "new_batch_month", "new_line_no"))
    return reduce(DataFrame.unionByName, parts)


def _recalled_sql(name: str) -> str:
    key = SPECS[name].key
    shown = ", ".join(f"k.{c}" if c in key else f"CAST(NULL AS {t}) AS {c}" for c, t in (("id", "BIGINT"), ("date", "DATE"), ("currency", "VARCHAR")))
    others = kept_sql(name, ", ".join(key), f"batch_month <> DATE '{FAULTY_DELIVERY}'")
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM k.{c}" for c in key)
    return (f"SELECT '{name}' AS table_name, {shown}, k.line_no AS removed_line_no, o.batch_month AS new_batch_month, o.line_no AS new_line_no\n"
            f"FROM ({kept_sql(name, ', '.join(key))}) k LEFT JOIN ({others}) o ON {same} WHERE k.batch_month = DATE '{FAULTY_DELIVERY}'")


# Reference SQL (DuckDB) stating what the recall reports; tests compare with it.
RECALL_DELIVERY_SQL = "\nUNION ALL\n".join(_recalled_sql(name) for name in OFFERED_TABLES)
