"""Monthly loads that hold rows whose parent has not arrived, and try them again in every later run.

Deliveries that have piled up are judged in one pass over each table, parents first. A row's parents decide in which run it
can be stored at the earliest, so the outcome of every run follows without repeating the runs. They are then committed one by
one: after each, the raw tables hold what that run stored, and a stopped replay goes on from the first run not committed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import anti_join, first_offered
from ledgerlake.operators.quality import written_once
from ledgerlake.plans.loading import delivered_batches
from ledgerlake.schemas import LOAD_ORDER, OFFER_ORDER, TableSpec
from ledgerlake.sources.raw_tables import SET_ASIDE, STORED, WAITING, RawTables
from ledgerlake.sources.tables import Ledger


def broken_rule(spec: TableSpec) -> Column:
    """The first not-null or length rule that a row breaks, or null."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.data_columns]
    return F.coalesce(*rules, *[F.when(F.char_length(c) > n, F.lit(f"too_long:{c}")) for c, n in spec.limits.items()])


def late_parents(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """(key, ready) for each value of ``column`` that some row names before the run that stores it; null if none does.

    Rows are counted down to one per value before they meet the parents, so a value that many rows name costs no more.
    """
    named = rows.where("reason is null").groupBy(F.col(column).alias("key")).agg(F.min("run").alias("first_named"))
    met = named.join(parents.select(F.col("id").alias("key"), F.col("load").alias("ready"), F.lit(True).alias("exists")), "key", "left")
    return met.where("exists is null or ready > first_named").select("key", "ready")


def judge_runs(raw: RawTables, spec: TableSpec, offered: DataFrame, parents: dict[str, DataFrame], target: str) -> DataFrame:
    """``offered`` (with ``run``) and the run that can store each row: ``until``, null if it breaks a rule or waits for ever."""
    ruled = offered.withColumn("reason", broken_rule(spec))
    rows, until, missing = ruled, [F.col("run")], F.lit(False)
    for i, fk in enumerate(spec.foreign_keys):
        late, _ = written_once(late_parents(ruled, fk.column, parents[fk.parent]).select(
            F.col("key").alias(f"_key{i}"), F.col("ready").alias(f"_ready{i}")), "late-parents")
        rows = rows.join(late, F.col(fk.column) == F.col(f"_key{i}"), "left")
        until.append(F.col(f"_ready{i}"))
        missing |= F.col(f"_key{i}").isNotNull() & F.col(f"_ready{i}").isNull()
    # greatest() skips the nulls of parents that are there in time
    ready = F.when(F.col("reason").isNull() & ~missing, F.greatest(F.lit(""), *until))
    rows.withColumn("until", ready).select(*spec.column_names, "is_new", "run", "reason", "until").write.parquet(target)
    return raw.spark.read.parquet(target)


def retrying_loads(raw: RawTables, ledger: Ledger) -> DataFrame:
    """Run every monthly delivery that is not committed yet. Returns all runs so far: batch_month, table_name and counts.

    A row that breaks a not-null or length rule is set aside with its reason. One that names a missing parent waits, and is
    offered again in each later run. Of the others, the first offered of a key that is not stored is stored, and the rest are
    repeats. Both maps come whole with the first run.
    """
    runs = raw.create().table("loads").where("recalled is null")
    done = {r.label: r.load for r in runs.select("label", "load").distinct().collect()}
    last = done[max(done)] if done else None
    batches = [b.isoformat() for b in delivered_batches(ledger)]
    pending = [b for b in batches if b not in done]
    if pending:
        _run_pending(raw, ledger, pending, last)
    return raw.table("loads").where("recalled is null").select(F.col("label").cast("date").alias("batch_month"), "table_name", "offered",
                                     F.col("stored").alias("inserted"), "repeats", "set_aside", "waiting")


def _run_pending(raw: RawTables, ledger: Ledger, pending: list[str], last: str | None) -> None:
    attempt = raw.new_load("").strip("-")
    stored_keys, counts = {}, {}
    before = {r.table_name: r.waiting for r in raw.table("loads").where(F.col("load") == last).collect()}
    for spec in LOAD_ORDER:
        run = F.date_format("batch_month", "yyyy-MM-dd") if spec.offered else F.lit(pending[0])
        new = ledger.table(spec.name).withColumns({"run": run, "is_new": F.lit(True)})
        new = new.where(F.col("run").isin(pending) if spec.offered else F.lit(last is None))
        held = raw.waiting(spec.name, last).withColumns({"run": F.lit(pending[0]), "is_new": F.lit(False)})
        judged = judge_runs(raw, spec, new.unionByName(held), stored_keys, f"{raw.location}/judged/{attempt}/{spec.name}")
        order = ("until", *(OFFER_ORDER if spec.offered else ()))
        ready = judged.where("until is not null").select(*spec.column_names, "until").repartition(raw.buckets[spec.name], *spec.key)
        first = anti_join(first_offered(ready, spec.key, order), raw.table(spec.name), [(k, k) for k in spec.key])
        nothing = F.lit(None).cast("string")
        outcomes = [
            first.select(*spec.column_names, nothing.alias("reason"), F.col("until").alias("run"), nothing.alias("until"), F.lit(STORED).alias("outcome")),
            judged.where("reason is not null").select(*spec.column_names, "reason", "run", "until", F.lit(SET_ASIDE).alias("outcome")),
            judged.where("reason is null and (until is null or until > run)").select(
                *spec.column_names, "reason", "run", F.concat("until", F.lit(f"-{attempt}")).alias("until"), F.lit(WAITING).alias("outcome"))]
        raw.insert(spec.name, reduce(DataFrame.unionByName, outcomes).withColumn("load", F.concat("run", F.lit(f"-{attempt}"))))
        written = raw.table(f"{spec.name}_rows").where(F.endswith("load", F.lit(attempt)) & (F.col("outcome") == STORED))
        if "id" in spec.key:
            # rows stored by earlier runs are there before any run of this pass
            stored_keys[spec.name] = raw.table(spec.name).select("id", F.lit("").alias("load")).unionByName(
                written.select("id", F.substring("load", 1, 10).alias("load")))
        counts[spec.name] = _counts(judged, written, pending, before.get(spec.name, 0))
    for b in pending:
        raw.commit(f"{b}-{attempt}", b, {name: by_run[b] for name, by_run in counts.items()})


def _counts(judged: DataFrame, written: DataFrame, pending: list[str], waiting: int) -> dict[str, dict[str, int]]:
    """Each run's counts. What is neither stored, repeated nor set aside is still waiting after it."""
    taken = judged.groupBy("run").agg(F.count_if("is_new").alias("offered"), F.count_if(F.col("reason").isNotNull()).alias("set_aside"))
    ready = judged.where("until is not null").groupBy(F.col("until").alias("run")).agg(F.count("*").alias("ready"))
    stored = written.groupBy(F.substring("load", 1, 10).alias("run")).agg(F.count("*").alias("stored"))
    found = {r.run: r for r in taken.join(ready, "run", "full").join(stored, "run", "full").na.fill(0).collect()}
    out = {}
    for b in pending:
        r = found.get(b)
        one = dict.fromkeys(("offered", "stored", "set_aside", "repeats"), 0) if r is None else {
            "offered": r.offered, "stored": r.stored, "set_aside": r.set_aside, "repeats": r.ready - r.stored}
        waiting += one["offered"] - one["stored"] - one["repeats"] - one["set_aside"]
        out[b] = one | {"waiting": waiting}
    return out
