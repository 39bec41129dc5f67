"""Seven named raw tables in one database, filled by loads that become visible all at once.

Each table is a view, such as ``<database>.deposits``, over the rows that all loads have written, and shows those of the
loads named in ``<database>.loads``. A load writes its rows first and is named last, so the seven tables change together or
not at all, in every session that reads them. A load that stops earlier leaves rows that nobody reads.

Rows are partitioned by load and bucketed by key. A later load therefore moves only what it delivers: stored rows are
neither shuffled nor de-duplicated again, as their keys are unique. Rows that a load holds back lie beside the stored ones.
A load may also recall a delivery, whose rows are then no longer shown; offer none of them again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import anti_join, first_offered
from ledgerlake.schemas import LOAD_ORDER, OFFER_ORDER, SPECS, TRANSACTION_KINDS, TableSpec
from ledgerlake.sources.tables import Ledger

STORED, SET_ASIDE, WAITING = "stored", "set_aside", "waiting"
COUNTS = ("offered", "stored", "repeats", "set_aside", "waiting")
# One task writes and one reads a bucket, so its rows should fit a task's memory several times.
ROWS_PER_BUCKET, LEAST_BUCKETS = 1_000_000, 8


def at_once(work: Callable[[str], object], names: Iterable[str]) -> dict:
    """``work`` for each name, as simultaneous Spark jobs."""
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(len(names), 1)) as pool:
        return dict(zip(names, pool.map(work, names)))


def buckets_for(expected: Ledger) -> dict[str, int]:
    """Buckets per table for about as many rows as ``expected`` has."""
    rows = at_once(lambda name: expected.table(name).count(), SPECS)
    return {name: max(LEAST_BUCKETS, -(-n // ROWS_PER_BUCKET)) for name, n in rows.items()}


class RawTables:
    """The raw tables of ``database``, whose files lie under ``location`` (a folder that the cluster shares).

    ``buckets``, one number or one per table, is fixed when the tables are created; see ``buckets_for``.
    """

    def __init__(self, spark: SparkSession, database: str, location: str, buckets: int | Mapping[str, int] = LEAST_BUCKETS):
        self.spark, self.database, self.location = spark, database, location.rstrip("/")
        self.buckets = dict.fromkeys(SPECS, buckets) if isinstance(buckets, int) else dict(buckets)

    @property
    def tasks(self) -> int:
        """Tasks for work on all transactions together, each with about as many rows as a bucket."""
        return sum(self.buckets[name] for _, name, _ in TRANSACTION_KINDS)

    def create(self) -> "RawTables":
        """Create the database and its tables when absent; existing ones keep their rows."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}/tables'")
        counts = ", ".join(f"{c} bigint" for c in COUNTS)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.database}.loads (label string, position int, table_name string, {counts}, recalled date, load string) "
                       "USING parquet PARTITIONED BY (load)")
        for spec in LOAD_ORDER:
            columns = ", ".join(f"`{c}` {t}" for c, t in spec.columns)
            names = ", ".join(f"`{c}`" for c in spec.column_names)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.database}.{spec.name}_rows ({columns}, reason string, until string, load string, outcome string) "
                f"USING parquet PARTITIONED BY (load, outcome) CLUSTERED BY ({', '.join(f'`{k}`' for k in spec.key)}) INTO {self.buckets[spec.name]} BUCKETS")
            committed = f"FROM {self.database}.{spec.name}_rows WHERE load IN (SELECT /*+ BROADCAST(loads) */ load FROM {self.database}.loads) AND outcome"
            shown = (f" AND NOT EXISTS (SELECT /*+ BROADCAST(loads) */ 1 FROM {self.database}.loads WHERE recalled = batch_month)" if spec.offered else "")
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.database}.{spec.name} AS SELECT {names} {committed} = '{STORED}'{shown}")
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.database}.{spec.name}_{SET_ASIDE} AS SELECT {names}, reason {committed} = '{SET_ASIDE}'")
        return self

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def ledger(self) -> Ledger:
        return Ledger(**{s.name: self.table(s.name) for s in LOAD_ORDER})

    def written(self, load: str, name: str, outcome: str = STORED) -> DataFrame:
        """What ``load`` has written for a table, committed or not."""
        rows = self.table(f"{name}_rows").where((F.col("load") == load) & (F.col("outcome") == outcome))
        return rows.select(*SPECS[name].column_names)

    def with_load(self, load: str, name: str) -> DataFrame:
        """The keys stored in a table once ``load`` is committed."""
        key = SPECS[name].key
        return self.table(name).select(*key).unionByName(self.written(load, name).select(*key))

    def waiting(self, name: str, last: str | None) -> DataFrame:
        """The rows that wait for a parent after the committed load ``last``.

        Each attempt notes anew what waits: from which of its loads on, and ``until`` which one.
        """
        attempt = (last or "").rsplit("-", 1)[-1]
        now = (F.col("load") <= last) & F.endswith("load", F.lit(attempt)) & (F.col("until").isNull() | (F.col("until") > last))
        return self.table(f"{name}_rows").where((F.col("outcome") == WAITING) & now).select(*SPECS[name].column_names)

    def new_load(self, label: str) -> str:
        """A name that no other attempt to load ``label`` has."""
        return f"{label}-{uuid.uuid4().hex[:12]}"

    def first(self, rows: DataFrame, spec: TableSpec, order: Sequence[str] = OFFER_ORDER) -> DataFrame:
        """The first of ``rows`` by ``order`` for each key, dealt into buckets before they are sorted.

        A task then sorts a bucket, whose size is bounded, and not all that it reads of the input.
        """
        return first_offered(rows.repartition(self.buckets[spec.name], *spec.key), spec.key, order)

    def unstored(self, rows: DataFrame, spec: TableSpec, order: Sequence[str]) -> DataFrame:
        """The first of ``rows`` by ``order`` for each key that is not stored yet."""
        return anti_join(self.first(rows, spec, order), self.table(spec.name), [(k, k) for k in spec.key])

    def insert(self, name: str, rows: DataFrame) -> None:
        """Write rows that have their ``load`` and ``outcome``, and may have a ``reason`` and ``until``."""
        missing = {c: F.lit(None).cast("string") for c in ("reason", "until") if c not in rows.columns}
        rows.withColumns(missing).select(*SPECS[name].column_names, "reason", "until", "load", "outcome").write.insertInto(
            f"{self.database}.{name}_rows")

    def write(self, load: str, name: str, new: DataFrame) -> int:
        """Write the ``new`` rows of a load, which stay unseen until it is committed. Returns their number."""
        seen = Observation()
        self.insert(name, new.withColumns({"load": F.lit(load), "outcome": F.lit(STORED)}).observe(seen, F.count("*").alias("n")))
        return seen.get["n"]

    def recalled(self) -> list[dt.date]:
        """The deliveries that have been recalled."""
        return [r.recalled for r in self.table("loads").where("recalled is not null").select("recalled").distinct().collect()]

    def commit(self, load: str, label: str, counts: dict[str, dict[str, int]], recalls: dt.date | None = None) -> None:
        """Make a load visible, with its ``counts`` per table, and the delivery that it ``recalls`` invisible."""
        recalled = f"DATE '{recalls}'" if recalls else "CAST(NULL AS DATE)"
        rows = [f"('{label}', {i}, '{s.name}', {', '.join(str(counts.get(s.name, {}).get(c, 0)) for c in COUNTS)}, {recalled})" for i, s in enumerate(LOAD_ORDER, 1)]
        self.spark.sql(f"INSERT INTO {self.database}.loads PARTITION (load = '{load}') SELECT /*+ COALESCE(1) */ * FROM VALUES {', '.join(rows)}")

    def store(self, label: str, rows: Ledger) -> None:
        """Store unique, checked ``rows`` as they are."""
        self._store(label, {s.name: rows.table(s.name).repartition(self.buckets[s.name], *s.key) for s in LOAD_ORDER})

    def store_first(self, label: str, offers: Ledger) -> None:
        """Store of checked ``offers`` the first row of each key; tables that are not offered monthly are stored as they are."""
        self._store(label, {s.name: self.first(offers.table(s.name), s) if s.offered
                            else offers.table(s.name).repartition(self.buckets[s.name], *s.key) for s in LOAD_ORDER})

    def _store(self, label: str, dealt: dict[str, DataFrame]) -> None:
        load = self.new_load(label)
        stored = at_once(lambda name: self.write(load, name, dealt[name]), SPECS)
        self.commit(load, label, {name: {"offered": n, "stored": n} for name, n in stored.items()})
