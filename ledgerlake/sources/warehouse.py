"""Raw-table storage with all-or-nothing loads.

Layout under a warehouse root (a shared file-system folder)::

    <root>/raw/<table>/<load>-<attempt>/part-*.parquet   rows a load inserted
    <root>/commits/<load>-<attempt>/part-*.parquet  one record per table

A load writes its rows for every table first, parents before children, into
folders nobody reads yet, and then writes its commit record in a single file.
Readers only read folders named by a commit record, so a load is visible
entirely or not at all; a load that stopped half way leaves only unread
folders behind, and rerunning it writes a fresh attempt. Nothing is ever
deleted or overwritten.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import LOAD_ORDER, SPECS
from ledgerlake.sources.tables import Ledger, StoredLedger

COMMIT_SCHEMA = ("load string, attempt string, position int, table_name string, offered bigint, "
                 "inserted bigint, status string, folder string")


@dataclass(frozen=True)
class Commit:
    load: str
    table_name: str
    offered: int
    inserted: int
    status: str
    folder: str | None


class RawWarehouse:
    """The seven raw tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_folder(self) -> str:
        return f"{self.root}/commits"

    def commit_log(self) -> DataFrame:
        """All commit records (one row per load and table)."""
        try:
            return (self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                    .parquet(self.commits_folder))
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def commits(self) -> list[Commit]:
        """Committed loads, in commit order. The log is small: seven rows per load."""
        rows = sorted(self.commit_log().collect(), key=lambda r: (r["load"], r["position"]))
        return [Commit(r["load"], r["table_name"], r["offered"], r["inserted"], r["status"], r["folder"])
                for r in rows]

    def committed_loads(self) -> set[str]:
        return {c.load for c in self.commits()}

    def table(self, name: str, commits: list[Commit] | None = None) -> DataFrame:
        """The stored rows of a raw table: every committed, loaded folder.

        ``commits`` may pass a commit list read once for several tables.
        """
        spec = SPECS[name]
        commits = self.commits() if commits is None else commits
        folders = [c.folder for c in commits if c.table_name == name and c.status == "loaded"
                   and c.folder and c.inserted > 0]
        if not folders:
            return self.spark.createDataFrame([], spec.schema)
        return self.spark.read.schema(spec.schema).parquet(*folders)

    def ledger(self, commits: list[Commit] | None = None) -> Ledger:
        """All seven stored tables as of one read of the commit log."""
        commits = self.commits() if commits is None else commits
        return StoredLedger(**{s.name: self.table(s.name, commits) for s in LOAD_ORDER})

    def write(self, load: str, inserts: dict[str, DataFrame], offered: dict[str, DataFrame],
              status: str) -> DataFrame:
        """Write the rows of one load (parents first) and then its commit record.

        ``status`` is 'loaded' or 'rejected'; a rejected load writes no rows.
        Tables missing from ``offered`` are not part of the load. Returns the
        commit record as stored.
        """
        attempt, folders = self.write_rows(load, inserts if status == "loaded" else {})
        return self.commit(load, attempt, folders, offered, status)

    @staticmethod
    def new_attempt() -> str:
        """A label that no other load attempt has."""
        return uuid.uuid4().hex[:12]

    def write_rows(self, load: str, inserts: dict[str, DataFrame],
                   concurrent: bool = False) -> tuple[str, dict[str, str]]:
        """Write the rows of one load attempt, parents first, into folders no reader sees yet.

        Returns the attempt label and the folder per table; ``commit`` makes them
        visible. Since nothing is visible before the commit, ``concurrent`` may
        run the tables' writes as simultaneous Spark jobs instead.
        """
        attempt = self.new_attempt()
        folders = {spec.name: f"{self.root}/raw/{spec.name}/{load}-{attempt}" for spec in LOAD_ORDER
                   if spec.name in inserts}

        def write(name: str) -> None:
            inserts[name].select(*SPECS[name].column_names).write.mode("errorifexists").parquet(folders[name])

        if concurrent and len(folders) > 1:
            with ThreadPoolExecutor(max_workers=len(folders)) as pool:
                list(pool.map(write, folders))
        else:
            for name in folders:
                write(name)
        return attempt, folders

    def written_rows(self, name: str, folder: str) -> DataFrame:
        """The rows written to ``folder`` for table ``name`` (committed or not)."""
        return self.spark.read.schema(SPECS[name].schema).parquet(folder)

    def commit(self, load: str, attempt: str, folders: dict[str, str], offered: dict[str, DataFrame],
               status: str) -> DataFrame:
        """Write the commit record of a load attempt, in a single file. Returns it as stored.

        Tables missing from ``offered`` are not part of the load.
        """
        frames = []
        for pos, spec in enumerate(LOAD_ORDER, start=1):
            if spec.name not in offered:
                continue
            folder = folders.get(spec.name)
            ones = offered[spec.name].select(F.lit(1).alias("o"), F.lit(0).alias("n"))
            if folder is not None:
                written = self.written_rows(spec.name, folder)
                ones = ones.unionByName(written.select(F.lit(0).alias("o"), F.lit(1).alias("n")))
            counts = ones.agg(F.sum("o").alias("o"), F.sum("n").alias("n"))
            frames.append(counts.select(
                F.lit(load).alias("load"), F.lit(attempt).alias("attempt"), F.lit(pos).alias("position"),
                F.lit(spec.name).alias("table_name"), F.coalesce("o", F.lit(0)).cast("bigint").alias("offered"),
                F.coalesce("n", F.lit(0)).cast("bigint").alias("inserted"), F.lit(status).alias("status"),
                F.lit(folder).cast("string").alias("folder")))
        record = frames[0]
        for f in frames[1:]:
            record = record.unionByName(f)
        target = f"{self.commits_folder}/{load}-{attempt}"
        record.coalesce(1).write.mode("errorifexists").parquet(target)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(target)

    def reject_batches(self, offered: Ledger, batches: list) -> DataFrame:
        """Commit, in one record, the rejection of the runs of several batch months.

        A rejected run stores nothing, so consecutive rejections do not depend
        on each other and can be committed at once. The maps are offered whole
        in every run; the other tables offer that batch's rows.
        """
        attempt = self.new_attempt()
        months = F.array(*[F.lit(b) for b in batches])
        frames = []
        for pos, spec in enumerate(LOAD_ORDER, start=1):
            df = offered.table(spec.name)
            if spec.offered:
                per = df.where(F.col("batch_month").isin(list(batches))).groupBy("batch_month").agg(
                    F.count(F.lit(1)).alias("o"))
                every = self.spark.range(1).select(F.explode(months).alias("batch_month"))
                counts = every.join(per, "batch_month", "left")
            else:
                counts = df.agg(F.count(F.lit(1)).alias("o")).select(F.explode(months).alias("batch_month"), "o")
            frames.append(counts.select(
                F.date_format("batch_month", "yyyy-MM-dd").alias("load"), F.lit(attempt).alias("attempt"),
                F.lit(pos).alias("position"), F.lit(spec.name).alias("table_name"),
                F.coalesce(F.col("o"), F.lit(0)).cast("bigint").alias("offered"),
                F.lit(0).cast("bigint").alias("inserted"), F.lit("rejected").alias("status"),
                F.lit(None).cast("string").alias("folder")))
        record = frames[0]
        for f in frames[1:]:
            record = record.unionByName(f)
        target = f"{self.commits_folder}/rejected-{batches[0].isoformat()}-{attempt}"
        record.coalesce(1).write.mode("errorifexists").parquet(target)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(target)
