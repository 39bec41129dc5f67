"""The monthly job from its CSV files: typed, loaded into the named raw tables, modelled, checked and reported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlake.operators.quality import missing_key_counts
from ledgerlake.plans.checks import check_models
from ledgerlake.plans.pipeline import write_reports
from ledgerlake.plans.sql_models import publish_sql_views
from ledgerlake.schemas import LOAD_ORDER, SPECS
from ledgerlake.sources.csv import LINE_PLACE, typed_ingest
from ledgerlake.sources.raw_tables import RawTables, at_once
from ledgerlake.sources.report_store import ReportStore


class RejectedLoad(ValueError):
    """A delivery that breaks a load rule; nothing of it is stored."""


def typed_delivery(raw: RawTables, folder: str, load: str, multi_line: bool = False) -> dict[str, tuple[DataFrame, int]]:
    """The typed lines of ``<folder>/<table>.csv`` and their number, per table, parsed once and written beside the raw tables.

    Fails on a line with a wrong number of fields, a number or date that does not parse, or a text beyond its limit.
    """
    def parse(name: str) -> tuple[DataFrame, dict]:
        spec, seen = SPECS[name], Observation()
        lines = typed_ingest(raw.spark, f"{folder.rstrip('/')}/{name}.csv", name, multi_line, with_place=True)
        rules = {"not a number or date": ~F.col("ok"), **{f"{c} too long": F.char_length(c) > n for c, n in spec.limits.items()}}
        target = f"{raw.location}/delivered/{load}/{name}"
        lines.observe(seen, *[F.count_if(broken).alias(rule) for rule, broken in rules.items()], F.count("*").alias("lines")).drop("ok").write.parquet(target)
        return raw.spark.read.parquet(target), seen.get

    parsed = at_once(parse, SPECS)
    lines = {name: (rows, seen.pop("lines")) for name, (rows, seen) in parsed.items()}
    broken = [f"{name}: {n} lines {rule}" for name, (_, seen) in parsed.items() for rule, n in seen.items() if n]
    if broken:
        raise RejectedLoad("; ".join(broken))
    return lines


def load_csv(raw: RawTables, folder: str, label: str, multi_line: bool = False) -> None:
    """Load seven CSV files all or nothing: per key the first line is stored, unless the key is stored already.

    ``multi_line`` allows line breaks within fields, and makes one task of each file. Every new row must name parents that are
    stored or come with it; otherwise, and on any line that ``typed_delivery`` refuses, the tables stay as they were.
    """
    load = raw.new_load(label)
    lines = typed_delivery(raw, folder, load, multi_line)
    stored = at_once(lambda name: raw.write(load, name, raw.unstored(lines[name][0], SPECS[name], LINE_PLACE)), SPECS)
    orphans = [missing_key_counts(raw.written(load, spec.name), fk.column, raw.with_load(load, fk.parent), fk.parent_column).agg(
        F.lit(f"{spec.name}.{fk.column}").alias("key"), F.sum("_rows").alias("n")) for spec in LOAD_ORDER for fk in spec.foreign_keys]
    broken = [f"{r.key}: {r.n} rows without a parent" for r in reduce(DataFrame.unionByName, orphans).where("n > 0").collect()]
    if broken:
        raise RejectedLoad("; ".join(broken))
    raw.commit(load, label, {name: {"offered": n, "stored": stored[name], "repeats": n - stored[name]} for name, (_, n) in lines.items()})


def csv_etl_run(raw: RawTables, folder: str, label: str, multi_line: bool = False) -> DataFrame:
    """Load the CSV files in ``folder``, publish the models, run the 38 checks and write both reports.

    Returns the monthly summary, read from its view. A failed check raises, and then the reports stay as they were; so does an
    empty summary. Running the same files again stores nothing new.
    """
    load_csv(raw.create(), folder, label, multi_line)
    models = {name: raw.table(name) for name in publish_sql_views(raw.spark, raw.database, raw.tasks)}
    summary = models["monthly_summary"].checkpoint()
    failed = check_models(models, summary).where("status <> 'pass'").collect()
    if failed:
        raise ValueError("reports not written, as checks fail: " + ", ".join(f"{r.model}.{r.column_name} {r.check}" for r in failed))
    write_reports(summary, ReportStore(raw.spark, f"{raw.location}/reports"))
    return models["monthly_summary"]
