"""The raw tables get more buckets for more rows, so that no bucket outgrows a task."""

from __future__ import annotations

import re

import pytest

from ledger_rows import golden
from ledgerlake import jobs
from ledgerlake.plans.sql_models import publish_sql_views
from ledgerlake.sources import raw_tables


def test_buckets_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(raw_tables, "ROWS_PER_BUCKET", 2)
    monkeypatch.setattr(raw_tables, "LEAST_BUCKETS", 1)
    offers = golden(spark)
    raw = jobs._raw_tables(spark, "test-buckets", offers).create()
    buckets = spark.sql(f"DESCRIBE EXTENDED {raw.database}.deposits_rows").where("col_name = 'Num Buckets'").first()
    assert buckets.data_type == "4"  # seven deposits
    raw.store("kept", offers)
    assert raw.table("deposits").count() == 7


def test_the_summary_is_summed_in_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(raw_tables, "ROWS_PER_BUCKET", 1)
    monkeypatch.setattr(raw_tables, "LEAST_BUCKETS", 1)
    offers = golden(spark)
    raw = jobs._raw_tables(spark, "test-tasks", offers).create()
    raw.store_first("kept", offers)
    publish_sql_views(spark, raw.database, raw.tasks)
    plan = raw.table("monthly_summary")._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\(player_id#\d+L?, month#\d+, (\d+)\)", plan)
    assert {int(n) for n in dealt} == {sum(offers.table(t).count() for t in ("deposits", "withdrawals", "games"))}
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [jobs.recall_delivery, jobs.build_models])
def test_offered_rows_are_dealt_into_buckets_before_they_are_sorted(spark, tmp_path, monkeypatch, job):
    for name, rows in golden(spark).items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    plans, write = {}, raw_tables.RawTables.write

    def seen(self, load, name, new):
        plans.setdefault(name, new._jdf.queryExecution().executedPlan().toString())
        return write(self, load, name, new)

    monkeypatch.setattr(raw_tables.RawTables, "write", seen)
    job(spark, str(tmp_path))
    above, below = plans["games"].split("Exchange hashpartitioning")
    assert "SortAggregate" in above and "SortAggregate" not in below
