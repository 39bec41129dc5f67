"""Results do not depend on how the input tables are partitioned."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace

from ledgerlake.plans import audits, marts, rates
from ledgerlake.sources.tables import Ledger


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_marts_and_audits_are_partition_independent(spark, data_root):
    lg = Ledger.from_parquet(spark, os.path.join(data_root, "odd"))
    reshuffled = replace(lg, **{name: df.repartition(7) for name, df in lg.items()})
    single = replace(lg, **{name: df.coalesce(1) for name, df in lg.items()})
    for build in (marts.monthly_summary, audits.dedup_report, rates.asof_rate_join):
        expected = _rows(build(lg))
        assert _rows(build(reshuffled)) == expected
        assert _rows(build(single)) == expected
