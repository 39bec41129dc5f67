"""The monthly job: load all-or-nothing, publish models, run the checks, write reports."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import first_offered
from ledgerlake.plans import reports
from ledgerlake.plans.checks import RUN_CHECKS_SQL, run_checks
from ledgerlake.plans.loading import load
from ledgerlake.plans.quarantine import load_good_rows
from ledgerlake.plans.reports import SUMMARY_ORDERED_SQL
from ledgerlake.plans.sql_common import summary_ctes
from ledgerlake.plans.validation import LOAD_VIOLATIONS_SQL
from ledgerlake.plans.views import MODELS, publish_warehouse
from ledgerlake.schemas import SPECS
from ledgerlake.sources.report_store import ReportStore
from ledgerlake.sources.tables import Ledger, table_scan
from ledgerlake.sources.warehouse import RawWarehouse

def stored_view(ledger: Ledger) -> Ledger:
    """What an insert-if-absent load of ``ledger`` into empty tables would store."""
    return replace(ledger, **{name: first_offered(df, SPECS[name].key) for name, df in ledger.items()
                              if SPECS[name].offered})


def write_reports(summary: DataFrame, store: ReportStore) -> DataFrame:
    """Write monthly_dynamics and by_country as the store's new current run.

    Refuses an empty mart (raises, writing nothing). Returns both datasets as
    written, tagged by report.
    """
    if summary.isEmpty():
        raise ValueError("monthly summary is empty: reports are not written")
    store.write({"monthly_dynamics": reports.monthly_dynamics(summary).drop("position"),
                 "by_country": reports.by_country(summary)})
    dyn = store.read("monthly_dynamics").select(F.lit("monthly_dynamics").alias("report"), "month",
                                                F.lit(None).cast("string").alias("country"), *reports.TOTALS)
    cty = store.read("by_country").select(F.lit("by_country").alias("report"),
                                          F.lit(None).cast("date").alias("month"), "country", *reports.TOTALS)
    return dyn.unionByName(cty)


def monthly_etl_run(spark: SparkSession, offered: Ledger, root: str, label: str = "run") -> DataFrame:
    """Load, models, checks and reports in order; one (stage, status) row per stage.

    A later stage is 'skipped' once an earlier one fails. Safe to rerun: the
    load inserts nothing already stored, and reports replace the last run.
    """
    warehouse = RawWarehouse(spark, f"{root}/warehouse")
    status = {"load": "skipped", "models": "skipped", "checks": "skipped", "reports": "skipped"}
    record = load(warehouse, offered, label).collect()
    status["load"] = "ok" if all(r["status"] == "loaded" for r in record) else "failed"
    if status["load"] == "ok":
        stored = warehouse.ledger()
        publish_warehouse(warehouse)
        status["models"] = "ok"
        summary = table_scan(spark, "monthly_summary").checkpoint()
        checks = run_checks(stored, summary, models_folder=f"{root}/models/{label}-{uuid.uuid4().hex[:12]}")
        status["checks"] = "ok" if checks.where(F.col("status") != "pass").isEmpty() else "failed"
        if status["checks"] == "ok":
            try:
                write_reports(summary, ReportStore(spark, f"{root}/reports"))
                status["reports"] = "ok"
            except ValueError:
                status["reports"] = "failed"
    rows = [(stage, status[stage]) for stage in ("load", "models", "checks", "reports")]
    return spark.createDataFrame(rows, "stage string, status string")


def clean_load_etl_run(spark: SparkSession, offered: Ledger, root: str, label: str = "run") -> DataFrame:
    """The monthly job with broken rows set aside: stage, item, outcome, row_count.

    'load' has each table's rows by outcome, 'models' each view's rows, 'checks' the number of checks passed and
    'reports' the rows written; without a pass of all checks the reports are skipped, and an empty mart fails them.
    """
    warehouse = RawWarehouse(spark, f"{root}/warehouse")
    loaded = load_good_rows(warehouse, offered, label).select(
        F.lit("load").alias("stage"), F.col("table_name").alias("item"), "outcome", "row_count")
    publish_warehouse(warehouse)
    summary = table_scan(spark, "monthly_summary").checkpoint()
    rows = [("models", v, "ok", (summary if v == "monthly_summary" else table_scan(spark, v)).count()) for v in MODELS]
    checks = run_checks(warehouse.ledger(), summary, models_folder=f"{root}/models/{label}-{uuid.uuid4().hex[:12]}")
    passed, total = checks.agg(F.count_if(F.col("status") == "pass"), F.count("*")).first()
    rows.append(("checks", "run_checks", "ok" if passed == total else "failed", passed))
    written = {"monthly_dynamics": 0, "by_country": 0}
    outcome = "skipped"
    if passed == total:
        outcome = "failed" if summary.isEmpty() else "ok"
    if outcome == "ok":
        written |= {r["report"]: r["count"] for r in write_reports(
            summary, ReportStore(spark, f"{root}/reports")).groupBy("report").count().collect()}
    rows += [("reports", report, outcome, n) for report, n in written.items()]
    return loaded.unionByName(spark.createDataFrame(rows, "stage string, item string, outcome string, row_count bigint"))


# Reference SQL (DuckDB) stating what the job returns; tests compare with it.
_MODEL_RELATIONS = {
    "stg_players": "kept_players", "stg_providers_map": "providers_map", "stg_games_map": "games_map",
    "stg_currency_rates": "kept_rates", "stg_deposits": "kept_deposits", "stg_withdrawals": "kept_withdrawals",
    "stg_games": "kept_games", "monthly_summary": "summary",
}
BUILD_MODELS_SQL = f"WITH {summary_ctes()}\n" + "\nUNION ALL ".join(
    f"SELECT '{v}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM {rel}"
    for v, rel in _MODEL_RELATIONS.items())

MONTHLY_ETL_RUN_SQL = f"""WITH verdict AS (
  SELECT EXISTS (SELECT 1 FROM ({LOAD_VIOLATIONS_SQL})) AS bad,
         EXISTS (SELECT 1 FROM ({RUN_CHECKS_SQL}) WHERE status <> 'pass') AS failing,
         EXISTS (SELECT 1 FROM ({SUMMARY_ORDERED_SQL})) AS has_rows)
SELECT 'load' AS stage, CASE WHEN bad THEN 'failed' ELSE 'ok' END AS status FROM verdict
UNION ALL SELECT 'models', CASE WHEN bad THEN 'skipped' ELSE 'ok' END FROM verdict
UNION ALL SELECT 'checks', CASE WHEN bad THEN 'skipped' WHEN failing THEN 'failed' ELSE 'ok' END FROM verdict
UNION ALL SELECT 'reports', CASE WHEN bad OR failing THEN 'skipped' WHEN has_rows THEN 'ok' ELSE 'failed' END
FROM verdict"""

WRITE_REPORTS_SQL = f"""WITH {summary_ctes()}
SELECT 'monthly_dynamics' AS report, month, CAST(NULL AS VARCHAR) AS country,
  CAST(sum(total_deposits_usd) AS DECIMAL(38,2)) AS total_deposits_usd,
  CAST(sum(total_withdrawals_usd) AS DECIMAL(38,2)) AS total_withdrawals_usd,
  CAST(sum(total_bets_usd) AS DECIMAL(38,2)) AS total_bets_usd
FROM summary GROUP BY month
UNION ALL
SELECT 'by_country', CAST(NULL AS DATE), country, CAST(sum(total_deposits_usd) AS DECIMAL(38,2)),
  CAST(sum(total_withdrawals_usd) AS DECIMAL(38,2)), CAST(sum(total_bets_usd) AS DECIMAL(38,2))
FROM summary WHERE country IS NOT NULL GROUP BY country"""
