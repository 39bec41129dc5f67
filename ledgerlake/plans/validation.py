"""Load rules checked before anything is written.

A load is all-or-nothing: every offered row must have all data columns
non-NULL (an empty string is allowed) and text within its length limit, and
every kept child row must name a parent the load would hold. These
functions report the violations so a rejected load can be repaired.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import first_offered, not_stored
from ledgerlake.operators.quality import check_relationships, first_offered_orphans
from ledgerlake.plans.sql_common import kept_sql
from ledgerlake.schemas import LOAD_ORDER, OFFER_ORDER, SPECS
from ledgerlake.sources.tables import Ledger


def _union_all(frames):
    return reduce(DataFrame.unionByName, frames)


def candidates(offered: Ledger, table: str, columns, stored: Ledger | None = None) -> DataFrame:
    """Rows of ``table`` a load would insert: first offer per key, key not stored yet."""
    spec = SPECS[table]
    df = offered.table(table)
    if spec.offered:
        extra = [c for c in ("batch_month", "line_no") if c not in columns]
        df = first_offered(df.select(*columns, *extra), spec.key).select(*columns)
    else:
        df = df.select(*columns)
    if stored is None:
        return df
    return not_stored(df, stored.table(table), spec.key)


def _parent_keys(offered: Ledger, stored: Ledger | None, parent: str, column: str) -> DataFrame:
    """The keys stored after the load, some of them repeated: of each one offered, a row is stored."""
    keys = offered.table(parent).select(column)
    return keys if stored is None else keys.unionByName(stored.table(parent).select(column))


def _row_id(table: str):
    spec = SPECS[table]
    ident = F.col("id") if "id" in spec.column_names else F.lit(None).cast("bigint")
    bm = F.col("batch_month") if spec.offered else F.lit(None).cast("date")
    ln = F.col("line_no") if spec.offered else F.lit(None).cast("bigint")
    return [ident.alias("id"), bm.alias("batch_month"), ln.alias("line_no")]


def enforce_not_null(ledger: Ledger) -> DataFrame:
    """NULL count per table and data column over every offered row (zeros included)."""
    frames = []
    for spec in LOAD_ORDER:
        cols = spec.data_columns
        counts = ledger.table(spec.name).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"))
                                   for c in cols]))
        frames.append(counts.select(rows.alias("r")).select(F.lit(spec.name).alias("table_name"), "r.*"))
    return _union_all(frames)


def enforce_string_limits(ledger: Ledger) -> DataFrame:
    """Distinct offered text values longer than their column limit (code points), with counts."""
    frames = []
    for spec in LOAD_ORDER:
        for col, limit in spec.limits.items():
            long_ = ledger.table(spec.name).where(F.char_length(col) > limit)
            frames.append(long_.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(spec.name).alias("table_name"), F.lit(col).alias("column_name"), "value",
                F.char_length("value").cast("int").alias("length"), "n"))
    return _union_all(frames)


def foreign_key_orphans(ledger: Ledger, stored: Ledger | None = None) -> DataFrame:
    """Candidate child rows whose non-NULL key has no parent, over all eight keys.

    Parents are this load's candidates plus the ``stored`` rows. Columns:
    table_name, column_name, id, batch_month, line_no, value.
    """
    def orphans(use: tuple) -> DataFrame:
        spec, fk = use
        parents = _parent_keys(ledger, stored, fk.parent, fk.parent_column)
        if spec.offered:
            child = ledger.table(spec.name).select("id", fk.column, *OFFER_ORDER)
            found = first_offered_orphans(child, spec.key, fk.column, parents, fk.parent_column)
            found = found.withColumn("value", F.col(fk.column))
        else:
            found = check_relationships(ledger.table(spec.name), fk.column, parents, fk.parent_column, carry=["id"])
        if stored is not None:
            found = not_stored(found, stored.table(spec.name), spec.key)
        return found.select(F.lit(spec.name).alias("table_name"), F.lit(fk.column).alias("column_name"),
                            *_row_id(spec.name), "value")

    uses = [(spec, fk) for spec in LOAD_ORDER for fk in spec.foreign_keys]
    with ThreadPoolExecutor(max_workers=len(uses)) as pool:  # short jobs that do not depend on each other
        return _union_all(list(pool.map(orphans, uses)))


def enforce_foreign_keys(ledger: Ledger) -> DataFrame:
    """Kept child rows naming a parent the load would not hold: table_name, column_name, id, value."""
    return foreign_key_orphans(ledger).select("table_name", "column_name", "id", "value")


def row_rule_violations(ledger: Ledger) -> DataFrame:
    """Offered rows breaking a not-null or length rule: table_name, id, batch_month, line_no, rule."""
    frames = []
    for spec in LOAD_ORDER:
        df = ledger.table(spec.name)
        rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.data_columns]
        rules += [F.when(F.char_length(c) > n, F.lit(f"too_long:{c}")) for c, n in spec.limits.items()]
        broken = df.select(*_row_id(spec.name), F.explode(F.array_compact(F.array(*rules))).alias("rule"))
        frames.append(broken.select(F.lit(spec.name).alias("table_name"), "id", "batch_month", "line_no", "rule"))
    return _union_all(frames)


def load_violations(ledger: Ledger, stored: Ledger | None = None) -> DataFrame:
    """Every offered row breaking a load rule: table_name, id, batch_month, line_no, rule.

    Not-null and length rules apply to every offered row; foreign keys to the
    candidates of the load, against candidate and ``stored`` parents.
    """
    fk = foreign_key_orphans(ledger, stored).select("table_name", "id", "batch_month", "line_no",
                                            F.concat(F.lit("foreign_key:"), F.col("column_name")).alias("rule"))
    return row_rule_violations(ledger).unionByName(fk).distinct()


def load_report(ledger: Ledger) -> DataFrame:
    """Rows offered per table, every repeat and re-offer included."""
    return _union_all([ledger.table(s.name).agg(F.count(F.lit(1)).cast("bigint").alias("offered")).select(
        F.lit(s.name).alias("table_name"), "offered") for s in LOAD_ORDER])


# Reference SQL (DuckDB) stating what the load checks return; tests compare with it.
def _kept_relation(table: str) -> str:
    spec = SPECS[table]
    return f"({kept_sql(table, ', '.join(spec.key))})" if spec.offered else table


ENFORCE_NOT_NULL_SQL = "\nUNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM {s.name}"
    for s in LOAD_ORDER for c in s.data_columns)

ENFORCE_STRING_LIMITS_SQL = "\nUNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(length({c}) AS INTEGER) AS length, "
    f"CAST(count(*) AS BIGINT) AS n FROM {s.name} WHERE length({c}) > {n} GROUP BY {c}"
    for s in LOAD_ORDER for c, n in s.limits.items())


def _orphans_sql() -> str:
    parts = []
    for s in LOAD_ORDER:
        for fk in s.foreign_keys:
            bm, ln = ("batch_month", "line_no") if s.offered else ("CAST(NULL AS DATE)", "CAST(NULL AS BIGINT)")
            parts.append(
                f"SELECT '{s.name}' AS table_name, '{fk.column}' AS column_name, c.id, {bm} AS batch_month, "
                f"{ln} AS line_no, c.{fk.column} AS value FROM {_kept_relation(s.name)} c "
                f"WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {_kept_relation(fk.parent)} p WHERE p.{fk.parent_column} = c.{fk.column})")
    return "\nUNION ALL ".join(parts)


ENFORCE_FOREIGN_KEYS_SQL = f"SELECT table_name, column_name, id, value FROM ({_orphans_sql()})"


def _row_rules_sql() -> str:
    parts = []
    for s in LOAD_ORDER:
        ident = "id" if "id" in s.column_names else "CAST(NULL AS BIGINT)"
        bm, ln = ("batch_month", "line_no") if s.offered else ("CAST(NULL AS DATE)", "CAST(NULL AS BIGINT)")
        row = f"SELECT '{s.name}' AS table_name, {ident} AS id, {bm} AS batch_month, {ln} AS line_no"
        parts += [f"{row}, 'not_null:{c}' AS rule FROM {s.name} WHERE {c} IS NULL" for c in s.data_columns]
        parts += [f"{row}, 'too_long:{c}' AS rule FROM {s.name} WHERE length({c}) > {n}" for c, n in s.limits.items()]
    return "\nUNION ALL ".join(parts)


LOAD_VIOLATIONS_SQL = f"""SELECT DISTINCT * FROM ({_row_rules_sql()}
UNION ALL SELECT table_name, id, batch_month, line_no, 'foreign_key:' || column_name AS rule FROM ({_orphans_sql()}))"""

LOAD_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, CAST(count(*) AS BIGINT) AS offered FROM {s.name}" for s in LOAD_ORDER)
