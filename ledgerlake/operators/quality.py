"""Declarative data checks. Each returns its violations; an empty result passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import first_offered
from ledgerlake.operators.sizing import broadcast_if_small
from ledgerlake.session import new_run_folder


def check_not_null(df: DataFrame, column: str, carry: Sequence[str] = ()) -> DataFrame:
    """Rows where ``column`` is NULL (an empty string is not NULL)."""
    return df.where(F.col(column).isNull()).select(F.lit(column).alias("column_name"), *carry)


def duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key groups with more than one row and their size ``n``; NULL keys form groups too."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values found on more than one row, with their count ``n``."""
    return duplicate_groups(df.where(F.col(column).isNotNull()).select(column), [column])


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct values outside ``values`` (exact comparison; NULL passes) with counts."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def missing_key_counts(child: DataFrame, column: str, parent: DataFrame, field: str = "id") -> DataFrame:
    """Non-NULL values of ``child.column`` with no ``parent.field``: ``_missing`` and ``_rows``.

    One aggregate over the values of both sides, which combines map-side: a value held by a large share of the
    rows costs no more than any other. A join would be moved below the count, where all rows of a value meet.
    """
    values = child.select(F.col(column).alias("_missing"), F.lit(1).alias("_of_child")).union(
        parent.select(F.col(field), F.lit(0)))
    counts = values.where(F.col("_missing").isNotNull()).groupBy("_missing").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_of_child").alias("_least"))
    return counts.where("_least = 1").drop("_least")


def written_once(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """``df`` written to the shared folder and read back, broadcast in joins if it is small, and its number of rows."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    n = rows.count()
    return broadcast_if_small(rows, n), n


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str = "id",
                        carry: Sequence[str] = ()) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field``.

    The missing values are listed first. A short list is broadcast, so the child rows stay where they are, and
    a value that many of them hold does not gather in one task.
    """
    missing, _ = written_once(missing_key_counts(child, column, parent, field).select("_missing"), "missing-keys")
    orphans = child.join(missing, F.col(column) == F.col("_missing"), "left_semi")
    return orphans.select(*carry, F.col(column).alias("value"))


def first_offered_orphans(offered: DataFrame, key: Sequence[str], column: str, parent: DataFrame,
                          field: str = "id") -> DataFrame:
    """The first offered row of each ``key``, where its non-NULL ``column`` matches no ``parent.field``.

    Only keys that some offer ties to a missing parent are de-duplicated, not the whole table.
    """
    missing, n = written_once(missing_key_counts(offered, column, parent, field).select("_missing"), "missing-keys")
    if not n:
        return offered.limit(0)
    named = F.col(column) == F.col("_missing")
    suspects = offered.join(missing, named, "left_semi").select(*[F.col(k).alias(f"_{k}") for k in key]).distinct()
    suspects, _ = written_once(suspects, "suspect-keys")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    return first_offered(offered.join(suspects, same, "left_semi"), key).join(missing, named, "left_semi")


def check_non_negative(df: DataFrame, column: str, carry: Sequence[str] = ()) -> DataFrame:
    """Rows where ``column`` is below zero; zero and NULL pass."""
    return df.where(F.col(column) < 0).select(*carry, F.col(column).alias("value"))
