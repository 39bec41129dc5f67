"""Left, backward, inclusive as-of join on a date key.

For each left row, the right row of the same group (``by``) with the greatest
date on or before the left date; no tolerance and no look-ahead. Left rows
with no such right row, or a NULL group or date, keep NULL right columns.

Plan: the right side (a reference series such as exchange rates) is filled
to one row per group and calendar day, each day carrying the row in force.
The left side then needs a plain equi-join on (group, day), which Spark runs
as a broadcast hash join when the filled series is small enough, so the
large left side is never shuffled for it. Days after the last right date are
looked up on that last date. The filled size is computed exactly before the
join is planned; above the broadcast limit it becomes a shuffle equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small


# Prefix of the join's helper columns. They never outlive the join, so one
# fixed prefix serves every call, and identical fills in one plan stay
# identical, letting Spark compute and broadcast them once.
_TAG = "_asof_"


@dataclass(frozen=True)
class SeriesSpan:
    groups: int
    last_date: object  # datetime.date or None when the series is empty
    filled_rows: int


def series_span(right: DataFrame, by: Sequence[str], on: str) -> SeriesSpan:
    """Groups, last date and the exact row count of the daily fill of ``right``.

    One small aggregate over the right side; the filled size is
    sum over groups of (last date overall - first date of the group + 1).
    """
    per_group = right.where(F.col(on).isNotNull()).groupBy(*by).agg(F.min(on).alias("lo"), F.max(on).alias("hi"))
    row = per_group.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.unix_date("lo")).alias("sum_lo"),
        F.max("hi").alias("hi"),
        F.max(F.unix_date("hi")).alias("hi_days"),
    ).first()
    if row is None or row["hi"] is None:
        return SeriesSpan(0, None, 0)
    return SeriesSpan(int(row["n"]), row["hi"], int(row["n"]) * (int(row["hi_days"]) + 1) - int(row["sum_lo"]))


def daily_fill(right: DataFrame, by: Sequence[str], on: str, values: Sequence[str], through,
               day_col: str = "day", date_col: str = "rate_date") -> DataFrame:
    """One row per group and day from the group's first date through ``through``.

    Each day carries ``date_col`` (the greatest right date not after it) and
    the ``values`` of that right row. ``right`` must hold at most one row per
    (group, date).
    """
    w = Window.partitionBy(*by).orderBy(date_col)
    dated = right.where(F.col(on).isNotNull()).select(*by, F.col(on).alias(date_col), *values)
    dated = dated.withColumn("_next", F.lead(date_col).over(w))
    last_day = F.coalesce(F.date_sub("_next", 1), F.lit(through).cast("date"))
    return dated.select(
        *by, F.explode(F.sequence(F.col(date_col), last_day)).alias(day_col), date_col, *values
    )


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str,
              values: Sequence[str], date_col: str = "rate_date",
              broadcast_rows: int = DEFAULT_BROADCAST_ROWS, span: SeriesSpan | None = None) -> DataFrame:
    """``left`` plus ``date_col`` (the matched right date) and the right ``values``.

    The row count and order of columns of ``left`` are kept; right values are
    appended. ``right`` must be unique on (``by``, ``right_on``). ``span`` may
    pass the right side's ``series_span`` when the caller already has it.
    """
    by = list(by)
    span = series_span(right, by, right_on) if span is None else span
    if span.last_date is None:
        nulls = [F.lit(None).cast("date").alias(date_col)]
        nulls += [F.lit(None).cast(right.schema[v].dataType).alias(v) for v in values]
        return left.select("*", *nulls)

    tag = _TAG
    fill = daily_fill(right, by, right_on, values, span.last_date, day_col="_day", date_col=date_col)
    fill = fill.select(*[F.col(b).alias(f"{tag}by_{b}") for b in by], F.col("_day").alias(f"{tag}day"),
                       F.col(date_col).alias(f"{tag}{date_col}"), *[F.col(v).alias(f"{tag}{v}") for v in values])
    fill = broadcast_if_small(fill, span.filled_rows, broadcast_rows)

    lookup = F.when(F.col(left_on).isNotNull(), F.least(F.col(left_on), F.lit(span.last_date)))
    keyed = left.withColumn(f"{tag}lookup", lookup)
    cond = [F.col(b) == F.col(f"{tag}by_{b}") for b in by] + [F.col(f"{tag}lookup") == F.col(f"{tag}day")]
    joined = keyed.join(fill, reduce(lambda a, b: a & b, cond), "left")
    return joined.select(*[F.col(c) for c in left.columns], F.col(f"{tag}{date_col}").alias(date_col),
                         *[F.col(f"{tag}{v}").alias(v) for v in values])
