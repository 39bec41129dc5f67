"""Global 1-based positions without funnelling all rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_position(df: DataFrame, lead: str, rest: Sequence[Column] = (), name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position in ascending (``lead``, *rest) order.

    Rows are numbered within each ``lead`` value (a partitioned window), and
    each ``lead`` value gets the offset of the rows before it from a running
    total over its per-value counts. Only the per-value count table, one row
    per distinct ``lead`` value (e.g. months), is ordered as a whole.
    """
    order = [F.col(lead).asc()] + list(rest)
    within = F.row_number().over(Window.partitionBy(lead).orderBy(*(rest or [F.lit(1)])))
    counts = df.groupBy(lead).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(F.col(lead).asc()).rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.select(lead, (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    numbered = df.withColumn("_within", within)
    joined = numbered.join(offsets, numbered[lead].eqNullSafe(offsets[lead]), "inner").drop(offsets[lead])
    cols = [c for c in df.columns]
    return joined.select((F.col("_offset") + F.col("_within")).cast("bigint").alias(name), *cols).orderBy(*order)
