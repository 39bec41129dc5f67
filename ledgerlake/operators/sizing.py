"""Size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast side is copied to every executor; keep it to a few tens of MB.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the side's row count is known to be under ``limit``.

    ``rows`` is a count the caller has measured or bounded. Above the limit the
    frame is returned as it is and Spark plans a shuffle join instead.
    """
    return F.broadcast(df) if rows <= limit else df
