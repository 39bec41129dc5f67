"""Intermediate results written once to the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerlake.llm.words import SPACE, Block, blocks
from ledgerlake.session import new_run_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Whole texts are handed to Python this many rows at a time, so neither side buffers much; fuller batches aren't faster.
MAX_BATCH_ROWS = 500


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Cuts the lineage like a checkpoint, so a lost executor costs a re-read and not a
    recomputation, and lets the shuffle files behind the result go at once.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to ``MAX_BATCH_ROWS`` if it is larger or unlimited."""
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= MAX_BATCH_ROWS:
        spark.conf.set(BATCH_ROWS, str(MAX_BATCH_ROWS))


def text_udf(per_block: Callable[..., pa.Array], returns: DataType, gaps: np.ndarray = SPACE, once: bool = False):
    """A column function over texts that works on whole blocks of them (see ``words.Block``).

    Further columns are handed on as the block's slices of them. Using it makes the
    session's Arrow batches small. With ``once``, a filter on the result reads it from the
    column; otherwise Spark computes it again for the filter, in a second Python worker per task.
    """

    def run(texts: pa.Array, *more: pa.Array) -> pa.Array:
        out = [per_block(b, *[m.slice(b.first, b.n_docs) for m in more]) for b in blocks(texts, gaps)]
        return pa.concat_arrays(out) if out else pa.nulls(0)

    run.__annotations__ = {"texts": pa.Array, "more": pa.Array, "return": pa.Array}
    udf = F.arrow_udf(run, returns)
    if once:
        udf = udf.asNondeterministic()

    def column(*columns: str | Column) -> Column:
        small_batches(SparkSession.active())
        return udf(*columns)

    return column
