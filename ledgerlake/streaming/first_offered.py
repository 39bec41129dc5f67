"""Streaming insert-if-absent: keep the first offered row per key as deliveries arrive.

Each micro-batch is reduced to its first offer per key (by batch_month, then
line_no) and anti-joined with the keys already in the sink, and the rest is
appended. The sink is the state: a micro-batch replayed after a failure
finds its keys stored and appends nothing, so a restart neither loses nor
repeats rows. Deliveries must arrive in ascending batch order, as exports do.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.dedup import insert_if_absent
from ledgerlake.schemas import OFFER_ORDER, SPECS


def read_sink(spark: SparkSession, sink: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException:
        return None


def start_first_offered_stream(spark: SparkSession, source: str, table: str, sink: str, checkpoint: str,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet files under ``source`` (a folder or glob) into ``sink``."""
    spec = SPECS[table]
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def insert_batch(batch: DataFrame, epoch_id: int) -> None:
        stored = read_sink(spark, sink, spec.schema)
        new = insert_if_absent(stored, batch, spec.key, OFFER_ORDER)
        new.select(*spec.column_names).write.mode("append").parquet(sink)

    writer = stream.writeStream.foreachBatch(insert_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_first_offered_stream(spark: SparkSession, source: str, table: str, sink: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything landed so far, then return the sink's rows."""
    query = start_first_offered_stream(spark, source, table, sink, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(SPECS[table].schema).parquet(sink)
