"""Keep the stored monthly summary current as deliveries arrive.

The stream reads delivery markers; each micro-batch takes the deliveries it
saw and:

1. writes the delivery's new kept rows (first offer per key, key not stored
   yet) into folders no reader sees yet;
2. computes from them the summary changes they bring (``deltas_of_new_rows``:
   new transactions, stored transactions whose as-of rate changes, stored
   transactions of newly delivered players) and writes the changed cells as a
   version of the append-only summary, named after the micro-batch;
3. commits the micro-batch in one record, which makes both visible.

Readers only see committed versions. A micro-batch replayed after a failure
is skipped when committed, and otherwise recomputed from the same stored
state and written again under the same version, so a restart gives the same
sink. Each micro-batch costs in proportion to its delivery and the rows it
touches, not to the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.history import summary_store
from ledgerlake.plans.incremental import apply_deltas, deltas_of_new_rows, new_kept_rows
from ledgerlake.sources.tables import Ledger
from ledgerlake.sources.warehouse import RawWarehouse
from ledgerlake.streaming.landing import MARKER_SCHEMA, landed_ledger, marker_folder

SUMMARY_TABLES = ("currency_rates", "players", "deposits", "withdrawals", "games")


class SummaryStreamState:
    """The kept rows and the summary a summary stream maintains under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.kept = RawWarehouse(spark, f"{root.rstrip('/')}/kept")
        self.summary = summary_store(spark, f"{root.rstrip('/')}/summary")

    def committed(self) -> set[str]:
        return self.kept.committed_loads()

    def current(self) -> DataFrame:
        return self.summary.current(committed=self.committed())


def epoch_label(epoch_id: int) -> str:
    return f"{epoch_id:012d}"


def apply_delivery(state: SummaryStreamState, landing_rows: Ledger, label: str) -> None:
    """Fold one or more landed deliveries into the state, committing under ``label``."""
    commits = state.kept.commits()
    committed = {c.load for c in commits}
    if label in committed:
        return
    stored = state.kept.ledger(commits)
    new = new_kept_rows(stored, landing_rows)
    attempt, folders = state.kept.write_rows(label, {t: new[t] for t in SUMMARY_TABLES}, concurrent=True)
    written = {t: state.kept.written_rows(t, folders[t]) for t in SUMMARY_TABLES}
    apply_deltas(state.summary, deltas_of_new_rows(stored, written), label, committed=committed)
    state.kept.commit(label, attempt, folders, {t: landing_rows.table(t) for t in SUMMARY_TABLES}, "loaded")


def start_summary_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                         deliveries_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    state = SummaryStreamState(spark, root)
    markers = (spark.readStream.schema(MARKER_SCHEMA).option("maxFilesPerTrigger", deliveries_per_trigger)
               .option("recursiveFileLookup", "true").parquet(marker_folder(landing)))

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        # One marker row per delivery: a handful of rows per micro-batch.
        months = sorted({r["batch_month"] for r in batch.select("batch_month").collect()})
        if not months:
            return
        landed = landed_ledger(spark, landing).where_offered(F.col("batch_month").isin(months))
        apply_delivery(state, landed, epoch_label(epoch_id))

    writer = markers.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_summary_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                       deliveries_per_trigger: int = 1) -> DataFrame:
    """Process every landed delivery, then return the current stored summary."""
    query = start_summary_stream(spark, landing, root, checkpoint, deliveries_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return SummaryStreamState(spark, root).current()
