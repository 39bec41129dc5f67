"""Session settings and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans are designed for: adaptive execution (coalescing, skew
# splitting, runtime broadcast), UTC dates and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` overrides them."""
    builder = SparkSession.builder.master(master).appName("ledgerlake")
    settings = {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from the session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting); it must be a shared file system path.
    Only a local-mode session without one gets a fresh scratch folder, since
    there every task runs on this machine.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("no checkpoint folder set: set spark.checkpoint.dir or call setCheckpointDir")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's written tables."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
