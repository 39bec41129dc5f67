"""A stored mart kept as an append-only log of row versions.

Each refresh appends only the rows that changed or are new, tagged with a
version that sorts after every earlier one; the current mart is the latest
version of each key. Nothing is rewritten or deleted, so a refresh that
stops half way leaves the previous state readable, and readers never see a
partly replaced mart. Keys are compared null-safely (a NULL country is a
key of its own).
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def new_version() -> str:
    """A version label that sorts after earlier ones: microsecond clock, then a random suffix."""
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


class VersionedMart:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: tuple[str, ...]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField("_version", T.StringType())])

    def log(self) -> DataFrame:
        try:
            return (self.spark.read.schema(self.stored_schema).option("recursiveFileLookup", "true")
                    .parquet(self.root))
        except AnalysisException:
            return self.spark.createDataFrame([], self.stored_schema)

    def current(self, before: str | None = None, committed=None) -> DataFrame:
        """The latest version of every key; only versions below ``before`` and in
        ``committed`` count when these are given."""
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        log = self.log()
        if before is not None:
            log = log.where(F.col("_version") < F.lit(before))
        if committed is not None:
            log = log.where(F.col("_version").isin(sorted(committed)))
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_version").alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(
            *[f.name for f in self.schema.fields])

    def append(self, rows: DataFrame, version: str | None = None) -> str:
        """Store ``rows`` (changed or new keys only) as a version; returns the version.

        Writing the same rows again under the same version changes nothing a
        reader sees, so an interrupted version can simply be written again.
        """
        version = version or new_version()
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
                          F.lit(version).alias("_version"))
        out.write.mode("append").parquet(f"{self.root}/{version}")
        return version
