"""Report datasets that each run replaces, without deleting earlier runs.

A run writes every dataset under its own version folder and then a one-file
marker naming that version; readers take the latest marked version. A run
that stops before its marker leaves the previous reports current.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.mart_store import new_version


class ReportStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, datasets: dict[str, DataFrame]) -> str:
        version = new_version()
        for name, df in datasets.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{name}/{version}")
        marker = self.spark.range(1).select(F.lit(version).alias("version"))
        marker.write.mode("errorifexists").parquet(f"{self.root}/_runs/{version}")
        return version

    def current_version(self) -> str | None:
        try:
            runs = self.spark.read.schema("version string").option("recursiveFileLookup", "true").parquet(
                f"{self.root}/_runs")
        except AnalysisException:
            return None
        row = runs.agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def read(self, name: str) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no reports written under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{name}/{version}")
