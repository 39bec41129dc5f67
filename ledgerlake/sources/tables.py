"""Reading the ledger tables with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import SPECS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    spec = SPECS[name]
    return spark.read.schema(spec.schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A published model or catalog table by name, read as it stands now."""
    return spark.table(name)


@dataclass(frozen=True)
class Ledger:
    """The seven tables as offered, each a lazy DataFrame."""

    # Whether each key is on one row only, so that nothing is left to de-duplicate.
    unique_keys: ClassVar[bool] = False

    providers_map: DataFrame
    games_map: DataFrame
    players: DataFrame
    currency_rates: DataFrame
    deposits: DataFrame
    withdrawals: DataFrame
    games: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Ledger":
        return cls(**{f.name: read_table(spark, folder, f.name) for f in fields(cls)})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def where_offered(self, condition: Column) -> "Ledger":
        """Keep only offered rows satisfying ``condition``; the two maps stay whole."""
        changes = {name: df.where(condition) for name, df in self.items() if SPECS[name].offered}
        return replace(self, **changes)

    def delivered_by(self, as_of_batch) -> "Ledger":
        """The tables as they stood after the delivery of ``as_of_batch``."""
        return self.where_offered(F.col("batch_month") <= F.lit(as_of_batch).cast("date"))


class StoredLedger(Ledger):
    """The seven tables as loads have stored them: one row per key."""

    unique_keys = True
