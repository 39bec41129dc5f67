"""The landing layout of streamed deliveries.

    <landing>/<table>/batch_month=<B>/*.parquet  rows of one offered table and delivery
    <landing>/<map>/*.parquet                   the two maps, delivered whole
    <landing>/_deliveries/<batch_month>/*.parquet  one marker row (batch_month) per delivery

A delivery's marker is written after all its table files, so a job that
sees the marker sees the whole delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import LOAD_ORDER, SPECS
from ledgerlake.sources.tables import Ledger

MARKER_SCHEMA = "batch_month date"


def read_landed(spark: SparkSession, landing: str, table: str, through=None) -> DataFrame:
    """Rows of ``table`` landed so far, optionally only deliveries up to ``through``."""
    df = spark.read.schema(SPECS[table].schema).parquet(f"{landing.rstrip('/')}/{table}")
    if through is not None and SPECS[table].offered:
        df = df.where(F.col("batch_month") <= F.lit(through).cast("date"))
    return df


def landed_ledger(spark: SparkSession, landing: str, through=None) -> Ledger:
    return Ledger(**{s.name: read_landed(spark, landing, s.name, through) for s in LOAD_ORDER})


def marker_folder(landing: str) -> str:
    return f"{landing.rstrip('/')}/_deliveries"
