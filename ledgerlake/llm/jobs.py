"""Ready-to-run corpus jobs, each ``job(spark, folder) -> DataFrame`` over ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import archive, decontamination, licenses, near_duplicates, packing, quality_rules, repeats, sharding, toxicity
from ledgerlake.session import new_run_folder

VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def test_item_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat benchmark items, with the items and how much of each was found."""
    items = decontamination.question_and_answer(table(spark, folder, "benchmark"))
    return decontamination.find_leaks(table(spark, folder, "documents"), items)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether the certified rules keep it."""
    return quality_rules.quality_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes.

    ``law`` names what the shards balance. A further shard would move most boundaries, so ``grown_shard`` is null.
    """
    return sharding.shard_documents(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into training sequences; the vocabulary file defaults to that in ``TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packing.pack(table(spark, folder, "documents"), path)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    return repeats.repeats_report(table(spark, folder, "documents"))


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity of every document."""
    docs = table(spark, folder, "documents")
    return toxicity.severity(docs, toxicity.fit_from_labels(docs, table(spark, folder, "labels")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new folder and report what reading the records back gives."""
    store = archive.Archive(spark, new_run_folder(spark, "archive"))
    store.write(table(spark, folder, "pages"))
    return archive.archive_report(store.records())
