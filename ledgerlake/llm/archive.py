"""A content-addressed archive of WARC records.

Payload bytes are stored once per SHA-256 digest. Record headers are kept exactly, one row per record,
and name the digest of their payload; joining the two gives every record back byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Smaller payloads are cheaper to repeat than to refer to, so their records never become revisits.
MIN_REVISIT_BYTES = 100
RECORD_END = b"\r\n\r\n"
# What WARC/1.1 calls a revisit whose payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def record_header(record_type: Column, page_id: Column, url: Column, digest: Column, length: Column,
                  refers_to: Column, date: Column) -> Column:
    """The WARC/1.1 header block of a record, with the empty line that ends it.

    Line breaks in a URL would end its header early, so they are percent-encoded. A null URL gives no target header.
    """
    safe_url = F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", record_type),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(date, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))),
        F.coalesce(_header("WARC-Target-URI", safe_url), F.lit("")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        F.coalesce(_header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), refers_to.cast("string"), F.lit(">"))), F.lit("")),
        F.when(refers_to.isNotNull(), _header("WARC-Profile", F.lit(SAME_PAYLOAD))).otherwise(F.lit("")),
        _header("Content-Length", length.cast("string")), F.lit("\r\n"))


def header_value(header: Column, name: str) -> Column:
    """A header's value as written, or null where the record has no such header."""
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(F.contains(header, F.lit(f"\r\n{name}: ")), found)


@dataclass(frozen=True)
class Archive:
    """An archive in a folder: ``payloads`` (digest, payload) and ``headers`` (page_id, digest, header)."""

    spark: SparkSession
    folder: str

    def write(self, pages: DataFrame) -> None:
        """Archive one record per row of ``pages`` (page_id, url, html); a null html is an empty payload.

        Every record is dated with the time of this call. Of records with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with the smallest
        ``page_id`` (null counts as largest) is the response and the others revisit it. Smaller payloads are
        stored once too, but each of their records is a response. A page_id names a record: rows that repeat it
        with the same payload are archived as copies of one record.
        """
        html = F.coalesce("html", F.lit("")).cast("binary")
        rows = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha2("payload", 256))
        # copies combine before the shuffle; each payload crosses the network once per task that holds it
        rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{self.folder}/payloads")
        records = rows.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("length"))
        first = records.groupBy("digest").agg(F.min("page_id").alias("first_id"))
        revisit = (F.col("length") >= MIN_REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
        kind = F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))
        header = record_header(kind, F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.col("url"), F.col("digest"),
                               F.col("length"), F.when(revisit, F.col("first_id")), F.current_timestamp())
        (records.join(first, "digest").select("page_id", "digest", header.alias("header"))
         .write.parquet(f"{self.folder}/headers"))

    def headers(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/headers")

    def payloads(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/payloads")

    def records(self) -> DataFrame:
        """(page_id, header, payload, record): every record as it was, revisits with the payload they refer to.

        The payload is checked against the digest its header names; a damaged one raises an error.
        """
        joined = self.headers().join(self.payloads(), "digest", "left")
        whole = F.sha2("payload", 256).eqNullSafe(F.substring(header_value(F.col("header"), "WARC-Payload-Digest"), 8, 64))
        payload = F.when(whole, F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload of page "), F.coalesce(F.col("page_id").cast("string"), F.lit("none")))))
        return joined.select("page_id", "header", payload.alias("payload")).withColumn(
            "record", F.concat(F.col("header").cast("binary"), F.col("payload"), F.lit(RECORD_END)))


def split_record(record: Column) -> tuple[Column, Column]:
    """The header block and the payload of a record's bytes, split at the first empty line and by Content-Length.

    A record that does not end where its header says raises an error.
    """
    header = F.concat(F.substring_index(record.cast("string"), "\r\n\r\n", 1), F.lit("\r\n\r\n"))
    start, length = F.octet_length(header), header_value(header, "Content-Length").cast("int")
    whole = F.substring(record, start + length + 1, F.octet_length(record)).eqNullSafe(F.lit(RECORD_END))
    return header, F.when(whole, F.substring(record, start + 1, length)).otherwise(F.raise_error(F.lit("a record's length is not as its header says")))


def archive_report(records: DataFrame) -> DataFrame:
    """Per archived record what its bytes say: size, digest, type and the record it revisits."""
    header, payload = split_record(F.col("record"))
    parts = records.select("page_id", header.alias("header"), payload.alias("payload"))
    return parts.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        header_value(F.col("header"), "WARC-Type").alias("record_type"),
        F.regexp_extract(header_value(F.col("header"), "WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1).cast("long").alias("refers_to"))
