"""Shards of near-equal size by sampled splitters.

Records are ordered by a key. A sample drawn with probability in proportion to size gives quantile
boundaries, which cut the order into many ranges of about equal bytes; ranges that turn out overfull are
subdivided by further samples. With each range's exact size known, every record's position in the whole
order follows from its place in its own range, so shards are cut exactly and no task sorts more than a range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgerlake.llm.storage import stored

# Samples drawn per range, and how often overfull ranges are subdivided at most.
SAMPLES_PER_RANGE = 16
SUBDIVISIONS = 4
# A group of equal keys stays together up to this share of a shard, or up to the largest record's size, as shards can't
# be more even than that; a larger group is cut between records.
WHOLE_GROUP = 0.002
LOWEST = -(1 << 63)


def range_of(splitters: list[tuple[int, int]]) -> Column:
    """Number of the range that holds ``(key, tie)``; splitter ``i`` is the first record of range ``i + 1``."""
    keys = np.array([k for k, _ in splitters], np.int64)
    ties = np.array([t for _, t in splitters], np.int64)
    heads = np.unique(keys)

    def find(key: pa.Array, tie: pa.Array) -> pa.Array:
        k, t = key.to_numpy(zero_copy_only=False), tie.to_numpy(zero_copy_only=False)
        out = np.searchsorted(keys, k, "right")
        # records whose key is itself a splitter are placed by their tie
        for i in np.flatnonzero(np.isin(k, heads)) if len(heads) else ():
            first = np.searchsorted(keys, k[i], "left")
            out[i] = first + np.searchsorted(ties[first: out[i]], t[i], "right")
        return pa.array(out, pa.int32())

    find.__annotations__ = {"key": pa.Array, "tie": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, IntegerType())("key", "tie")


def _draw(rows: DataFrame, chance: Column, seed: int) -> list[tuple[int, int]]:
    """Sampled keys; the same rows are drawn on every run."""
    luck = F.shiftrightunsigned(F.xxhash64("key", "tie", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return sorted((r.key, r.tie) for r in rows.where(luck < chance).select("key", "tie").collect())


def _quantiles(sample: list[tuple[int, int]], parts: int) -> list[tuple[int, int]]:
    return [sample[len(sample) * i // parts] for i in range(1, parts)] if sample else []


def _between_groups(rows: DataFrame, points: list[tuple[int, int]], whole: float) -> list[tuple[int, int]]:
    """Move splitters inside a group of up to ``whole`` in size to the group's beginning."""
    heads = rows.sparkSession.createDataFrame([(k,) for k in {k for k, _ in points}], "key long")  # as few as the ranges
    sizes = rows.join(F.broadcast(heads), "key").groupBy("key").agg(F.sum("size").alias("size"))
    light = {r.key for r in sizes.where(F.col("size") <= whole).collect()}
    return sorted({(k, LOWEST if k in light else tie) for k, tie in points})


def split_points(rows: DataFrame, total: int, ranges: int, whole: float) -> tuple[list[tuple[int, int]], dict[int, tuple[int, int]]]:
    """Splitters for about ``ranges`` ranges of equal size, and each range's (size, count).

    About ``ranges * SAMPLES_PER_RANGE`` keys reach the driver. Ranges of more than twice the
    wanted size are subdivided again, unless they hold copies of one record only. Groups of equal keys up to ``whole``
    in size are not split.
    """
    wanted = max(1, total // ranges, int(2 * whole))
    rate = SAMPLES_PER_RANGE / wanted
    points = _between_groups(rows, _quantiles(_draw(rows, F.col("size") * F.lit(rate), 0), max(1, total // wanted)), whole)
    for seed in range(1, SUBDIVISIONS + 2):
        placed = rows.withColumn("range", range_of(points))
        sizes = {r["range"]: (r.size, r.n) for r in placed.groupBy("range").agg(
            F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
        overfull = {k: size for k, (size, _) in sizes.items() if size > 2 * wanted}
        if not overfull or seed > SUBDIVISIONS:
            break
        drawn = _draw(placed.where(F.col("range").isin(list(overfull))), F.col("size") * F.lit(rate), seed)
        more = set(points)
        for k, size in overfull.items():
            low, high = (points[k - 1] if k else None), (points[k] if k < len(points) else None)
            own = [x for x in drawn if (low is None or x >= low) and (high is None or x < high)]
            more.update(_quantiles(own, -(-size // wanted)))
        finer = _between_groups(rows, list(more), whole)
        if finer == points:
            break
        points = finer
    return points, sizes


def shard_by_size(records: DataFrame, shards: int, ranges: int | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (its place there, gapless from 0) to ``records``.

    ``records`` has ``key`` and ``tie`` (longs, not null; together they order the records) and ``size``
    (long, above 0); keep texts out of it. Shards hold near-equal sums of ``size``: each cut is at the record or group
    edge nearest to the even one. Records with equal keys stay in one shard unless they are too many for that. Records that tie in everything are interchangeable.
    An empty table gives an empty result.
    """
    rows = stored(records, "shard-records")
    total, largest = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    spark = rows.sparkSession
    ranges = ranges or max(16 * shards, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    per_shard = max(1.0, total / shards)
    whole = max(WHOLE_GROUP * per_shard, float(largest))
    points, sizes = split_points(rows, total, ranges, whole)
    before, at_size, at_row = [], 0, 0
    for k in sorted(sizes):
        before.append((k, at_size, at_row))
        at_size, at_row = at_size + sizes[k][0], at_row + sizes[k][1]
    # one row per range, so its size is that of the splitters
    offsets = F.broadcast(spark.createDataFrame(before, "range int, size_before long, rows_before long"))
    in_range = Window.partitionBy("range").orderBy("key", "tie", "size")
    same_key = Window.partitionBy("range", "key")
    placed = (rows.withColumn("range", range_of(points)).join(offsets, "range")
              .withColumn("end", F.col("size_before") + F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("row", F.col("rows_before") + F.row_number().over(in_range) - 1)
              .withColumn("begin", F.col("end") - F.col("size"))
              .withColumn("group_size", F.sum("size").over(same_key))
              .withColumn("group_begin", F.min("begin").over(same_key)))
    at = F.when(F.col("group_size") <= whole, F.col("group_begin") + F.col("group_size") / 2).otherwise(F.col("begin") + F.col("size") / 2)
    placed = stored(placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(at / F.lit(per_shard))).cast("int"))
                    .select(*rows.columns, "shard", "row"), "shard-places")
    first = F.broadcast(placed.groupBy("shard").agg(F.min("row").alias("first_row")))  # one row per shard
    return placed.join(first, "shard").withColumn("slot", F.col("row") - F.col("first_row")).select(
        *rows.columns, "shard", "slot")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Documents in shards of near-equal bytes, copies of a text side by side.

    Size is the text's UTF-8 length plus one; a null text has length 0 and a null ``doc_id`` sorts first.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``; texts are not shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    records = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
                          F.coalesce("doc_id", F.lit(LOWEST)).alias("tie"))
    return shard_by_size(records, shards).select("doc_id", "size", "text_crc32", "shard", "slot")
