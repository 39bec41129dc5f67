"""The trie of all conversation beginnings: how many conversations share each, and what sharing them saves.

A conversation's turns stand in positional columns, one row per ``width`` turns. ROLLUP over these columns aggregates every
beginning at once, from the whole row down to none of it, and ``grouping_id`` tells how many turns a result covers. A long
conversation goes on in further rows, which are keyed by the node that the turns before them lead to. A node is known by 128
bits that combine a hash of each of its turns with its place, so a node's parent is found by taking its last turn out again.

Figures of whole subtrees come from a second ROLLUP: every node adds its own to all beginnings of its path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

WIDTH = 8
# Ids that end in one node are joined to texts over ranges of this many ids, and the texts hashed one after another.
ID_RANGE = 4096
DIGEST = 32


def turn_id(role: Column, text: Column) -> Column:
    """A digest of a turn, followed by the bytes of its text."""
    return F.concat(F.md5(F.concat(F.char_length(role), F.lit(" "), role, text)), F.octet_length(text))


def turn_bits(at: Column, turn: Column) -> tuple[Column, Column]:
    """What a turn at place ``at`` adds to its node's two halves, by exclusive or; nothing for no turn."""
    return tuple(F.when(turn.isNotNull(), F.xxhash64(*both)).otherwise(F.lit(0)) for both in ((at, turn), (turn, at)))


def turn_rows(turns: DataFrame, conversations: DataFrame | None, width: int) -> DataFrame:
    """(conv_id, block, node_1, node_2, t1 to t<width>, n_turns, end_1, end_2): ``width`` turns after the node they follow.

    ``end_1`` and ``end_2`` are the node of the whole row, ``n_turns`` the turns of the whole conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    told = turns.where("conv_id is not null").select("conv_id", "turn", turn_id(role, text).alias("id"))
    told = told.withColumn("at", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "id")) - 1)
    halves = turn_bits(F.col("at"), F.col("id"))
    block = F.floor(F.col("at") / width).cast("int").alias("block")
    rows = told.select("conv_id", block, "at", "id", *[h.alias(f"h{i}") for i, h in enumerate(halves, 1)]).groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("at", "id"))).alias("ids"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    before = Window.partitionBy("conv_id").orderBy("block")
    ends = [F.bit_xor(h).over(before) for h in ("h1", "h2")]
    rows = rows.select(
        "conv_id", "block", *[end.bitwiseXOR(F.col(f"h{i}")).alias(f"node_{i}") for i, end in enumerate(ends, 1)],
        *[F.get("ids", F.lit(i))["id"].alias(f"t{i + 1}") for i in range(width)],
        F.sum(F.size("ids")).over(Window.partitionBy("conv_id")).alias("n_turns"), *[end.alias(f"end_{i}") for i, end in enumerate(ends, 1)])
    if conversations is None:
        return rows
    silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(rows.select("conv_id"), "conv_id", "left_anti")
    empty = {"block": 0, "node_1": 0, "node_2": 0, "n_turns": 0, "end_1": 0, "end_2": 0}
    return rows.unionByName(silent.select("conv_id", *[F.lit(empty.get(f.name)).cast(f.dataType).alias(f.name) for f in rows.schema.fields[1:]]))


def beginnings(rows: DataFrame, width: int, figures: str) -> DataFrame:
    """``figures`` for each beginning of the turns in ``rows``, with its turns, depth, last turn, node and parent."""
    columns = [f"t{i}" for i in range(1, width + 1)]
    found = rows.sparkSession.sql(
        f"SELECT block, node_1, node_2, {', '.join(columns)}, {width} - bit_count(grouping_id()) AS covered, {figures} "
        f"FROM {{rows}} GROUP BY block, node_1, node_2, ROLLUP({', '.join(columns)})", rows=rows)
    last = F.when(F.col("covered") > 0, F.get(F.array(*columns), F.col("covered") - 1))
    found = found.withColumn("last", last).withColumn("depth", F.col("block") * width + F.col("covered"))
    # a row with fewer turns ends above the other beginnings, and only the root covers no turn
    found = found.where("last is not null or block = 0 and covered = 0")
    bits = [turn_bits(F.col("block") * width + i, F.col(t)) for i, t in enumerate(columns)]
    above = turn_bits(F.col("depth") - 1, F.col("last"))
    for i in (0, 1):
        node = reduce(Column.bitwiseXOR, [b[i] for b in bits], F.col(f"node_{i + 1}"))
        found = found.withColumn(f"own_{i + 1}", node).withColumn(f"parent_{i + 1}", F.when(F.col("depth") > 0, node.bitwiseXOR(above[i])))
    return found


def end_digests(ends: DataFrame) -> DataFrame:
    """(own_1, own_2, ends_sha256): SHA-256 of the ascending conversation ids that end in each node, with commas between.

    Any number of conversations may end in one node: its ids pass in order, a range at a time, and are never held together.
    """
    some = ends.groupBy("own_1", "own_2", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *at, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node is not None and at != node:
                    done.append((*node, sha.hexdigest()))
                sha = hashlib.sha256() if at != node else sha
                sha.update((ids if at != node else "," + ids).encode())
                node = at
            yield rows(done)
        yield rows([] if node is None else [(*node, sha.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                               ["own_1", "own_2", "ends_sha256"])

    return some.repartition("own_1", "own_2").sortWithinPartitions("own_1", "own_2", "range").select("own_1", "own_2", "ids").mapInArrow(
        digest, "own_1 long, own_2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    conv_id (smallest conversation that begins so), depth (turns), parent_conv_id, n_convs (conversations that begin so),
    n_children (different next turns), n_leaves (beginnings below it, or itself, that nobody continues), saved_tokens (bytes
    of text in it and below that need not be processed again) and ends_sha256 (see ``end_digests``).

    Turns follow ``turn``, null first; equal numbers have a fixed order. Null roles and texts are empty, rows without a conv_id
    are left out. ``conversations`` (conv_id) may add conversations without turns, which begin like any other. No
    conversations give no rows.
    """
    rows = stored(turn_rows(turns, conversations, width), "turn-rows")
    found = beginnings(rows, width, "count(*) AS n_convs, min(conv_id) AS conv_id, max(n_turns) AS longest")
    columns = [f"t{i}" for i in range(1, width + 1)]
    path = ["block", "node_1", "node_2", *columns]
    own = stored(found.select(
        *path, "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.coalesce(F.substr("last", F.lit(DIGEST + 1)).cast("long"), F.lit(0))).alias("saved"),
        (F.col("longest") == F.col("depth")).cast("long").alias("leaves")), "nodes")
    # what a conversation's nodes add in later rows counts for its earlier rows too
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    sums = own.where("block > 0").groupBy("conv_id", "block").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    deeper = rows.where(F.col("n_turns") > width).join(sums, ["conv_id", "block"], "left").select(
        *path, "conv_id", F.lit(0).alias("n_convs"), F.sum("saved").over(later).alias("saved"), F.sum("leaves").over(later).alias("leaves"))
    nodes = beginnings(own.unionByName(deeper.where("leaves is not null")), width,
                       "max(n_convs) AS n_convs, min(conv_id) AS conv_id, sum(saved) AS saved_tokens, sum(leaves) AS n_leaves")
    nodes = stored(nodes.select("own_1", "own_2", "parent_1", "parent_2", "conv_id", "depth", "n_convs", "saved_tokens", "n_leaves"), "trie")
    children = nodes.where("depth > 0").groupBy(F.col("parent_1").alias("own_1"), F.col("parent_2").alias("own_2")).agg(F.count("*").alias("n_children"))
    ends = rows.where(F.col("n_turns") <= (F.col("block") + 1) * width).select(F.col("end_1").alias("own_1"), F.col("end_2").alias("own_2"), "conv_id")
    parents = nodes.select(F.col("own_1").alias("parent_1"), F.col("own_2").alias("parent_2"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(children, ["own_1", "own_2"], "left").join(end_digests(ends), ["own_1", "own_2"], "left")
            .join(parents, ["parent_1", "parent_2"], "left").select(
                "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
