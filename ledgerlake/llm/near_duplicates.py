"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of five-word shingles. Each is summed up by minwise tokens: two documents share a token with the
probability of their similarity. Several independent trees branch on selected tokens: documents that agree on the
tokens of a path meet in its node. A small node is compared exhaustively. A large one has its members compared with
its most central document, which ties groups of near copies together at linear cost, and branches again on further
tokens, which separates documents that only share a common passage. Where branching no longer separates, a node is a
crowd of much the same texts. Members that share a token with the centre which nearly all share are such a crowd too, and
do not branch on it. Crowds around one group form a pool, so each document is in few of them. Members that no
link ties to the pool's largest group meet a few others first, which ties nearly all; those still loose are compared
with the whole pool, block by block, so variants of a missing original are found. With
``ROOT_TOKENS`` branches at the roots, a
pair of similarity 0.75 is missed with a probability of about 0.25 to that power. Every link is confirmed on full sets.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from ledgerlake.llm.components import components
from ledgerlake.llm.storage import stored, text_udf
from ledgerlake.llm.words import LOWERED, U64, WORD_BASE, Block, distinct, find, mix
from ledgerlake.operators.sizing import broadcast_if_small

SHINGLE = 5
SIMILAR_PERCENT = 75
TOKENS, ROOT_TOKENS = 32, 16
# A large node has two branches, on two tokens, down to this many levels.
BRANCHES, LEVELS = 2, 8
SMALL_NODE = 12
# A branch that keeps more than this share of its node's members does not separate them.
CROWD_SHARE = 0.7
# Pairs that agree on fewer tokens are not compared in full; at similarity 0.75 one in a million does.
MIN_AGREEMENT = 12
SET_BITS = 54
# Shingles in one side of a block of comparisons, about 4 MB.
BLOCK_SHINGLES = 500_000
# Shingles counted at once when two blocks are compared.
COLUMNS = 2048
# Loose members of a pool are compared with about so many of its members first, and then with all.
PARTNERS = (64, 512, None)


def shingle_sets(b: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of ``SET_BITS`` bits, ascending within each document, and where each document begins.

    A text of fewer than five words is one shingle.
    """
    words = b.word_hashes(LOWERED)
    h, _, doc = b.shingles(words, SHINGLE)
    short = np.flatnonzero((b.n_words > 0) & (b.n_words < SHINGLE))
    whole = np.zeros(len(short), U64)
    for k in range(SHINGLE - 1):
        at = b.word_offsets[short] + k
        inside = k < b.n_words[short]
        whole[inside] = mix(whole[inside] * U64(WORD_BASE) + words[at[inside]] + U64(1))
    key = np.concatenate([(doc.astype(U64) << U64(SET_BITS)) | (h >> U64(64 - SET_BITS)),
                          (short.astype(U64) << U64(SET_BITS)) | (whole >> U64(64 - SET_BITS))])
    key = distinct(key)
    cut = np.searchsorted(key, np.arange(b.n_docs, dtype=U64) << U64(SET_BITS))
    return key & U64((1 << SET_BITS) - 1), np.r_[cut, len(key)]


SKETCH = StructType([StructField("n_shingles", LongType()), StructField("set1", LongType()), StructField("set2", LongType()),
                     StructField("tokens", ArrayType(LongType()))])


def _sketch(b: Block) -> pa.Array:
    """Size, a 128-bit sum that identifies the set, and the minwise tokens."""
    h, cut = shingle_sets(b)
    n = np.diff(cut)
    full = np.flatnonzero(n)
    sums, tokens = np.zeros((2, b.n_docs), U64), np.zeros((b.n_docs, TOKENS), U64)
    if len(full):
        heads = cut[full]
        for k in range(2):
            sums[k, full] = np.add.reduceat(mix(h + U64(k << 60)), heads)
        spread = mix(h)
        seeds = mix(np.arange(1, TOKENS + 1, dtype=U64))
        for k in range(TOKENS):
            tokens[full, k] = np.minimum.reduceat((spread ^ seeds[k]) * (seeds[k] | U64(1)), heads)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(b.n_docs + 1) * TOKENS, pa.int32()), pa.array(tokens.ravel().view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), lists], SKETCH.names)


def _sets(b: Block) -> pa.Array:
    h, cut = shingle_sets(b)
    return pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(h.view(np.int64)))


def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two sets are similar enough, in whole numbers."""
    out = []
    for x, y in zip(a, b):
        x, y = x.values.to_numpy(), y.values.to_numpy()
        common = 0
        if 100 * min(len(x), len(y)) >= SIMILAR_PERCENT * max(len(x), len(y)):
            both = np.sort(np.concatenate([x, y]))
            common = int((both[1:] == both[:-1]).sum())
        out.append(100 * common >= SIMILAR_PERCENT * (len(x) + len(y) - common))
    return pa.array(out, pa.bool_())


_similar.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}


def _incidence(shingles: np.ndarray, doc: np.ndarray, n_docs: int, first: int, width: int) -> np.ndarray:
    """Which documents hold which of the ``width`` shingles from number ``first`` on."""
    out = np.zeros((n_docs, width), np.float32)
    here = (shingles >= first) & (shingles < first + width)
    out[doc[here], shingles[here] - first] = 1
    return out


def similar_matrix(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Whether each set of ``a`` is similar enough to each of ``b``, by exact counts."""
    flat = [np.concatenate(x) for x in (a, b)]
    sizes = [np.array([len(x) for x in side]) for side in (a, b)]
    both = np.intersect1d(*flat)
    places = []
    for h, n in zip(flat, sizes):
        at, doc = find(both, h), np.repeat(np.arange(len(n)), n)
        places.append((at[at >= 0], doc[at >= 0], len(n)))
    common = np.zeros((len(a), len(b)), np.float32)
    for first in range(0, len(both), COLUMNS):
        width = min(COLUMNS, len(both) - first)
        common += _incidence(*places[0], first, width) @ _incidence(*places[1], first, width).T
    return 100 * common.astype(np.int64) >= SIMILAR_PERCENT * (sizes[0][:, None] + sizes[1] - common.astype(np.int64))


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Few of the links (row, column) that connect all that ``linked`` connects."""
    rows, columns, out = linked.any(1), linked.any(0), []
    while rows.any():
        a = np.array([rows.argmax()])
        while len(a):
            rows[a] = False
            b = np.flatnonzero(columns & linked[a].any(0))
            if not len(b):
                break
            columns[b] = False
            out += zip(a[linked[np.ix_(a, b)].argmax(0)].tolist(), b.tolist())
            a = np.flatnonzero(rows & linked[:, b].any(1))
            if len(a):
                out += zip(a.tolist(), b[linked[np.ix_(a, b)].argmax(1)].tolist())
    return out


def _compare_blocks(loose: pa.Table, members: pa.Table) -> pa.Table:
    """Links between two blocks of one node that tie different components."""
    found = []
    if len(loose) and len(members):
        sets = [[x.values.to_numpy() for x in side["s"]] for side in (loose, members)]
        (a, ca), (b, cb) = ([side[c].to_numpy() for c in ("id", "component")] for side in (loose, members))
        found = [(a[i], b[j], ca[i], cb[j]) for i, j in spanning_links(similar_matrix(*sets) & (ca[:, None] != cb))]
    return pa.table({name: pa.array([x[k] for x in found], pa.int64()) for k, name in enumerate(("a", "b", "ca", "cb"))})


def crowded_links(crowded: DataFrame, full: DataFrame, edges: DataFrame) -> DataFrame:
    """Links (a, b) that ``edges`` lacks to connect all similar members of each node of ``crowded`` (node, id).

    A node's anchor is its largest component so far, and nodes of one anchor form a pool. Members outside the anchor are
    compared with ever more of the pool, at last with all of it, until a link ties them to the anchor. Two similar
    members are so either both tied to it or compared.
    """
    known = components(edges).withColumnRenamed("component", "c")
    rows = stored(crowded.join(known, "id", "left").select("node", "id", F.coalesce("c", "id").alias("component")), "crowded-nodes")
    anchors = (rows.groupBy("node", "component").count().groupBy("node")
               .agg(F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("parts")).where("parts > 1"))
    rows = stored(rows.join(anchors.select("node", F.col("most.component").alias("pool")), "node").select("pool", "id", "component").distinct()
                  .withColumn("anchor", F.col("pool")), "crowded-pools")
    sized = full.select(F.col("doc_id").alias("id"), "n")
    members = rows.groupBy("pool").agg(F.count("*").alias("members"))
    out = edges.limit(0)
    for turn, wanted in enumerate(PARTNERS):
        loose, partners = rows.where("component <> anchor"), rows
        if wanted is not None:
            luck = F.pmod(F.xxhash64("id", F.lit(turn)), F.col("members"))
            partners = rows.join(members, "pool").where(luck < wanted).drop("members")
        blocks_of = [side.join(sized, "id").groupBy("pool").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias(name))
                     for side, name in ((loose, "na"), (partners, "nb"))]
        blocks = stored(blocks_of[0].join(blocks_of[1], "pool"), "crowded-blocks")
        if blocks.isEmpty():
            continue
        sides = []
        for side, own, other in ((loose, "na", "nb"), (partners, "nb", "na")):
            mine = F.pmod(F.xxhash64("id"), F.col(own)).alias(own[1])
            dealt = side.join(blocks, "pool").select("pool", "id", "component", mine, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other[1]))
            dealt = dealt.join(full.select(F.col("doc_id").alias("id"), "s"), "id")
            # columns of its own, as both sides come from the same tables
            sides.append(dealt.toDF(*dealt.columns).groupBy("pool", "a", "b"))
        found = stored(sides[0].cogroup(sides[1]).applyInArrow(_compare_blocks, "a long, b long, ca long, cb long"), "crowded-links")
        out = out.unionByName(found.select("a", "b"))
        if wanted is None:
            break
        merged = components(found.select(F.col("ca").alias("a"), F.col("cb").alias("b")))
        for column in ("component", "anchor"):
            new = merged.select(F.col("id").alias(column), F.col("component").alias("new"))
            rows = rows.join(new, column, "left").withColumn(column, F.coalesce("new", column)).drop("new")
        rows = stored(rows, "crowded-pools")
    return out


def centre_branches(members: DataFrame) -> DataFrame:
    """How many ``members`` (node, id, n, c, b0, .., c0, ..) of each node go with its centre, branch by branch.

    One row (node, n0, .., crowd0, ..) per node. ``crowd0`` is the centre's branch c0 if that would keep a crowd
    together, or null if it separates the members.
    """
    numbers = range(BRANCHES)
    own = [f"c{k}" for k in numbers]
    same = members.groupBy("node", "n", *own).agg(*[F.count_if(F.col(f"b{k}") == F.col(f"c{k}")).alias(f"n{k}") for k in numbers])
    crowd = [(F.col(f"n{k}") > SMALL_NODE) & (F.col(f"n{k}") > CROWD_SHARE * F.col("n")) for k in numbers]
    return same.select("node", *own, *[f"n{k}" for k in numbers], *[F.when(x, F.col(f"c{k}")).alias(f"crowd{k}") for k, x in zip(numbers, crowd)])


def next_level(members: DataFrame, centred: DataFrame) -> DataFrame:
    """The nodes (node, id, above, n) of two members or more that ``members`` branch into.

    Sizes are counted from the members, most of which go with the centre, so that each member is placed only once.
    """
    numbers = range(BRANCHES)
    apart = F.array_distinct(F.array_compact(F.array(*[F.when(F.col(f"b{k}") != F.col(f"c{k}"), F.col(f"b{k}")) for k in numbers])))
    together = F.array_distinct(F.array_compact(F.array(*[F.when(F.col(f"crowd{k}").isNull(), F.struct(F.col(f"c{k}").alias("node"), F.col(f"n{k}").alias("n"))) for k in numbers])))
    sizes = (members.select(F.explode(apart).alias("node")).groupBy("node").agg(F.count("*").alias("n"))
             .unionByName(centred.select(F.inline(together))).where("n > 1"))
    crowds = centred.where(reduce(Column.__or__, [F.col(f"crowd{k}").isNotNull() for k in numbers])).select("node", *[f"crowd{k}" for k in numbers])
    branches = F.array_distinct(F.array_compact(F.array(*[F.when(~F.col(f"b{k}").eqNullSafe(F.col(f"crowd{k}")), F.col(f"b{k}")) for k in numbers])))
    placed = members.join(crowds, "node", "left").select("id", F.col("n").alias("above"), F.explode(branches).alias("node"))
    return placed.join(sizes, "node")


def candidate_pairs(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Distinct pairs (a, b), a < b, of ids in ``sets`` (id, tokens) that meet in a small node or with a large node's centre.

    Also the members (node, id) of large nodes that branching does not separate, if any.
    """
    roots = F.explode(F.transform(F.sequence(F.lit(0), F.lit(ROOT_TOKENS - 1)), lambda k: F.xxhash64(k, F.get("tokens", k))))
    level = sets.select("id", F.lit(None).cast("long").alias("above"), roots.alias("node"))
    level = level.join(level.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "node")
    central, levels, stuck, branched = None, [], [], []
    for depth in range(LEVELS):
        level = stored(level, f"nodes-{depth}")
        levels.append(level)
        large = level.where(F.col("n") > SMALL_NODE)
        if large.isEmpty():
            break
        if central is None:  # who shares its tokens with many stands in the middle of its group
            weights = level.groupBy("id").agg(F.sum("n").alias("weight"), F.max("n").alias("most")).where(F.col("most") > SMALL_NODE)
            central = stored(weights.drop("most").join(sets, "id"), "centrality")
        crowd = F.coalesce(F.col("n") > CROWD_SHARE * F.col("above"), F.lit(False)) | F.lit(depth + 1 == LEVELS)
        # the members of a crowd have met the centre of the node above, and are all tied to each other later
        stuck.append(large.where(crowd).select("node", "id"))
        if depth + 1 == LEVELS:
            break
        chosen = [F.lit(ROOT_TOKENS) + F.pmod(F.xxhash64("node", F.lit(k)), F.lit(TOKENS - ROOT_TOKENS)).cast("int") for k in range(BRANCHES)]
        branches = [F.xxhash64("node", c, F.get("tokens", c)).alias(f"b{k}") for k, c in enumerate(chosen)]
        parted = large.where(~crowd).join(central, "id").select("node", "id", "n", "weight", *branches)
        centres = parted.groupBy("node").agg(F.max(F.struct("weight", (-F.col("id")).alias("id"), *[f"b{k}" for k in range(BRANCHES)])).alias("c"))
        centres = centres.select("node", (-F.col("c.id")).alias("c"), *[F.col(f"c.b{k}").alias(f"c{k}") for k in range(BRANCHES)])
        members = stored(parted.drop("weight").join(centres, "node"), f"members-{depth}")
        branched.append(members)
        level = next_level(members, centre_branches(members))
    # nodes of all levels at once, as no two have the same number
    small = reduce(DataFrame.unionByName, levels).where(F.col("n") <= SMALL_NODE).groupBy("node").agg(F.sort_array(F.collect_list("id")).alias("m"))
    pairs = small.select(F.explode("m").alias("a"), "m").select("a", F.explode(F.filter("m", lambda x: x > F.col("a"))).alias("b"))
    if not branched:
        return pairs.distinct(), None
    members = reduce(DataFrame.unionByName, branched)
    pairs = pairs.unionByName(members.where("id <> c").select(F.least("id", "c").alias("a"), F.greatest("id", "c").alias("b")))
    inside = reduce(Column.__or__, [F.col(f"b{k}") == F.col(f"crowd{k}") for k in range(BRANCHES)])
    crowded = members.join(centre_branches(members), "node").where(inside).select("node", "id")
    return pairs.distinct(), stored(reduce(DataFrame.unionByName, stuck, crowded), "crowded")


def links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Confirmed pairs (a, b) among the documents ``sets`` (id, tokens) stands for."""
    left, right = (sets.select(F.col("id").alias(x), F.col("tokens").alias(f"t{x}")) for x in "ab")
    agree = F.size(F.filter(F.zip_with("ta", "tb", lambda x, y: x == y), lambda same: same))
    candidates, crowded = candidate_pairs(sets)
    pairs = stored(candidates.join(left, "a").join(right, "b").where(agree >= MIN_AGREEMENT).select("a", "b"), "candidates")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    if crowded is not None:
        ids = ids.unionByName(crowded.select(F.col("id").alias("doc_id")))
    ids = stored(ids.distinct(), "candidate-ids")
    full = docs.select("doc_id", "text").join(broadcast_if_small(ids, ids.count()), "doc_id", "left_semi")
    full = stored(full.select("doc_id", text_udf(_sets, ArrayType(LongType()))("text").alias("s")).withColumn("n", F.size("s")), "candidate-sets")
    left, right = (full.select(F.col("doc_id").alias(x), F.col("s").alias(f"s{x}")) for x in "ab")
    similar = F.arrow_udf(_similar, BooleanType())("sa", "sb")
    edges = stored(pairs.join(left, "a").join(right, "b").where(similar).select("a", "b").distinct(), "links")
    return edges if crowded is None else edges.unionByName(crowded_links(crowded, full, edges))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents of equal sets are collapsed first, so copies are never paired. ``component_id`` is the smallest
    doc_id reachable over links. A text without words is linked with nothing. Rows that share a doc_id belong to one
    component; a row without a doc_id takes the component of its exact copies, and is kept if it has none.
    """
    sketched = stored(docs.select("doc_id", text_udf(_sketch, SKETCH)("text").alias("k")).select("doc_id", "k.*"), "sketches")
    some = sketched.where("n_shingles > 0")
    groups = stored(some.groupBy("set1", "set2").agg(F.min("doc_id").alias("id"), F.first("tokens").alias("tokens")), "equal-sets")
    own = stored(sketched.drop("tokens").join(groups.drop("tokens"), ["set1", "set2"], "left"), "set-members")
    edges = links(docs, groups.where("id is not null").select("id", "tokens"))
    # a doc_id that stands for several texts ties them together
    shared = (own.where("doc_id is not null and id is not null").groupBy("doc_id").agg(F.min("id").alias("a"), F.max("id").alias("z"))
              .where("a < z").select("doc_id", "a"))
    tied = own.join(shared, "doc_id").where("id > a").select("a", F.col("id").alias("b"))
    found = components(edges.unionByName(tied))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("doc_id"))
    return own.join(found, "id", "left").select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def _without_copies(docs: DataFrame) -> DataFrame:
    """The rows without a doc_id whose shingles no row with one has exactly."""
    sketch = text_udf(_sketch, SKETCH)("text").alias("k")
    named = docs.where("doc_id is not null").select(sketch).where("k.n_shingles > 0").select("k.set1", "k.set2").distinct()
    lone = docs.where("doc_id is null").select(F.struct(*docs.columns).alias("row"), sketch).select("row", "k.set1", "k.set2")
    return lone.join(named, ["set1", "set2"], "left_anti").select("row.*")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents with one of each near-duplicate group left, with their own columns.

    Of rows that repeat a kept doc_id, one stays; rows without a doc_id go only if a document with one equals them.
    """
    found = stored(near_duplicate_groups(docs), "duplicate-groups")
    gone = found.where("not kept").select("doc_id").distinct()
    repeated = found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(broadcast_if_small(gone, gone.count()), "doc_id", "left_anti")
    if not found.where("doc_id is null and not kept").isEmpty():
        kept = kept.where("doc_id is not null").unionByName(_without_copies(docs))
    n = repeated.count()
    if n:
        few = broadcast_if_small(repeated, n)
        kept = kept.join(few, "doc_id", "left_anti").unionByName(kept.join(few, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(docs.columns)
