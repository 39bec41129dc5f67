"""Removing long passages that earlier documents hold already, found by recompression.

Recompression rewrites every text by the same rules in rounds: first runs of one word get a name, then pairs of
neighbouring symbols. A name is a hash of what it stands for, so all tasks give equal names without meeting. Which
symbols join depends on themselves alone, so two copies of a passage are rewritten alike but for a few words at
either end. Every window of ``WINDOW`` words is represented by the highest symbol well inside it; windows can only be
equal if those agree. Spark counts these symbols, keeps those that several documents share, and only windows around
them are compared, by a 128-bit hash of all their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ledgerlake.llm.storage import stored, text_udf
from ledgerlake.llm.words import EXACT, U64, WORD_BASE, Block, blocks, distinct, mix, prefix, stretch
from ledgerlake.operators.sizing import broadcast_if_small

WINDOW = 50
# A named run has at most this many words; then come rounds of pairs, each with its longest symbol.
RUN_WORDS, PAIR_WORDS = 2, (4, 7, 7)
# At either end of a passage, each round can spoil one symbol of the round before.
SPOILT = (RUN_WORDS - 1) + RUN_WORDS + PAIR_WORDS[0] + (PAIR_WORDS[1] - 1)
LONGEST = PAIR_WORDS[-1]
# Places where a symbol may start and lie in the sound part of a window whatever its length.
SOUND = WINDOW - 2 * SPOILT - LONGEST + 1
assert SOUND >= LONGEST, "every window must hold a sound symbol"
# Lists of numbers per document are broadcast up to this many numbers in all.
MAX_BROADCAST_NUMBERS = 5_000_000


def symbols(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, first word and length in words of each symbol after all rounds."""
    name, at, size, doc = words, np.arange(len(words)), np.ones(len(words), np.int64), doc
    if not len(name):
        return name, at, size
    # runs
    heads = np.flatnonzero(np.r_[True, (name[1:] != name[:-1]) | (doc[1:] != doc[:-1])])
    lengths = np.diff(np.r_[heads, len(name)])
    named = (lengths > 1) & (lengths <= RUN_WORDS)
    keep = np.ones(len(name), bool)
    run = np.repeat(named, lengths)
    keep[run] = False
    keep[heads[named]] = True
    name, size = name.copy(), size.copy()
    name[heads[named]] = mix(name[heads[named]] + U64(WORD_BASE) * lengths[named].astype(U64))
    size[heads[named]] = lengths[named]
    name, at, size, doc = name[keep], at[keep], size[keep], doc[keep]
    # pairs: a symbol's side is a bit of its name, another one in each round, so no symbol is in two pairs
    for k, most in enumerate(PAIR_WORDS):
        left = (name >> U64(60 - k)) & U64(1) == 0
        joins = left[:-1] & ~left[1:] & (doc[1:] == doc[:-1]) & (size[1:] + size[:-1] <= most)
        first = np.flatnonzero(joins)
        name, size = name.copy(), size.copy()
        name[first] = mix(name[first] * U64(WORD_BASE) + name[first + 1] + U64(k + 1))
        size[first] += size[first + 1]
        keep = np.ones(len(name), bool)
        keep[first + 1] = False
        name, at, size, doc = name[keep], at[keep], size[keep], doc[keep]
    return name, at, size


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out, done = np.minimum(out[:-step], out[step:]), done + step
    return out


def window_symbols(b: Block, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The representing symbol, first word and document of each window: the longest one, of equals the least name."""
    at, doc = b.windows(WINDOW)
    if not len(at):
        return np.zeros(0, np.int64), at, doc
    name, start, size = symbols(words, np.repeat(np.arange(b.n_docs), b.n_words))
    best = np.full(len(words), np.iinfo(np.int64).max)
    best[start] = ((LONGEST - size) << 59) | (name >> U64(5)).astype(np.int64)
    return sliding_min(best, SOUND)[at + SPOILT], at, doc


def _lists(values: np.ndarray, doc: np.ndarray, n_docs: int) -> pa.Array:
    """One list per document; ``doc`` ascends."""
    cut = pa.array(np.searchsorted(doc, np.arange(n_docs + 1)), pa.int32())
    return pa.ListArray.from_arrays(cut, values if isinstance(values, pa.Array) else pa.array(values))


def _symbol_lists(b: Block) -> pa.Array:
    symbol, _, doc = window_symbols(b, b.word_hashes(EXACT))
    new = np.r_[True, (symbol[1:] != symbol[:-1]) | (doc[1:] != doc[:-1])][: len(symbol)]
    return _lists(symbol[new], doc[new], b.n_docs)


SEGMENT = StructType([StructField("symbol", LongType()), StructField("segment", LongType()), StructField("start", IntegerType()),
                      StructField("windows", ArrayType(LongType()))])


def _segments(b: Block, shared: pa.Array) -> pa.Array:
    """Stretches of windows represented by one shared symbol: a hash of all their words, and one per window."""
    words = b.word_hashes(EXACT)
    symbol, at, doc = window_symbols(b, words)
    wanted = shared.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(b.n_docs), shared.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    salted = lambda s, d: mix(s.astype(U64) + d.astype(U64) * U64(WORD_BASE))
    hit = np.isin(salted(symbol, doc), distinct(salted(wanted, owner)))
    symbol, at, doc = symbol[hit], at[hit], doc[hit]
    if not len(at):
        return pa.array([[]] * b.n_docs, pa.list_(pa.struct([("symbol", pa.int64()), ("segment", pa.int64()), ("start", pa.int32()), ("windows", pa.list_(pa.int64()))])))
    heads = np.flatnonzero(np.r_[True, (symbol[1:] != symbol[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)])
    ends = np.r_[heads[1:], len(at)]
    sums = prefix(words, WORD_BASE)
    windows = stretch(sums, at, at + WINDOW, WORD_BASE).view(np.int64)
    whole = stretch(sums, at[heads], at[ends - 1] + WINDOW, WORD_BASE).view(np.int64)
    rows = pa.StructArray.from_arrays(
        [pa.array(symbol[heads]), pa.array(whole), pa.array((at - b.word_offsets[doc])[heads], pa.int32()),
         pa.ListArray.from_arrays(pa.array(np.r_[heads, len(at)], pa.int32()), pa.array(windows))], SEGMENT.names)
    return _lists(rows, doc[heads], b.n_docs)


def _merged(ranges: pa.Array) -> pa.Array:
    """Ranges (start, number of windows) as the words they cover: flat lists start, end, start, end ..."""
    out = []
    for row in ranges.to_pylist():
        flat: list[int] = []
        for r in sorted(row, key=lambda r: r["start"]):
            if flat and r["start"] <= flat[-1]:
                flat[-1] = max(flat[-1], r["start"] + r["n"] + WINDOW - 1)
            else:
                flat += [r["start"], r["start"] + r["n"] + WINDOW - 1]
        out.append(flat)
    return pa.array(out, pa.list_(pa.int32()))


def _beside(docs: DataFrame, per_doc: DataFrame, column: str) -> DataFrame:
    """``docs`` with a list column of ``per_doc``, which is broadcast if its measured size allows; else both are shuffled."""
    size = per_doc.agg(F.sum(F.size(column) + 4)).first()[0] or 0
    per_doc = per_doc.withColumnRenamed("doc_id", "_own_id")
    return docs.join(broadcast_if_small(per_doc, size, MAX_BROADCAST_NUMBERS), F.col("doc_id") == F.col("_own_id"), "left").drop("_own_id")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc_id, ranges): the words to remove, as flat lists start, end (exclusive), start, end ..., in documents that have any.

    A word goes if a window of ``WINDOW`` words that covers it also starts in a document with a smaller doc_id.
    Rows that share a doc_id are one document here; rows without one neither lose words nor cost others any.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    held = stored(texts.select("doc_id", text_udf(_symbol_lists, ArrayType(LongType()))("text").alias("symbols")), "passage-symbols")
    held = held.select("doc_id", F.explode("symbols").alias("symbol"))
    shared = held.groupBy("symbol").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    marks = stored(held.join(shared.select("symbol"), "symbol").groupBy("doc_id").agg(F.collect_set("symbol").alias("shared")), "shared-symbols")
    segments = stored(_beside(texts, marks, "shared").where("shared is not null").select(
        "doc_id", F.inline(text_udf(_segments, ArrayType(SEGMENT))("text", "shared"))), "shared-segments")
    # most repeats are whole segments; only where a symbol stands in different ones are single windows compared,
    # and there only those of each segment's first holder, since nobody holds them earlier
    firsts = stored(segments.groupBy("symbol", "segment").agg(F.min("doc_id").alias("first")), "segment-holders")
    varied = firsts.groupBy("symbol").agg(F.count("*").alias("n")).where("n > 1").select("symbol")
    known = segments.join(firsts, ["symbol", "segment"])
    single = known.where("doc_id = first").join(varied, "symbol").select(
        "symbol", "doc_id", "start", F.posexplode("windows").alias("i", "window"))
    single = stored(single, "single-windows")
    earliest = single.groupBy("symbol", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    parts = known.where("doc_id > first").select("doc_id", "start", F.size("windows").alias("n")).unionByName(
        single.join(earliest, ["symbol", "window"]).where("doc_id > first").select(
            "doc_id", (F.col("start") + F.col("i")).alias("start"), F.lit(1).alias("n")))
    merge = F.arrow_udf(_annotated(_merged), ArrayType(IntegerType()))
    return stored(parts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("r")).select("doc_id", merge("r").alias("ranges")), "repeated-ranges")


def _annotated(f: Callable) -> Callable:
    f.__annotations__ = {**{a: pa.Array for a in f.__code__.co_varnames[: f.__code__.co_argcount]}, "return": pa.Array}
    return f


def _kept_words(text: str | None, ranges: list[int] | None) -> tuple[int, int, str]:
    words = (text or "").encode().split()  # bytes split at ASCII white space only
    n = len(words)
    for start, end in reversed(list(zip((ranges or [])[::2], (ranges or [])[1::2]))):
        del words[start:end]
    return n, n - len(words), hashlib.sha256(b" ".join(words)).hexdigest()


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document: n_words, n_removed and the SHA-256 of the words kept, joined by single spaces. Null texts have none."""
    kind = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_sha256", StringType())])

    def digest(text: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = [_kept_words(t.as_py(), r.as_py()) for t, r in zip(text, ranges)]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))], kind.names)

    rows = _beside(docs.select("doc_id", "text"), repeated_ranges(docs), "ranges")
    return rows.select("doc_id", F.arrow_udf(_annotated(digest), kind)("text", "ranges").alias("r")).select("doc_id", "r.*")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; all else, white space included, stays as it is.

    A document of which nothing is left keeps its row with an empty text.
    """

    def cut(text: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for t, r in zip(text, ranges):
            t, r = t.as_py(), r.as_py()
            if t is not None and r:
                (b,) = blocks(pa.array([t]))
                raw, parts, at = t.encode(), [], 0
                for start, end in zip(r[::2], r[1::2]):
                    parts.append(raw[at: b.starts[start]])
                    at = int(b.starts[end]) if end < len(b.starts) else len(raw)
                t = b"".join([*parts, raw[at:]]).decode()
            out.append(t)
        return pa.array(out, pa.string())

    rows = docs.select("doc_id", F.struct("*").alias("row"))
    rows = _beside(rows, repeated_ranges(docs), "ranges")
    cleaned = F.arrow_udf(_annotated(cut), StringType())(F.col("row.text"), F.col("ranges"))
    return rows.select(*[(F.when(F.col("ranges").isNull(), F.col("row.text")).otherwise(cleaned).alias(c) if c == "text" else F.col("row")[c].alias(c))
                         for c in docs.columns])
