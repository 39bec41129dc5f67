"""Finding test items in training texts.

The items form a small inverted index with BM25 weights, each item's scaled so that a passage with all of its
words scores 1. Every passage of every document is a query. Block-max WAND returns all items that score above
the threshold: items of similar length form blocks, and the sum of each query word's largest weight in a block
bounds what any item there can score. That test is made for all passages at once and dismisses nearly all pairs
of passage and block; the rest are searched list by list. A retrieved item counts as leaked if the passage also repeats its
question and its answer word by word in order; a changed, missing or added word costs one word.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from ledgerlake.llm.storage import text_udf
from ledgerlake.llm.words import EXACT, PUNCTUATION, U64, Block, blocks, distinct, find

K1, B = 1.2, 0.75
# Items per block at least, and blocks at most.
BLOCK_ITEMS, MAX_BLOCKS = 4, 64
# One index holds at most this many items; a larger test set is searched in several passes, with the same results.
MAX_INDEX_ITEMS = 100_000
HIT = StructType([StructField("item_id", LongType()), StructField("start_word", LongType()), StructField("score", DoubleType()),
                  StructField("question_overlap", DoubleType()), StructField("answer_overlap", DoubleType())])


@dataclass
class Postings:
    """The items of one block that hold a word, ascending, and its weight in each."""

    items: list[int]
    weights: list[float]
    top: float


@dataclass
class ItemCounts:
    """What BM25 and the passage size need to know of all items, whichever index they are in."""

    items: int
    words: int
    longest: int
    vocabulary: np.ndarray
    having: np.ndarray  # how many items have each word of the vocabulary

    @classmethod
    def of(cls, items: list[np.ndarray]) -> ItemCounts:
        terms = np.concatenate([np.zeros(0, U64), *map(np.unique, items)])
        lengths = [len(w) for w in items]
        return cls(len(items), sum(lengths), max([1, *lengths]), *np.unique(terms, return_counts=True))

    def __add__(self, other: ItemCounts) -> ItemCounts:
        vocabulary = np.union1d(self.vocabulary, other.vocabulary)
        having = np.zeros(len(vocabulary), np.int64)
        for x in (self, other):
            having[np.searchsorted(vocabulary, x.vocabulary)] += x.having
        return ItemCounts(self.items + other.items, self.words + other.words, max(self.longest, other.longest), vocabulary, having)


def item_words(items: list[tuple[int, str, str]]) -> list[np.ndarray]:
    """Word hashes of all questions, then of all answers."""
    words: list[np.ndarray] = []
    for part in (1, 2):
        for b in blocks(pa.array([x[part] for x in items], pa.string()), PUNCTUATION):
            h = b.word_hashes(EXACT)
            words += [h[b.word_offsets[d]: b.word_offsets[d + 1]] for d in range(b.n_docs)]
    return words


def whole_items(words: list[np.ndarray]) -> list[np.ndarray]:
    """Each item's question and answer in one, from ``item_words``."""
    n = len(words) // 2
    return [np.concatenate([words[i], words[n + i]]) for i in range(n)]


def edits(part: np.ndarray, passage: np.ndarray) -> int:
    """The fewest changed, missing and added words between ``part`` and any stretch of ``passage``."""
    at = np.arange(len(passage) + 1)
    row = np.zeros(len(at), np.int64)
    for word in part:
        now = row + 1
        now[1:] = np.minimum(now[1:], row[:-1] + (passage != word))
        row = np.minimum.accumulate(now - at) + at
    return int(row.min())


class ItemIndex:
    """Items as rows (item_id, question, answer); an item without words is never found.

    ``counts`` covers all items of the test set if this index holds only some.
    """

    def __init__(self, items: list[tuple[int, str, str]], counts: ItemCounts | None = None):
        items = sorted(items, key=lambda x: len(x[1] or "") + len(x[2] or ""))
        self.ids = [i for i, _, _ in items]
        n, self.parts = len(items), item_words(items)
        whole = whole_items(self.parts)
        own = ItemCounts.of(whole)
        counts = counts or own
        self.longest, mean = counts.longest, max(1.0, counts.words / max(1, counts.items))
        self.vocabulary = own.vocabulary
        df = counts.having[np.searchsorted(counts.vocabulary, own.vocabulary)]
        idf = np.log1p((counts.items - df + 0.5) / (df + 0.5))
        term, item, weight = [], [], []
        for i, words in enumerate(whole):
            terms, tf = np.unique(words, return_counts=True)
            if len(terms):
                at = np.searchsorted(self.vocabulary, terms)
                w = idf[at] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(words) / mean))
                term.append(at), item.append(np.full(len(at), i)), weight.append(w / w.sum())
        term, item, weight = (np.concatenate(x) if x else np.zeros(0, int) for x in (term, item, weight))
        width = max(BLOCK_ITEMS, -(-n // MAX_BLOCKS))
        block = item // width
        # tops[t, g]: the largest weight of word t in block g
        self.tops = np.zeros((len(self.vocabulary), max(1, -(-n // width))), np.float32)
        np.maximum.at(self.tops, (term, block), weight)
        self.postings: dict[tuple[int, int], Postings] = {}
        order = np.lexsort((item, block, term))
        term, block, item, weight = term[order], block[order], item[order], weight[order]
        cut = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (block[1:] != block[:-1]), True]) if len(term) else [0]
        for a, z in zip(cut[:-1], cut[1:]):
            self.postings[int(term[a]), int(block[a])] = Postings(item[a:z].tolist(), weight[a:z].tolist(), float(weight[a:z].max()))

    def search(self, terms: np.ndarray, block: int, threshold: float) -> list[tuple[int, float]]:
        """All items of a block scoring at least ``threshold`` for a query of distinct words, by WAND."""
        lists = [[p, 0] for t in terms.tolist() if (p := self.postings.get((t, block)))]
        found = []
        while True:
            lists = [c for c in lists if c[1] < len(c[0].items)]
            lists.sort(key=lambda c: c[0].items[c[1]])
            bound, pivot = 0.0, None
            for p, at in lists:
                bound += p.top
                if bound >= threshold - 1e-5:
                    pivot = p.items[at]
                    break
            if pivot is None:
                return found
            score = 0.0
            for c in lists:
                p, at = c
                if p.items[at] > pivot:
                    break
                at = bisect_left(p.items, pivot, at)
                if at < len(p.items) and p.items[at] == pivot:
                    score += p.weights[at]
                    at += 1
                c[1] = at
            if score >= threshold - 1e-5:
                found.append((pivot, score))

    def leaks(self, b: Block, threshold: float, overlap: float) -> list[list[tuple]]:
        """Per document of the block, the items it repeats, each once, at its best passage.

        A passage is two steps long and a step is the longest item's length, so every item lies whole in a passage.
        """
        out: list[list[tuple]] = [[] for _ in range(b.n_docs)]
        hashes, step = b.word_hashes(EXACT), self.longest
        doc = np.repeat(np.arange(b.n_docs), b.n_words)
        steps = -(-b.n_words // step)
        first_step = np.r_[0, np.cumsum(steps + 1)]  # one spare step keeps documents apart
        place = first_step[doc] + (np.arange(len(doc)) - b.word_offsets[doc]) // step
        term = find(self.vocabulary, hashes)
        place, term = place[term >= 0], term[term >= 0]
        # passage p holds steps p and p + 1; each word is in two passages
        size = max(1, len(self.vocabulary))
        pairs = distinct(np.concatenate([place, np.maximum(place - 1, 0)]) * size + np.concatenate([term, term]))
        passage, term = pairs // size, pairs % size
        heads = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]]) if len(pairs) else np.zeros(0, int)
        bounds = np.add.reduceat(self.tops[term], heads) if len(pairs) else np.zeros((0, 1))
        best: dict[tuple[int, int], tuple] = {}
        for k, block in np.argwhere(bounds >= threshold - 1e-5).tolist():
            p = int(passage[heads[k]])
            found = self.search(term[heads[k]: heads[k + 1] if k + 1 < len(heads) else None], block, threshold)
            d = int(np.searchsorted(first_step, p, "right")) - 1
            if not found or p - first_step[d] >= steps[d]:
                continue
            start = int(b.word_offsets[d]) + (p - int(first_step[d])) * step
            h = hashes[start: min(start + 2 * step, int(b.word_offsets[d + 1]))]
            for item, score in found:
                if (d, item) in best and score <= best[d, item][2]:
                    continue
                parts = self.parts[item], self.parts[len(self.ids) + item]
                lost = [edits(part, h) for part in parts]
                # one word may differ in a part however short it is, but not too many in the whole item
                if (all(n <= max(1, (1 - overlap) * len(part)) for n, part in zip(lost, parts))
                        and sum(lost) <= (1 - overlap) * sum(map(len, parts))):
                    shares = [1 - n / max(1, len(part)) for n, part in zip(lost, parts)]
                    best[d, item] = (self.ids[item], start - int(b.word_offsets[d]), score, *shares)
        for (d, _), hit in sorted(best.items()):
            out[d].append(hit)
        return out


def question_and_answer(items: DataFrame) -> DataFrame:
    """Split plain test items (item_id, text): the last sentence is the answer, the rest the question.

    An item of one sentence is all question.
    """
    parts = r"(?s)^(.*\S[.!?])\s+(\S.*)$"
    split = F.regexp_like("text", F.lit(parts))
    return items.select("item_id", F.when(split, F.regexp_extract("text", parts, 1)).otherwise(F.col("text")).alias("question"),
                        F.when(split, F.regexp_extract("text", parts, 2)).alias("answer"))


def indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """The items in as few indexes as hold them, all weighted by the counts of the whole test set."""
    parts = max(1, -(-items.count() // MAX_INDEX_ITEMS))

    def part(k: int) -> list[tuple[int, str, str]]:
        own = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == k)
        return [tuple(r) for r in own.select("item_id", F.lower("question"), F.lower("answer")).collect()]

    counts = reduce(ItemCounts.__add__, (ItemCounts.of(whole_items(item_words(part(k)))) for k in range(parts)))
    return (ItemIndex(part(k), counts) for k in range(parts))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.75, overlap: float = 0.75) -> DataFrame:
    """One row per document and test item it repeats: doc_id, item_id, start_word, score, question_overlap, answer_overlap.

    ``items`` has item_id, question and answer. Case and punctuation don't count.
    The overlaps are the shares of words repeated in order; a single word may differ even in a short answer. Null or empty texts match
    nothing, nor do items without words; a missing answer counts as found. Repeated documents each get rows.
    """
    out = None
    for index in indexes(items):
        hits = text_udf(lambda b, index=index: pa.array(
            [[dict(zip(HIT.names, hit)) for hit in d] for d in index.leaks(b, threshold, overlap)],
            pa.list_(pa.struct([("item_id", pa.int64()), ("start_word", pa.int64()), *[(n, pa.float64()) for n in HIT.names[2:]]]))),
            ArrayType(HIT), PUNCTUATION)
        found = docs.select("doc_id", F.inline(hits(F.lower("text"))))
        out = found if out is None else out.unionByName(found)
    return out


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.75, overlap: float = 0.75) -> DataFrame:
    """The documents that repeat no test item, with their own columns; texts are not shuffled."""
    for index in indexes(items):
        clean = text_udf(lambda b, index=index: pa.array([not d for d in index.leaks(b, threshold, overlap)], pa.bool_()), BooleanType(), PUNCTUATION)
        docs = docs.where(clean(F.lower("text")))
    return docs
