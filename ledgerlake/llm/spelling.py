"""Spelling variants: words that differ in one letter, grouped under the form that is far more frequent.

Near words are found with an index of variable-length grams. Every gram of ``shortest`` letters is in the dictionary, and a
gram that many words hold is followed by all its longer continuations. A word is cut into the longest dictionary gram at
each of its letters, so common stretches give long and rarer grams. How far a gram reaches is decided by its own letters
alone, so one changed letter touches only the grams that cover it. With ``a`` the most grams that cover one letter, two
near words have one of their ``a + 1`` rarest grams in common; a word is listed under these only.

Words are compared within lengths ``k`` and ``k - 1``, with grams of at most ``k - shortest`` letters. This leaves every
change a gram it does not touch, and keeps lists short: a list holds either a rare gram or all but a few letters of its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import small_batches, stored
from ledgerlake.operators.sizing import broadcast_if_small

LETTERS = "a-zÀ-ÿ"
# Texts are searched in stretches of about this many characters, and this many words are counted before they are handed on.
STRETCH, HELD_WORDS = 1 << 20, 200_000
# A gram that more words hold than this is followed by its continuations, up to the longest gram.
COMMON, LONGEST = 40, 12


def stretches(text: str) -> Iterator[str]:
    """``text`` with A to Z lowered, in pieces that end between words."""
    gap, at = re.compile(f"[^A-Z{LETTERS}]"), 0
    while at < len(text):
        end = gap.search(text, at + STRETCH)
        end = end.start() if end else len(text)
        yield text[at:end].encode().lower().decode()
        at = end


def word_counts(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """(word, n): the runs of letters in all texts of at least ``min_length`` letters, A to Z lowered, and how often they occur."""
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for piece in stretches("\n".join(t for t in batch.column(0).to_pylist() if t)):
                found.update(word.findall(piece))
                if len(found) > HELD_WORDS:
                    yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
                    found.clear()
        yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    small_batches(docs.sparkSession)
    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def listed_grams(word: str, common: dict[str, int], longer: int, shortest: int) -> list[str]:
    """The grams under which ``word`` is listed among words of ``longer`` letters and one fewer; ``common`` has the words per common gram."""
    longest = min(longer - shortest, LONGEST)
    grams, covering = set(), [0] * (len(word) + 1)
    for start in range(len(word) - shortest + 1):
        end = start + shortest
        while end - start < longest and end < len(word) and word[start:end] in common:
            end += 1
        gram = word[start:end]
        grams.add(gram)
        # a common gram at the word's end would go on if a letter were added
        for i in range(start, end + (end == len(word) and end - start < longest and gram in common)):
            covering[i] += 1
    return sorted(grams, key=lambda g: (common.get(g, 0), g))[: max(covering) + 1]


def near_words(words: DataFrame, min_length: int = 6) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter, both ways."""
    shortest = min_length // 2
    size = F.char_length("word")
    starts = F.sequence(F.lit(1), size - shortest + 1)
    grams = F.flatten(F.transform(starts, lambda s: F.transform(
        F.sequence(F.lit(shortest), F.least(F.lit(LONGEST), size - s + 1)), lambda n: F.substring(F.col("word"), s, n))))
    held = words.where(size >= min_length).select("word", F.explode(F.array_distinct(grams)).alias("gram"))
    common = stored(held.groupBy("gram").agg(F.count("*").alias("words")).where(F.col("words") > COMMON), "common-grams")
    of_word = held.join(broadcast_if_small(common, common.count()), "gram").groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("gram", "words"))).alias("common"))

    def lists(word: pa.Array, common: pa.Array) -> pa.Array:
        found = []
        for w, c in zip(word.to_pylist(), common.to_pylist()):
            known = dict(c or ())
            found.append([(k, g) for k in (len(w), len(w) + 1) for g in listed_grams(w, known, k, shortest)])
        return pa.array([[{"longer": k, "gram": g} for k, g in f] for f in found], pa.list_(pa.struct([("longer", pa.int32()), ("gram", pa.string())])))

    lists.__annotations__ = {"word": pa.Array, "common": pa.Array, "return": pa.Array}
    cut = F.arrow_udf(lists, "array<struct<longer: int, gram: string>>")
    index = stored(words.where(size >= min_length).join(of_word, "word", "left").select(
        "word", "n", F.explode(cut("word", "common")).alias("g")).select("word", "n", "g.*"), "gram-lists")
    other = index.select("longer", "gram", F.col("word").alias("near"), F.col("n").alias("near_n"))
    is_pair = ((F.char_length("word") == F.col("longer"))
               & ((F.char_length("near") < F.col("longer")) | (F.col("word") < F.col("near")))
               & (F.levenshtein("word", "near", 1) == 1))
    pairs = index.join(other, ["longer", "gram"]).where(is_pair).select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("p")).select("p.*")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each word of at least ``min_length`` letters and ``min_count`` occurrences.

    A word is a whole run of letters with A to Z lowered. ``form`` is the most frequent word one letter away (of equals, the
    first in code-point order) if it occurs at least ``times`` as often, ``root`` the last form reached from form to form, or
    the word itself. Null and empty texts hold no words, copies of a text count each, and no texts give no rows.
    """
    words = stored(word_counts(docs, min_length).where(F.col("n") >= min_count), "words")
    best = near_words(words, min_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    # each form is ``times`` as frequent as its word, which bounds the steps to a root; each round doubles those taken
    links, most = formed.where("form is not null").select("word", F.col("form").alias("root")), words.agg(F.max("n")).first()[0] or 1
    steps = 1
    while steps < math.log(most, times):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        steps *= 2
    return formed.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
