"""Quality rules whose cutoffs are certified on labelled documents.

Each rule measures one share of a text (symbols, repeated lines, repeated words, capitals)
and rejects a document whose share lies above a cutoff. For every stratum (language) one chain
of joint settings of all rules is tested from the mildest to the strictest: a setting is certified
while the exact binomial tail refutes that it rejects more than ``max_false_rejection`` of good
documents. The error probability is divided over the strata (Bonferroni); within a chain no further
correction is needed, as testing stops at the first failure and the chain is laid without a look at
the good documents it is tested on. With probability ``1 - error``, the rules reject at most
``max_false_rejection`` of the good documents of every stratum. A stratum with too few labels gets
no cutoffs, so it loses nothing to the rules.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlake.llm.storage import stored, text_udf
from ledgerlake.llm.words import CHAR_BASE, EXACT, U64, WORD_BASE, Block, mix, per_doc, prefix, stretch
from ledgerlake.operators.sizing import broadcast_if_small

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
# Shares are cut at multiples of 1 / STEPS.
STEPS = 200
# Good documents of other strata that suffice to lay a stratum's chain of settings.
MIN_GUIDES = 150
RULES = ("symbols", "repeated_lines", "repeated_words", "capitals")
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def _repeats(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which elements equal another one of their document, and which equal an earlier one."""
    key = mix(hashes + doc.astype(U64) * U64(WORD_BASE))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    any_, earlier = np.zeros(len(key), bool), np.zeros(len(key), bool)
    earlier[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, earlier


def _measure(b: Block) -> pa.Array:
    sums = prefix(EXACT[b.data], CHAR_BASE)
    words = stretch(sums, b.starts, b.ends, CHAR_BASE)
    # lines that hold a word
    breaks = np.flatnonzero(b.data == 10)
    starts, ends = np.sort(np.r_[b.offsets[:-1], breaks + 1]), np.sort(np.r_[breaks, b.offsets[1:]])
    full = np.searchsorted(b.starts, ends) > np.searchsorted(b.starts, starts)
    starts, ends = starts[full], ends[full]
    line_offsets = np.searchsorted(starts, b.offsets)
    line_doc = np.repeat(np.arange(b.n_docs), np.diff(line_offsets))
    _, again = _repeats(stretch(sums, starts, ends, CHAR_BASE), line_doc)
    # words covered by a window of words that occurs twice in the document
    at, doc = b.windows(REPEAT_WINDOW)
    sums = prefix(words, WORD_BASE)
    repeated, _ = _repeats(stretch(sums, at, at + REPEAT_WINDOW, WORD_BASE), doc)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, at[repeated], 1)
    np.add.at(edges, at[repeated] + REPEAT_WINDOW, -1)
    covered = edges.cumsum()[:-1] > 0
    values = (b.n_words, per_doc(b.inside & (b.data & 0xC0 != 0x80), b.offsets), per_doc(SYMBOLS[b.data], b.offsets),
              np.diff(line_offsets), per_doc(again, line_offsets), per_doc(covered, b.word_offsets),
              per_doc((b.data >= 65) & (b.data <= 90), b.offsets))
    return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], list(MEASURES))


measures = text_udf(_measure, StructType([StructField(m, LongType()) for m in MEASURES]), once=True)


def base_failed(m: Column) -> Column:
    """Too short, or mostly made of repeated stretches; no labels are needed to reject these."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def rule_steps(m: Column) -> Column:
    """Per rule, the measured share in whole steps of ``1 / STEPS``."""
    shares = ((m["n_symbols"], m["word_chars"]), (m["n_dup_lines"], m["n_lines"]),
              (m["n_repeat_words"], m["n_words"]), (m["n_capitals"], m["word_chars"]))
    return F.create_map(*[x for rule, (part, whole) in zip(RULES, shares) for x in (
        F.lit(rule), F.least(F.lit(STEPS), F.floor(STEPS * part / F.greatest(whole, F.lit(1)))).cast("int"))])


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), exact for any n: the regularised incomplete beta function."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1 - p
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x > (a + 1) / (a + b + 2):
        return 1 - front * _beta_fraction(b, a, 1 - x) / b
    return front * _beta_fraction(a, b, x) / a


def _beta_fraction(a: float, b: float, x: float) -> float:
    """The continued fraction of the incomplete beta function, evaluated term by term."""
    tiny = 1e-300
    c, d = 1.0, 1 / ((1 - (a + b) * x / (a + 1)) or tiny)
    out = d
    for m in range(1, 100_000):
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / ((1 + term * d) or tiny), (1 + term / c) or tiny
            out *= c * d
        if abs(c * d - 1) < 1e-14:
            break
    return out


def settings_chain(bad: np.ndarray, n_bad: np.ndarray, guide: np.ndarray, n_guide: np.ndarray) -> list[tuple[int, ...]]:
    """Joint settings, each one step stricter than the one before in one rule.

    ``bad`` and ``guide`` (good documents that take no part in the test) hold a row of steps per kind of document,
    with their counts. The rule that catches most further bad documents for the good ones lost is tightened next, as
    long as the share of bad ones gained is over ten times that of good ones lost.
    """
    now, chain = [STEPS] * len(RULES), []
    all_bad, all_guide = max(n_bad.sum(), 1), max(n_guide.sum(), 1)
    while len(bad):
        best, move = 0.0, None
        for k in range(len(RULES)):
            # caught[c]: the share with more than c steps
            caught, lost = (np.bincount(x[:, k], n, STEPS + 1)[::-1].cumsum()[::-1][1:] / total
                            for x, n, total in ((bad, n_bad, all_bad), (guide, n_guide, all_guide)))
            value = np.where(caught > 10 * lost + 1e-12, caught / (lost + 1 / all_guide), 0)[::-1]
            if value.max() > best + 1e-12:
                best, move = value.max(), (k, STEPS - 1 - int(value.argmax()))
        if move is None:
            break
        k, cutoff = move
        while now[k] > cutoff:
            now[k] -= 1
            chain.append(tuple(now))
        (bad, n_bad), (guide, n_guide) = ((x[x[:, k] <= cutoff], n[x[:, k] <= cutoff]) for x, n in ((bad, n_bad), (guide, n_guide)))
    return chain


def choose_setting(chain: list[tuple[int, ...]], good: np.ndarray, n_good: np.ndarray, bad: np.ndarray, n_bad: np.ndarray,
                   alpha: float, error: float) -> tuple[int, ...] | None:
    """The certified setting of the chain that serves best: documents above any of its cutoffs are rejected.

    Of the certified settings, the one with the largest share of bad documents rejected less ten times that of
    good ones is taken, the mildest if several tie; none if no certified setting gains anything.
    """
    n, best, gain = int(n_good.sum()), None, 0.0
    for setting in chain:
        rejected = int(n_good[(good > setting).any(1)].sum())
        if n == 0 or binomial_tail(rejected, n, alpha) > error:
            break
        now = n_bad[(bad > setting).any(1)].sum() / max(n_bad.sum(), 1) - 10 * rejected / n
        if now > gain + 1e-12:
            best, gain = setting, now
    return best


def certified_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """(stratum, cutoffs: map of rule to step) from rows (doc_id, stratum, steps, good).

    A stratum's chain is laid by its bad documents and the good ones of all other strata. If those are fewer than
    ``MIN_GUIDES``, a quarter of its own good ones guide the chain too and are left out of the test. Labelled documents
    are first counted per stratum and steps, so a task sees kinds of documents and not each of them.
    """
    spare = (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("spare")
    steps = [F.col("steps")[rule].alias(rule) for rule in RULES]
    counts = stored(labelled.select("stratum", "good", spare, *steps).groupBy("stratum", "good", "spare", *RULES).agg(F.count("*").alias("n")), "rule-counts")
    strata = max(1, counts.select("stratum").distinct().count())
    good = counts.where("good").groupBy(*RULES).agg(F.sum("n").alias("n")).toPandas()
    level = error / strata

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        def kinds(x: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
            return x[list(RULES)].to_numpy(np.int64).reshape(-1, len(RULES)), x["n"].to_numpy(np.int64)

        own, bad = rows[rows["good"]], kinds(rows[~rows["good"]])
        others = pd.concat([good, own[[*RULES, "n"]].assign(n=-own["n"])]).groupby(list(RULES), as_index=False)["n"].sum()
        others = others[others["n"] > 0]
        if others["n"].sum() < MIN_GUIDES:
            others, own = pd.concat([others, own[own["spare"]][[*RULES, "n"]]]), own[~own["spare"]]
        setting = choose_setting(settings_chain(*bad, *kinds(others)), *kinds(own), *bad, max_false_rejection, level)
        found = [(*key, rule, cutoff) for rule, cutoff in zip(RULES, setting or ()) if cutoff < STEPS]
        return pd.DataFrame(found, columns=["stratum", "rule", "cutoff"])

    chosen = counts.groupBy("stratum").applyInPandas(choose, "stratum string, rule string, cutoff int")
    return stored(chosen.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")), "rule-cutoffs")


def judge(measured: DataFrame, labels: DataFrame, **levels) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with ``doc_id``, ``stratum`` and the struct ``m`` of measures.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unlabelled). Documents that fail the
    base test take no part in choosing cutoffs. A null stratum counts as the stratum ''.
    """
    rows = measured.withColumn("stratum", F.coalesce("stratum", F.lit(""))).withColumn("base_failed", base_failed(F.col("m")))
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = (rows.where("not base_failed").select("doc_id", "stratum", rule_steps(F.col("m")).alias("steps"))
                .join(labels, "doc_id").select("doc_id", "stratum", "steps", (F.col("quality") == 1).alias("good")))
    cutoffs = certified_cutoffs(labelled, **levels)
    rows = rows.join(broadcast_if_small(cutoffs, cutoffs.count()), "stratum", "left")
    steps = rule_steps(F.col("m"))
    above = [F.coalesce(steps[r] > F.col("cutoffs")[r], F.lit(False)) for r in RULES]
    rejected = above[0]
    for a in above[1:]:
        rejected = rejected | a
    return rows.withColumn("kept", ~F.col("base_failed") & ~rejected).drop("cutoffs")


def quality_report(docs: DataFrame, labels: DataFrame, **levels) -> DataFrame:
    """Per document its measures, ``base_failed`` and ``kept``. A null or empty text has no words and fails the base test."""
    measured = stored(docs.select("doc_id", F.col("lang").alias("stratum"), measures("text").alias("m")), "quality-measures")
    return judge(measured, labels, **levels).select("doc_id", "m.*", "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame, **levels) -> DataFrame:
    """The documents that pass, with their own columns only; texts are not shuffled."""
    rows = docs.select("doc_id", F.col("lang").alias("stratum"), F.struct("*").alias("row"), measures("text").alias("m"))
    return judge(rows, labels, **levels).where("kept").select("row.*")
