"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

For grades 0 to K, P(grade <= k) = sigmoid(t_k - w . x): one weight vector serves all thresholds, so grades with few
examples learn from the others. ``x`` marks the hashed words of a text; an L1 penalty leaves most weights at zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from ledgerlake.llm.storage import text_udf
from ledgerlake.llm.words import LOWERED, PUNCTUATION, U64, Block, distinct
from ledgerlake.operators.sizing import broadcast_if_small

BUCKET_BITS = 18
# The model is fitted on at most about this many labelled documents, drawn by hash from all of them.
MAX_TRAINING_DOCS = 10_000
MIN_DOCS, MAX_DOC_SHARE = 5, 0.3
L1, ROUNDS = 0.002, 300
# Marker words are in at least this share of the toxic documents, and so many times as often there as in others. A toxic
# document with more of them than these limits has the next grade.
MARKER_SHARE, MARKER_TIMES, MARKER_LIMITS = 0.02, 50, (2, 4)


def _features(b: Block) -> tuple[np.ndarray, np.ndarray]:
    """Document and bucket of each distinct word bucket."""
    doc = np.repeat(np.arange(b.n_docs), b.n_words)
    keys = distinct((doc << BUCKET_BITS) | (b.word_hashes(LOWERED) >> U64(64 - BUCKET_BITS)).astype(np.int64))
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)


def _feature_lists(b: Block) -> pa.Array:
    doc, bucket = _features(b)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(b.n_docs + 1)), pa.int32()), pa.array(bucket, pa.int32()))


features = text_udf(_feature_lists, ArrayType(IntegerType()), PUNCTUATION)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each k; their sum is the expected grade."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])

    @classmethod
    def fit(cls, lists: list[np.ndarray], grades: np.ndarray, l1: float = L1, rounds: int = ROUNDS) -> "SeverityModel":
        """Accelerated proximal gradient descent on the mean negative log-likelihood."""
        n, top = len(lists), int(grades.max()) if len(grades) else 0
        size = 1 << BUCKET_BITS
        if top == 0:  # one grade only: nothing tells documents apart
            return cls(np.zeros(size, np.float32), np.full(1, 20.0))
        doc, bucket = np.repeat(np.arange(n), [len(x) for x in lists]), np.concatenate(lists)
        df = np.bincount(bucket, minlength=size)
        used = (df >= MIN_DOCS) & (df <= max(MIN_DOCS, MAX_DOC_SHARE * n))
        doc, bucket = doc[used[bucket]], bucket[used[bucket]]
        column, bucket = np.unique(bucket, return_inverse=True)
        # features of equal variance, so that rare words are learnt as fast as common ones
        unit = np.sqrt(n / df[column])
        value = unit[bucket]
        times = lambda w: np.bincount(doc, w[bucket] * value, n)
        back = lambda r: np.bincount(bucket, r[doc] * value, len(column))
        v = np.ones(len(column))
        for _ in range(15):  # largest eigenvalue, for the step size
            v = back(times(v))
            scale = float(np.linalg.norm(v)) or 1.0
            v = v / scale
        step = 1 / (0.5 * scale / n + 1e-9)
        shares = np.array([(grades <= k).mean() for k in range(top)]).clip(1e-4, 1 - 1e-4)
        t = np.log(shares / (1 - shares))
        w, y, momentum = np.zeros(len(column)), np.zeros(len(column)), 1.0
        rows = np.arange(n)
        for _ in range(rounds):
            s = times(y)
            edges = np.concatenate([np.full((n, 1), -np.inf), t[None, :] - s[:, None], np.full((n, 1), np.inf)], 1)
            cdf = _sigmoid(edges)
            slope = cdf * (1 - cdf)
            p = np.maximum(cdf[rows, grades + 1] - cdf[rows, grades], 1e-12)
            new = y - step * back((slope[rows, grades + 1] - slope[rows, grades]) / p) / n
            new = np.sign(new) * np.maximum(np.abs(new) - step * l1, 0)
            up = np.array([(slope[grades == k, k + 1] / p[grades == k]).sum() - (slope[grades == k + 1, k + 1] / p[grades == k + 1]).sum()
                           for k in range(top)])
            t = np.maximum.accumulate(t + 2.0 * up / n)
            after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
            y, w, momentum = new + (momentum - 1) / after * (new - w), new, after
        weights = np.zeros(size, np.float32)
        weights[column] = w * unit
        return cls(weights, t)


def training_lists(docs: DataFrame, grades: DataFrame, max_docs: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The word buckets and grades of at most about ``max_docs`` graded documents (doc_id, grade), drawn by hash from all.

    Every toxic grade keeps its documents as far as the bound allows: grade 0 fills at most three quarters of it. The short
    list of drawn ids goes to the documents, so texts are read once and never shuffled.
    """
    grades = grades.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.max("grade").alias("grade"))
    counts = {r.zero: r["count"] for r in grades.groupBy((F.col("grade") == 0).alias("zero")).count().collect()}
    luck = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    clean = F.lit(0.75 * max_docs / max(1, counts.get(True, 0)))
    toxic = F.lit(0.25 * max_docs / max(1, counts.get(False, 0)))
    drawn = grades.where(luck < F.when(F.col("grade") == 0, clean).otherwise(toxic))
    rows = docs.select("doc_id", "text").join(broadcast_if_small(drawn, drawn.count()), "doc_id").select(features("text").alias("x"), "grade").toPandas()
    return [np.asarray(x, np.int64) for x in rows["x"]], rows["grade"].to_numpy(np.int64)


def grades_by_markers(lists: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grade 0 for documents that are not toxic, and 1, 2 or 3 for toxic ones by how many marker words they hold."""
    size = 1 << BUCKET_BITS
    inside, outside = (np.bincount(np.concatenate([x for x, t in zip(lists, toxic) if t == side] or [np.zeros(0, np.int64)]), minlength=size)
                       for side in (1, 0))
    n_toxic, n_clean = int((toxic == 1).sum()), int((toxic == 0).sum())
    marker = (inside >= max(1, MARKER_SHARE * n_toxic)) & (inside * n_clean > MARKER_TIMES * outside * n_toxic)
    hits = np.array([marker[x].sum() for x in lists], np.int64)
    return np.where(toxic == 1, 1 + np.searchsorted(MARKER_LIMITS, hits, "left"), 0)


def fit_severity(docs: DataFrame, grades: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> SeverityModel:
    """Fit on (doc_id, grade) with grades from 0; at most about ``max_docs`` labelled documents reach the driver."""
    return SeverityModel.fit(*training_lists(docs, grades, max_docs))


def fit_from_labels(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> SeverityModel:
    """Fit on (doc_id, toxic) with labels 0 and 1; marker words found in the labelled documents grade the toxic ones."""
    lists, toxic = training_lists(docs, labels.select("doc_id", F.col("toxic").alias("grade")), max_docs)
    return SeverityModel.fit(lists, grades_by_markers(lists, toxic))


def severity(docs: DataFrame, model: SeverityModel, flag_at: float = 0.3) -> DataFrame:
    """(doc_id, expected_severity, toxic) for every document; a text without words scores by the thresholds alone.

    ``toxic`` says that a grade above 0 has at least the probability ``flag_at``.
    """

    def score(b: Block) -> pa.Array:
        doc, bucket = _features(b)
        above = model.above(np.bincount(doc, model.weights[bucket], b.n_docs))
        return pa.FixedSizeListArray.from_arrays(pa.array(np.stack([above.sum(1), above[:, 0]], 1).ravel()), 2).cast(pa.list_(pa.float64()))

    scored = docs.select("doc_id", text_udf(score, ArrayType(DoubleType()), PUNCTUATION)("text").alias("s"))
    return scored.select("doc_id", F.col("s")[0].alias("expected_severity"), (F.col("s")[1] >= flag_at).alias("toxic"))
