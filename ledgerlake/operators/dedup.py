"""First-row-wins de-duplication and insert-if-absent loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.schemas import OFFER_ORDER


def first_offered(df: DataFrame, key: Sequence[str], order: Sequence[str] = OFFER_ORDER) -> DataFrame:
    """Keep, per ``key``, the row with the smallest ``order`` tuple.

    One hash shuffle on the key. The smallest row is taken as the minimum of
    a struct led by the order columns, so the aggregate combines map-side
    before the shuffle and the result does not depend on partitioning. Rows
    that tie on the order columns must be copies of each other (a repeated
    line), so which copy survives does not matter.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    first = df.groupBy(*key).agg(F.min(packed).alias("_first"))
    return first.select(*[F.col(c) if c in key else F.col(f"_first.{c}").alias(c) for c in df.columns])


def anti_join(child: DataFrame, parent: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of ``child`` whose key has no match in ``parent``.

    ``on`` pairs child columns with parent columns. NULL keys never match.
    """
    keys = parent.select(*[F.col(p).alias(f"_k{i}") for i, (_, p) in enumerate(on)])
    cond = [child[c] == keys[f"_k{i}"] for i, (c, _) in enumerate(on)]
    return child.join(keys, cond, "left_anti")


def not_stored(candidates: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``candidates`` whose key is not in ``existing``.

    The stored side is first reduced to the keys the candidates offer (a
    semi-join with the candidates' key list, which Spark broadcasts when its
    statistics show it small, as for one delivery), so a load touches only
    the key column of the stored history instead of shuffling all of it.
    """
    pairs = [(k, k) for k in key]
    offered_keys = candidates.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(key)])
    hits = existing.select(*key)
    hits = hits.join(offered_keys, [hits[k] == offered_keys[f"_o{i}"] for i, k in enumerate(key)], "left_semi")
    return anti_join(candidates, hits, pairs)


def insert_if_absent(existing: DataFrame | None, offered: DataFrame, key: Sequence[str],
                     order: Sequence[str] = OFFER_ORDER) -> DataFrame:
    """Rows an idempotent load would insert: first offer per key, key not stored yet.

    Stored rows always beat new ones and are never updated.
    """
    candidates = first_offered(offered, key, order)
    if existing is None:
        return candidates
    return not_stored(candidates, existing, key)
