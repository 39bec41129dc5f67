"""Source targets against a plain computation, and what a mix takes against them."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from corpus_rows import frame
from ledgerlake.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, weight string"


def shared(sizes: dict, weights: dict) -> dict:
    """Share all words by weight; full sources leave the table one round at a time."""
    target, left, sharing = {}, float(sum(sizes.values())), set(sizes)
    while True:
        part = {s: left * weights[s] / sum(weights[t] for t in sharing) for s in sharing}
        full = {s for s in sharing if part[s] >= 3 * sizes[s]}
        if not full:
            return target | part
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        sharing -= full


def made_up_documents() -> list[tuple]:
    rng = random.Random(2)
    rows = [(i, rng.choice(["big", "big", "big", "a", "ä", None]), "w\n" * int(rng.paretovariate(1.1) * 20 % 5000), "clash", "clash") for i in range(4000)]
    return rows + [(5000, "tiny", "three short words", "", ""), (5001, "silent", None, "", ""), (5002, "a", "", "", ""), (5003, "huge", "x " * 30_000, "", "")]


def test_sources_give_their_targets(spark):
    docs = made_up_documents()
    weights = {"big": 1, "a": 2, "ä": 3, None: 1, "tiny": 2, "silent": 3, "huge": 1}
    found = mixing.mix_sources(frame(spark, docs, SCHEMA), spark.createDataFrame(list(weights.items()), "source string, weight int")).collect()
    size = {i: len((t or "").split()) for i, _, t, *_ in docs}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.size == size[r.doc_id] and r.taken == r.copies * r.size and 0 <= r.copies <= 3
    targets = shared(dict(sizes), weights)
    assert len(found) == len(docs) and sizes["tiny"] == 3 and targets["tiny"] == 9 == taken["tiny"]
    assert all(r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source] for r in found)
    for source in ("big", "a", "ä", None):
        assert taken[source] == pytest.approx(targets[source], abs=50)


def test_rates_keep_short_and_long_texts(spark):
    """A source that gives a tenth of its words gives about a tenth of those in long texts and in short ones."""
    rng = random.Random(5)
    docs = [(i, "a", "w " * rng.choice([30, 40, 50, 900, 1000]), "", "") for i in range(3000)]
    docs += [(i, "b", "w " * 500, "", "") for i in range(3000, 6000)]
    weights = spark.createDataFrame([("a", 1), ("b", 19)], "source string, weight int")
    found = [r for r in mixing.mix_sources(frame(spark, docs, SCHEMA), weights).collect() if r.source == "a"]
    for texts in ([r for r in found if r.size < 100], [r for r in found if r.size > 100]):
        share = sum(r.taken for r in texts) / sum(r.size for r in texts)
        assert share == pytest.approx(found[0].target / found[0].source_size, rel=0.15)


def test_equal_input_gives_equal_output(spark):
    docs, weights = frame(spark, made_up_documents(), SCHEMA), spark.createDataFrame([("big", 1), ("a", 5)], "source string, weight int")
    first, again = (mixing.mix_sources(d, weights) for d in (docs, docs.repartition(13)))
    assert sorted(first.select("doc_id", "taken").collect()) == sorted(again.select("doc_id", "taken").collect())
    assert {r.source for r in first.where("taken > 0").collect()} == {"big", "a"}
    assert mixing.mix_sources(frame(spark, [], SCHEMA), weights).count() == 0
