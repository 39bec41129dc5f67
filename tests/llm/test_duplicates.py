"""Near-duplicate groups, repeated passages and components against brute-force versions."""

from __future__ import annotations

import hashlib
import random

from corpus_rows import corpus, frame, prose, words
from ledgerlake.llm import components as graph
from ledgerlake.llm import near_duplicates, repeats
from ledgerlake.llm.components import components


def _components(edges):
    parent: dict[int, int] = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = _components(edges)
    assert all(got.get(k, k) == v for k, v in expected.items())


def test_components_that_are_stars_take_no_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "stored", lambda df, label: written.append(label) or df.localCheckpoint())
    stars = [(1, i) for i in range(2, 30)] + [(i, 40) for i in range(41, 60)]
    got = {r.id: r.component for r in components(spark.createDataFrame(stars, "a long, b long")).collect()}
    assert got == {i: 1 if i < 30 else 40 for i in [*range(2, 30), *range(41, 60)]}
    assert len(written) == 1


def test_groups_match_all_pairs(spark):
    sets = {}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for doc_id, text, *_ in corpus():
        w = words((text or "").translate(lower))
        sets[doc_id] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = _components(links)
    rows = near_duplicates.near_duplicate_groups(frame(spark)).collect()
    assert len(rows) == len(corpus())
    for r in rows:
        component = expected.get(r.doc_id, r.doc_id)
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), component, r.doc_id == component)


def test_a_crowd_is_not_paired_with_a_centre_of_its_own(spark):
    # all agree on the root tokens; branching parts 1 to 5 from each other and keeps 6 to 20 together
    rows = [(i, list(range(near_duplicates.ROOT_TOKENS)) + [i if i < 6 else 6] * (near_duplicates.TOKENS - near_duplicates.ROOT_TOKENS)) for i in range(1, 21)]
    pairs, crowded = near_duplicates.candidate_pairs(spark.createDataFrame(rows, "id long, tokens array<long>"))
    assert sorted(map(tuple, pairs.collect())) == [(1, i) for i in range(2, 21)]
    assert {r.id for r in crowded.collect()} == set(range(6, 21))


def test_a_crowd_around_its_centre_does_not_branch(spark):
    # all agree on the root tokens; 1 to 30, the centre among them, agree on all others too
    rest = near_duplicates.TOKENS - near_duplicates.ROOT_TOKENS
    rows = [(i, list(range(near_duplicates.ROOT_TOKENS)) + [max(i, 30)] * rest) for i in range(1, 41)]
    pairs, crowded = near_duplicates.candidate_pairs(spark.createDataFrame(rows, "id long, tokens array<long>"))
    assert sorted(map(tuple, pairs.collect())) == [(1, i) for i in range(2, 41)]
    assert {r.id: r["count"] for r in crowded.groupBy("id").count().collect()} == dict.fromkeys(range(1, 31), near_duplicates.ROOT_TOKENS)


def test_members_of_large_nodes_are_placed_once_a_level(spark, monkeypatch):
    joins, stored = {}, near_duplicates.stored

    def counted(df, label):
        joins[label] = df._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter")
        return stored(df, label)

    monkeypatch.setattr(near_duplicates, "stored", counted)
    # all agree on the root tokens; branching parts them into groups of 20
    rows = [(i, list(range(near_duplicates.ROOT_TOKENS)) + [i // 20] * (near_duplicates.TOKENS - near_duplicates.ROOT_TOKENS)) for i in range(100)]
    near_duplicates.candidate_pairs(spark.createDataFrame(rows, "id long, tokens array<long>"))
    assert joins["nodes-1"] == 1


def test_variants_without_their_original_are_one_group(spark):
    rng = random.Random(11)
    original = prose(rng, 300)
    texts = []
    for i in range(1200):
        text = list(original)
        for k in rng.sample(range(300), rng.randrange(3, 7)):
            text[k] = f"changed{i}x{k}"
        texts.append(text)
    sets = [{tuple(t[k:k + 5]) for k in range(296)} for t in texts]
    links = []
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                links.append((a, b))
    expected = _components(links)
    rows = near_duplicates.near_duplicate_groups(frame(spark, [(i, " ".join(t), None, None, 0, "") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: expected.get(i, i) for i in range(len(texts))}


def test_documents_around_a_shared_passage_match_all_pairs(spark):
    rng = random.Random(12)
    passage, texts = prose(rng, 120), []
    for i in range(500):  # half of each text is the passage; every fifth repeats the one before but for a word
        own = [f"own{i}x{k}" for k in range(100)]
        if i % 5 == 4:
            own = [*texts[-1][120:219], f"own{i}"]
        texts.append([*passage, *own])
    rows = near_duplicates.near_duplicate_groups(frame(spark, [(i, " ".join(t), None, None, 0, "") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - (i % 5 == 4) for i in range(len(texts))}


def test_rows_without_an_id_go_if_a_document_equals_them(spark):
    rows = [(1, "one text that is here twice in all", None, None, 0, ""), (None, "one text that is here twice in all", None, None, 0, ""),
            (None, "another text that only nameless rows hold", None, None, 0, ""), (None, None, None, None, 0, ""), (2, None, None, None, 0, "")]
    left = near_duplicates.one_per_group(frame(spark, rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[i][:2] for i in (0, 2, 3, 4)], key=str)


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark)
    left = near_duplicates.one_per_group(docs)
    assert left.columns == docs.columns
    ids = sorted(r.doc_id for r in left.select("doc_id").collect())
    kept = {r.doc_id for r in near_duplicates.near_duplicate_groups(docs).collect() if r.kept}
    assert ids == sorted(kept)


def _without_repeats(rows):
    texts = {i: (t or "").encode().split() for i, t, *_ in rows}
    first: dict[tuple, int] = {}
    for i, w in texts.items():
        for k in range(len(w) - 49):
            window = tuple(w[k:k + 50])
            first[window] = min(i, first.get(window, i))
    out = {}
    for i, w in texts.items():
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(50)}
        out[i] = [x for k, x in enumerate(w) if k not in gone], len(gone)
    return out


def test_repeated_passages_match_all_windows(spark):
    expected = _without_repeats(corpus())
    assert sum(n > 0 for _, n in expected.values()) > 15
    for r in repeats.repeats_report(frame(spark)).collect():
        kept, removed = expected[r.doc_id]
        assert (r.n_words, r.n_removed) == (len(kept) + removed, removed)
        assert r.kept_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()
    for r in repeats.without_repeats(frame(spark)).collect():
        assert (r.text or "").encode().split() == expected[r.doc_id][0] and r.shard == "clash"


def test_empty_tables(spark):
    none = frame(spark, [])
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeats.repeats_report(none).count() == 0
