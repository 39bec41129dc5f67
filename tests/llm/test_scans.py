"""Quality rules, test-item search, licence scan and severity model."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from corpus_rows import corpus, frame, prose, words
from ledgerlake.llm import decontamination, licenses, quality_rules, toxicity
from ledgerlake.llm.words import PUNCTUATION, blocks

LABELS = "doc_id long, quality int"


def test_binomial_tail_is_exact():
    for k, n, p in ((0, 50, 0.1), (3, 100, 0.02), (40, 1000, 0.05), (999, 1000, 0.9), (5, 6, 0.3), (6, 6, 0.3)):
        tail = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert abs(quality_rules.binomial_tail(k, n, p) - tail) < 1e-9


def test_measures_match_a_plain_count(spark):
    texts = {i: t or "" for i, t, *_ in corpus()}
    for r in quality_rules.quality_report(frame(spark), spark.createDataFrame([], LABELS)).collect():
        w, seen, again = words(texts[r.doc_id]), set(), 0
        for line in texts[r.doc_id].split("\n"):
            if words(line):
                again += line in seen
                seen.add(line)
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {k + j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), again, len(covered))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in texts[r.doc_id])
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert r.kept == (not r.base_failed)  # without labels no cutoff can be certified


def test_texts_are_measured_once_for_all_rules(spark):
    kept = quality_rules.keep_good(frame(spark), spark.createDataFrame([], LABELS))
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_certified_rules_reject_junk_and_keep_good(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(w + "$$$" if i % 5 == 0 else w for w in prose(rng, 60)), "en", "made up", 0, "") for i in range(3000)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 3000, 2)], LABELS)
    docs = frame(spark, rows)
    kept = {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()}
    assert kept == {i for i in range(3000) if i % 5}


def test_small_language_gets_certified_rules(spark):
    rng = random.Random(14)
    langs = ["en"] * 1000 + ["de"] * 300
    rows = [(i, " ".join(w + "$$$" if i % 5 == 0 else w for w in prose(rng, 60)), lang, "made up", 0, "") for i, lang in enumerate(langs)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(len(rows))], LABELS)
    kept = {r.doc_id for r in quality_rules.keep_good(frame(spark, rows), labels).collect()}
    assert kept == {i for i in range(len(rows)) if i % 5}


def test_search_returns_every_item_above_the_threshold():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(vocabulary[:60] + vocabulary, k=rng.randrange(3, 40))), "w1 w2") for i in range(200)]
    index = decontamination.ItemIndex(items)
    for _ in range(5):
        query = np.unique(rng.choices(range(len(index.vocabulary)), k=rng.randrange(1, 120)))
        scores: Counter = Counter()
        for (term, _), p in index.postings.items():
            if term in query:
                scores.update(dict(zip(p.items, p.weights)))
        found = [hit for block in range(index.tops.shape[1]) for hit in index.search(query, block, 0.4)]
        assert sorted(i for i, _ in found) == sorted(i for i, s in scores.items() if s >= 0.4)


def test_planted_items_are_found_and_others_left(spark):
    rng = random.Random(6)
    items = spark.createDataFrame([(i, " ".join(prose(rng, 25)) + "! " + " ".join(prose(rng, 6))) for i in range(30)] + [(99, None), (98, "")],
                                  "item_id long, text string")
    texts = {r.item_id: r.text for r in items.collect()}
    rows = [(i, " ".join(prose(rng, 200) + [texts[i].upper()] + prose(rng, 150)), "en", "", 0, "") for i in range(20)]
    docs = frame(spark, rows + [(50 + i, t, *more) for i, (_, t, *more) in enumerate(corpus())])
    asked = decontamination.question_and_answer(items)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, asked).collect()} == {(i, i) for i in range(20)}
    assert decontamination.without_leaks(docs, asked).count() == docs.count() - 20


def test_items_in_several_indexes_are_found_alike(spark, monkeypatch):
    rng = random.Random(17)
    asked = spark.createDataFrame([(i, " ".join(prose(rng, 8 + 3 * i, 90)), " ".join(prose(rng, 4, 90))) for i in range(30)],
                                  "item_id long, question string, answer string")
    rows = []
    for r in asked.collect():
        w = f"{r.question} {r.answer}".split()
        w[r.item_id % len(w)] = "changed"
        rows.append((r.item_id, " ".join(prose(rng, 40) + w + prose(rng, 40)), None, None, 0, ""))
    docs = frame(spark, [*rows, (None, rows[3][1], None, None, 0, ""), (77, "clean", None, None, 0, "")])

    def found() -> tuple[list, list]:
        hits = [(r.doc_id, r.item_id, r.start_word, round(r.score, 9)) for r in decontamination.find_leaks(docs, asked).collect()]
        return sorted(hits, key=str), [r.doc_id for r in decontamination.without_leaks(docs, asked).collect()]

    together = found()
    monkeypatch.setattr(decontamination, "MAX_INDEX_ITEMS", 8)
    assert found() == together and together[1] == [77] and len(together[0]) >= 31


def test_items_with_one_changed_word_are_found():
    rng = random.Random(15)
    items = [(i, " ".join(prose(rng, 20 + i)), " ".join(prose(rng, 1 + i % 7))) for i in range(12)]
    index = decontamination.ItemIndex(items)
    for i, question, answer in items:
        whole = f"{question} {answer}".split()
        texts = [" ".join(prose(rng, 30) + whole[:k] + ["changed"] + whole[k + 1:] + prose(rng, 30)) for k in range(len(whole))]
        found = [hits for b in blocks(pa.array(texts), PUNCTUATION) for hits in index.leaks(b, 0.75, 0.75)]
        assert [[hit[0] for hit in hits] for hits in found] == [[i]] * len(whole)


def test_license_notices_whole_and_with_changed_words(spark):
    docs = frame(spark, [(1, "x y. Released under the MIT license! More", None, None, 0, ""),
                         (2, "permission is hereby granted free of charge to any one person obtaining copy of this software and associated "
                             "documentation files the software to deal in the software with no restriction", None, None, 0, ""),
                         (3, "the license of nobody", None, None, 0, ""), (4, None, None, None, 0, "")])
    found = [(r.doc_id, r.license, r.matched_words) for r in licenses.find_licenses(docs).orderBy("doc_id").collect()]
    assert found == [(1, "MIT", 5), (2, "MIT-text", 27)]


def test_related_licenses_are_told_apart():
    rng = random.Random(16)
    names = list(licenses.TEMPLATES)
    texts = [" ".join([*prose(rng, 40), licenses.TEMPLATES[name], *prose(rng, 40)]) for name in names]
    index = licenses.TemplateIndex(licenses.TEMPLATES, licenses.DISTINGUISHING)
    found = [hits for b in blocks(pa.array(texts), PUNCTUATION) for hits in index.scan(b, 0.8)]
    assert [max(hits, key=lambda x: x["matched_words"])["license"] for hits in found] == names
    assert all(max(hit["coverage"] for hit in hits) == 1 for hits in found)


def test_marker_words_grade_toxic_documents():
    """Made-up word numbers: 1 to 6 are only in toxic documents, 7 is in all."""
    toxic = [[7, *range(1, 1 + n)] for n in (0, 1, 2, 3, 4, 5, 6)] * 20
    lists = [np.array(x) for x in toxic + [[7]] * 400]
    grades = toxicity.grades_by_markers(lists, np.array([1] * len(toxic) + [0] * 400))
    assert grades.tolist() == [1, 1, 1, 2, 2, 3, 3] * 20 + [0] * 400
    assert toxicity.grades_by_markers([], np.zeros(0, np.int64)).tolist() == []


def test_severity_fit_is_the_most_likely(spark):
    """No small change of the fitted weights or thresholds makes the penalised likelihood better."""
    rng = np.random.default_rng(3)
    lists = [np.flatnonzero(rng.random(6) < 0.25) for _ in range(400)]
    grades = np.array([min(2, int((x < 3).sum() * 0.8 + rng.random() * 1.5)) for x in lists])
    model = toxicity.SeverityModel.fit(lists, grades, l1=0.0, rounds=4000)

    def loss(weights: np.ndarray, thresholds: np.ndarray) -> float:
        total = 0.0
        for x, grade in zip(lists, grades):
            at = [0.0, *(1 / (1 + np.exp(weights[x].sum() - t)) for t in thresholds), 1.0]
            total -= np.log(at[grade + 1] - at[grade])
        return total / len(lists)

    weights, thresholds = model.weights[:6].astype(float), model.thresholds
    best = loss(weights, thresholds)
    used = np.flatnonzero(weights)
    assert len(used) >= 3
    for step in (-0.05, 0.05):
        assert all(loss(weights + step * (np.arange(6) == i), thresholds) > best for i in used)
        assert all(loss(weights, thresholds + step * (np.arange(2) == k)) > best for k in range(2))


def test_severity_fits_labels_beside_clashing_columns(spark):
    docs = frame(spark, [(i, "awful vile words" if i % 4 == 0 else "kind words", "en", "a", 1) for i in range(200)], "doc_id long, text string, toxic string, grade string, n_chars int")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    found = toxicity.severity(docs, toxicity.fit_from_labels(docs, labels)).collect()
    assert all(r.toxic == (r.doc_id % 4 == 0) for r in found) and len(found) == 200
    nothing = toxicity.fit_from_labels(docs.limit(0), labels)
    assert toxicity.severity(docs, nothing).where("toxic").count() == 0


def test_severity_orders_held_out_documents(spark):
    rng = random.Random(7)
    rows, grades = [], []
    for i in range(1500):  # made-up marker words stand for insults
        grade = (i % 10 > 5) * (1 + i % 3)
        rows.append((i, " ".join(prose(rng, 60, 300) + [f"bad{rng.randrange(4)}," for _ in range(2 * grade)]), None, None, 0, ""))
        grades.append((i, int(grade)))
    docs = frame(spark, rows)
    model = toxicity.fit_severity(docs, spark.createDataFrame(grades[:1000], "doc_id long, grade int"))
    held_out = [r for r in toxicity.severity(docs, model).collect() if r.doc_id >= 1000]
    assert sum(r.toxic == (grades[r.doc_id][1] > 0) for r in held_out) > 0.97 * len(held_out)
    assert toxicity.severity(frame(spark), model).count() == len(corpus())
