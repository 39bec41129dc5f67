"""The five stages from raw documents to packed sequences, run as a chain over made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline
from corpus_rows import corpus, frame, prose, words


def test_stages_work_on_what_the_one_before_kept(spark, tmp_path):
    rng = random.Random(19)
    item, copied, passage = prose(rng, 30), prose(rng, 90), prose(rng, 60)
    planted = [(200, prose(rng, 80) + item + prose(rng, 80)), (300, copied), (301, copied), (302, [*copied[:-1], "changed"]),
               (400, passage + prose(rng, 90)), (401, prose(rng, 90) + passage)]
    docs = frame(spark, corpus() + [(i, " ".join(w), "en", "made up", 0, "clash") for i, w in planted])
    tables = {"documents": docs, "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    pieces, tokens = defaultdict(int), {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[r.doc_id] += r.length
        tokens[r.doc_id] = r.doc_tokens
    assert pieces == tokens  # every token of a document is packed once
    assert {300, 400, 401} <= set(pieces) and not {200, 301, 302} & set(pieces)
    assert tokens[401] < tokens[400]  # the passage that 400 holds already is cut from 401
    assert not {i for i, t, *_ in corpus() if len(words(t)) < 20} & set(pieces)
