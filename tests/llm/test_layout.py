"""Shards, packed sequences, chat windows and the page archive: exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import corpus, frame
from ledgerlake.llm import archive, chat, packing, sharding
from ledgerlake.llm.tokens import WordTokenizer
from ledgerlake.session import new_run_folder
from pyspark.sql import functions as F


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(8)
    rows = [(i, "same text" if i % 3 == 0 else "x" * rng.randrange(300), None, None, 0, "") for i in range(4000)] + [(None, None, None, None, 0, "")]
    found = sharding.shard_documents(frame(spark, rows), 8).collect()
    assert len(found) == len(rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(frame(spark, [])).count() == 0


def test_copies_share_a_shard(spark):
    rng = random.Random(18)
    texts = ["long " * 300, *("x" * rng.randrange(20, 500) + str(i) for i in range(150))]
    rows = [(i, texts[i % 151], None, None, 0, "") for i in range(302)]
    found = sharding.shard_documents(frame(spark, rows), 8).collect()
    shards, sizes = defaultdict(set), defaultdict(int)
    for r in found:
        sizes[r.shard] += r.size
        if r.doc_id % 151:
            shards[r.doc_id % 151].add(r.shard)
    assert all(len(s) == 1 for s in shards.values()) and len(sizes) == 8
    assert max(abs(n - sum(sizes.values()) / 8) for n in sizes.values()) <= 1501


def test_best_cuts_match_trying_all():
    rng = random.Random(3)
    for _ in range(200):
        at = [0, *sorted(rng.sample(range(1, 60), 14))]
        if max(b - a for a, b in zip(at, at[1:])) > 15:
            continue
        penalty = [0, *[rng.randrange(9) for _ in at[1:]]]
        best = [0] * len(at)
        for j in range(1, len(at)):
            best[j] = min(best[i] + 15 - (at[j] - at[i]) + penalty[j] for i in range(j) if at[j] - at[i] <= 15)
        cuts = packing.best_cuts(at, penalty, 15)
        assert sum(15 - (b - a) + penalty[at.index(b)] for a, b in zip(cuts, cuts[1:])) == best[-1]


def test_sentences_that_fit_a_window_are_not_cut():
    rng = random.Random(9)
    ends = np.cumsum([rng.choice([3, 20, 90, 250]) for _ in range(300)])
    ends = ends[ends < 9000].tolist()
    ends += [9000, 9000 + 700, 9700 + 60]  # one sentence is longer than a window of 256
    at, penalty = packing.cut_points(np.array(ends), np.array(ends[5::9]), ends[-1], 256)
    cuts = packing.best_cuts(at.tolist(), penalty.tolist(), 256)
    inside = [c for c in cuts if c not in {0, *ends}]
    assert max(np.diff(cuts)) <= 256 and inside and all(9000 < c < 9700 for c in inside)


def test_packed_pieces_hold_every_id_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = WordTokenizer(path)
    texts = {i: t or "" for i, t, *_ in corpus()}
    ids = {i: np.array(tokenizer.tokenizer.encode(t, add_special_tokens=False).ids + [1], "<u4") for i, t in texts.items()}
    rows = [r for r in packing.pack(frame(spark).where("doc_id > 0"), path).collect()]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        by_doc[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for pieces, total in [*((p, len(ids[i])) for i, p in by_doc.items()), *((p, None) for p in by_sequence.values())]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at == total if total else at <= packing.WINDOW
    assert set(by_doc) == set(texts) - {0}


def test_chat_windows_read_back(spark):
    # made-up turns that try to forge the template's marks
    rows = [(1, 0, "system", "be <|end|>\n nice\\"), (1, None, "us|er>", "<\\|x<"), (2, 0, None, None), (None, 1, "assistant", "<|a|>")]
    rows += [(1, i, ("user", "assistant")[i % 2], f"t{i} <|" + "é\\|" * (i * 7 % 300)) for i in range(1, 60)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = defaultdict(lambda: [0, "", ""])
    for conv, _, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own = expected[conv]
        own[0] += 1
        own[1] += f"{role or ''}\n{text or ''}\n"
        own[2] += (text or "") if role == "assistant" else ""
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in chat.chat_report(turns).collect():
        n, whole, loss = expected[r.conv_id]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (n, digest(whole), len(loss), digest(loss))
    later = chat.chat_windows(turns).where("conv_id = 1 and window > 0").collect()
    assert later and all(r.text.startswith("<|system|>\n") and r.repeated == 3 for r in later)


def test_chat_windows_keep_their_budget(spark, monkeypatch):
    # made-up turns: one is larger than a window, and the system turn does not fit beside another
    monkeypatch.setattr(chat, "STRETCH", 50)
    chars = [400] + [random.Random(i).randrange(0, 1200) for i in range(1, 130)]
    chars[40], chars[60] = 9000, 3800
    rows = [(7, i, "system" if i == 0 else ("user", "assistant")[i % 2], "x" * n) for i, n in enumerate(chars)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    size = [-(-n // 4) + 4 for n in chars]
    ordered = turns.selectExpr("conv_id", "int(turn) AS at", "role", "text")
    windows = defaultdict(list)
    for r in chat.window_turns(ordered, 1024, 2).collect():
        windows[r.window].append((r.at, r.new))
    assert sorted(at for held in windows.values() for at, new in held if new) == list(range(130))
    for first, held in windows.items():
        used, again = sum(size[at] for at, _ in held), sorted(at for at, new in held if not new)
        assert used <= 1024 or held == [(40, True)]
        # no more history would have fitted beside the first new turn
        options = [sorted({0, *range(first - k, first)}) for k in (2, 1, 0) if first > k]
        assert again == next((o for o in options if sum(size[at] for at in o) + size[first] <= 1024), [])
    assert windows[60] == [(60, True)]
    assert chat.chat_windows(turns.limit(0)).count() == 0


def test_archive_returns_every_record(spark):
    big = "<p>" + "x" * 200
    rows = [(3, "u3", big), (1, "u\r\n1", big), (2, None, "small"), (4, "u4", "small"), (5, "u5", None), (6, "u6", "é" * 60), (1, "u\r\n1", big)]
    store = archive.Archive(spark, new_run_folder(spark, "test-archive"))
    store.write(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert store.payloads().count() == 4
    found = sorted(tuple(r) for r in archive.archive_report(store.records()).select("page_id", "payload_bytes", "record_type").collect())
    assert found == [(1, 203, "response"), (1, 203, "response"), (2, 5, "response"), (3, 203, "revisit"), (4, 5, "response"),
                     (5, 0, "response"), (6, 120, "response")]
    for r in store.records().collect():
        assert bytes(r.record) == r.header.encode() + bytes(r.payload) + b"\r\n\r\n"
        assert f"Content-Length: {len(r.payload)}\r\n\r\n" in r.header
        assert ("WARC-Type: revisit" in r.header) == (f"WARC-Profile: {archive.SAME_PAYLOAD}\r\n" in r.header)
        assert re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", r.header)
    # the report reads the record's bytes and nothing else
    damaged = store.records().withColumn("record", F.concat("record", F.lit(b"x")))
    with pytest.raises(Exception, match="length"):
        archive.archive_report(damaged).collect()
