"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from corpus_rows import frame
from ledgerlake.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(turns: list[tuple], silent: list[int]) -> set[tuple]:
    told = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in told.items()} | {c: () for c in silent if c not in told}
    members = defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    out = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in members if m}
        ends = ",".join(str(c) for c in sorted(c for c in convs if paths[c] == node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(m) == len(node) + 1 for m in below),
                 sum(m not in parents for m in below), sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_conversations() -> list[tuple]:
    """Made-up turns from a handful of texts, so that many conversations begin alike; some go on for long."""
    rng, rows = random.Random(6), []
    for conv in range(150):
        n = rng.choice([1, 2, 3, 4, 5, 8, 23])
        rows += [(conv * 1000, t or None, "user" if t % 2 == 0 else "assistant", rng.choice(["yes", "yes", "yes", "yes", "nö", None]), "clash") for t in range(n)]
    rows += [(conv, t, "user", "copy", "") for conv in range(7, 60) for t in range(12)]
    return rows + [(None, 1, "user", "nobody", ""), (3, 1, None, "", ""), (4, 1, "", None, "")]


def test_trie_matches_one_built_turn_by_turn(spark):
    turns, silent = made_up_conversations(), [-5, 2, 7]
    expected = plain_trie(turns, silent)
    for width in (1, 4, 8):
        found = prefixes.prefix_trie(frame(spark, turns, SCHEMA), frame(spark, [(c,) for c in silent], "conv_id long"), width).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_conversations_without_turns_share_the_root(spark):
    only = prefixes.prefix_trie(frame(spark, [], SCHEMA), frame(spark, [(2,), (10,), (2,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,10").hexdigest())]
    assert prefixes.prefix_trie(frame(spark, [], SCHEMA)).count() == 0
