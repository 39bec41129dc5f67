"""Small made-up corpora with odd rows: nulls, empty texts, repeated rows, a very long text, a clashing column."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def prose(rng: random.Random, n: int, vocabulary: int = 4000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" + ("." if rng.random() < 0.1 else "") for _ in range(n)]


def corpus(seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    rows: list[tuple] = []
    base = [prose(rng, rng.choice([3, 40, 120, 300])) for _ in range(40)]
    passage = prose(rng, 70)
    for i, words in enumerate(base):
        rows.append((i, " ".join(words)))
    for i in range(40, 60):  # near copies
        words = list(base[i % 7 + 20])
        words[rng.randrange(len(words))] = "changed"
        rows.append((i, "\n".join(words)))
    for i in range(60, 75):  # a shared passage
        rows.append((i, " ".join(prose(rng, 60) + passage + prose(rng, 30))))
    rows += [(80, None), (81, ""), (82, " \t\n"), (83, "One two"), (84, "one TWO"), (85, "la " * 400), (86, "la " * 90),
             (87, " ".join(prose(rng, 30_000))), (88, "Ünï code \U0001f600 ΣΑΣ <|end|> \\"), (0, " ".join(base[0]))]
    return [(i, t, "en" if i % 3 else None, "made up", None if t is None else len(t), "clash") for i, t in rows]


def frame(spark, rows=None, schema: str = SCHEMA):
    return spark.createDataFrame(corpus() if rows is None else rows, schema)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")
