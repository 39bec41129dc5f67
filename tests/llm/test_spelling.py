"""Near words, forms and roots against comparing all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from corpus_rows import frame
from ledgerlake.llm import spelling

SCHEMA = "doc_id long, text string, word string, n string"


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def all_pairs(texts: list[str | None]) -> dict[str, tuple]:
    lowered = "\n".join(t or "" for t in texts).encode().lower().decode()
    n = {w: c for w, c in Counter(re.findall("[a-zÀ-ÿ]+", lowered)).items() if len(w) >= 6 and c >= 5}
    form, near = {}, {}
    for w in n:
        close = [v for v in n if one_letter_apart(v, w)]
        best = min(close, key=lambda v: (-n[v], v), default=None)
        near[w], form[w] = len(close), best if best and n[best] >= 5 * n[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (n[w], near[w], form[w], n.get(form[w]), root(w)) for w in n}


def made_up_texts() -> list[str | None]:
    """Made-up words with few letters, so that many are near each other and many grams are common."""
    rng = random.Random(4)
    words = {"".join(rng.choice("abÀ") for _ in range(rng.randrange(5, 10))) for _ in range(700)}
    words |= {w + "tion" for w in list(words)[:300]} | {"connection" + e for e in "abcdefgh"}
    texts = [" ".join(["Chains"] * 700), "chain chainz " * 130 + "Chainzz1chainzz-" * 12, None, "", "x" * 3_000_000, "éclair ÉCLAIR " * 9]
    for w in sorted(words):
        texts += [(w + ".") * rng.choice([1, 5, 6, 30, 200, 1100])]
    return texts


def test_words_match_comparing_all(spark):
    texts = made_up_texts()
    found = spelling.spelling_variants(frame(spark, [(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)).collect()
    expected = all_pairs(texts)
    assert len(found) == len(expected) > 400
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
    assert any(r.form and r.root != r.form for r in found)


def test_long_texts_are_cut_between_words():
    text = "Some words, " * 300_000
    assert "".join(spelling.stretches(text)) == text.lower() and len(list(spelling.stretches(text))) > 2


def test_no_texts_give_no_words(spark):
    assert spelling.spelling_variants(frame(spark, [], SCHEMA)).count() == 0
