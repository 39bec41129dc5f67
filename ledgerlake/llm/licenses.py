"""Licence notices in texts: where they stand and how much of the notice is there.

Each template is fingerprinted by winnowing: of every few consecutive word triples, the one with the smallest hash.
The fingerprints of all templates form one inverted index. Texts are fingerprinted the same way; places that share
fingerprints with a template are aligned with it word by word within a band, which tolerates changed, missing and
added words, and the matched part is reported. Full licence texts are aligned without a band where enough of their
fingerprints meet. What tells a licence from its relatives, such as its version, must be in the matched part.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from ledgerlake.llm.storage import text_udf
from ledgerlake.llm.words import LOWERED, PUNCTUATION, Block, blocks, find

# A stretch of GRAM + WINNOW - 1 equal words always shares a fingerprint.
GRAM, WINNOW = 3, 3
BAND = 8
# Templates of more words are full texts. With every fifth word changed, half of a text's triples are still there.
LONG, LONG_SHARE = 100, 0.3
HIT = StructType([StructField("license", StringType()), StructField("start_word", LongType()), StructField("end_word", LongType()),
                  StructField("matched_words", LongType()), StructField("coverage", DoubleType())])

# Public notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    **{name: f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {family} "
             f"License as published by the Free Software Foundation; either version {version} of the License, or (at your "
             "option) any later version."
       for name, work, family, version in (
           ("GPL-2.0", "program", "General Public", "2"), ("GPL-3.0-header", "program", "General Public", "3"),
           ("LGPL-2.0", "library", "Library General Public", "2"), ("LGPL-2.1", "library", "Lesser General Public", "2.1"),
           ("LGPL-3.0", "program", "Lesser General Public", "3"), ("AGPL-3.0", "program", "Affero General Public", "3"))},
    "All-rights-reserved": "All rights reserved.",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                "the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                "granted, provided that the above copyright notice and this permission notice appear in all copies.",
}
AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
         "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
         "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
         "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
TEMPLATES["MIT-full"] = (
    f"{TEMPLATES['MIT-text']}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    f"conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. {AS_IS}")
TEMPLATES |= {f"{path.stem}-full": path.read_text("utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}

# Phrases that must stand in the matched part.
DISTINGUISHING = {
    "Apache-2.0": ["Apache License", "Version 2"], "CC-BY-NC-4.0": ["BY NC 4"], "CC-BY-4.0": ["BY 4"], "CC-BY-SA-4.0": ["BY SA 4"],
    "GPL-3.0": ["GNU General", "version 3"], "GPL-2.0": ["GNU General", "version 2"], "GPL-3.0-header": ["GNU General", "version 3"],
    "LGPL-2.0": ["Library General", "version 2"], "LGPL-2.1": ["Lesser General", "version 2.1"], "LGPL-3.0": ["Lesser General", "version 3"],
    "AGPL-3.0": ["Affero General", "version 3"], "MIT": ["MIT"], "MPL-2.0": ["Mozilla Public", "v 2"],
    "GPL-3.0-full": ["The GNU General Public License is a free"],
}


def fingerprints(b: Block, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and document of the word triples that winnowing selects."""
    h, at, doc = b.shingles(words, GRAM)
    chosen = np.zeros(len(h), bool)
    if len(h) >= WINNOW:
        view = np.lib.stride_tricks.sliding_window_view(h, WINNOW)
        inside = doc[: len(view)] == doc[WINNOW - 1:]
        chosen[(np.arange(len(view)) + view.argmin(1))[inside]] = True
    # a text with fewer triples than a window keeps them all
    few = np.bincount(doc, minlength=b.n_docs) < WINNOW
    chosen |= few[doc]
    return h[chosen], at[chosen], doc[chosen]


def align(template: np.ndarray, text: np.ndarray, band: int = BAND) -> tuple[int, int, int]:
    """Most words of ``template`` found in ``text`` in order, and the stretch [start, end) of ``text`` they take.

    ``text`` starts ``band`` words before the template's expected place; word ``i`` of the template is sought
    among words ``i`` to ``i + 2 * band`` of the text.
    """
    width = 2 * band + 1
    # best[j]: (matched, -start, end) over alignments that use text words up to i + j
    best = [(0, 0, 0)] * (width + 1)
    for i, word in enumerate(template.tolist()):
        row, left = [], (0, 0, 0)
        for j in range(width):
            at = i + j
            up = best[j + 1] if j + 1 <= width else best[width]
            now = max(left, up)
            if at < len(text) and text[at] == word:
                n, start, _ = best[j]
                now = max(now, (n + 1, start if n else -at, at + 1))
            row.append(now)
            left = now
        # shifted by one: the next template word's band starts one text word later
        best = row + [row[-1]]
    n, start, end = max(best)
    return n, -start, end


def align_long(template: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """As ``align``, without a band: the words of ``template`` may lie anywhere in ``text``, in order."""

    def matched(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        row = np.zeros(len(b) + 1, np.int32)
        for word in a:
            now = row.copy()
            now[1:] = np.maximum(now[1:], row[:-1] + (b == word))
            row = np.maximum.accumulate(now)
        return row

    row = matched(template, text)
    end = int(row.argmax())
    return int(row[-1]), end - int(matched(template[::-1], text[:end][::-1]).argmax()), end


def phrase_hashes(phrases: list[str]) -> list[np.ndarray]:
    return [b.word_hashes(LOWERED) for phrase in phrases for b in blocks(pa.array([phrase]), PUNCTUATION)]


def holds(text: np.ndarray, phrase: np.ndarray) -> bool:
    if len(text) < len(phrase):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(text, len(phrase)) == phrase).all(1).any())


class TemplateIndex:
    def __init__(self, templates: dict[str, str], distinguishing: dict[str, list[str]]):
        self.names = list(templates)
        self.phrases = [phrase_hashes(distinguishing.get(name, [])) for name in self.names]
        hashes, places, tiny = [], [], []
        self.long: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.words: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(templates)
        for b in blocks(pa.array(list(templates.values()), pa.string()), PUNCTUATION):
            words = b.word_hashes(LOWERED)
            for d in range(b.n_docs):
                self.words[b.first + d] = words[b.word_offsets[d]: b.word_offsets[d + 1]]
            h, at, doc = fingerprints(b, words)
            for d in range(b.n_docs):
                if b.n_words[d] > LONG:
                    own, first = np.unique(h[doc == d], return_index=True)
                    self.long[b.first + d] = own, at[doc == d][first] - b.word_offsets[d]
            short = b.n_words[doc] <= LONG
            h, at, doc = h[short], at[short], doc[short]
            tiny.append(h[b.n_words[doc] < GRAM + WINNOW - 1])
            hashes += h.tolist()
            places += list(zip((doc + b.first).tolist(), (at - b.word_offsets[doc]).tolist()))
        self.hashes = np.unique(np.array(hashes, np.uint64))
        self.tiny = np.unique(np.concatenate(tiny or [np.zeros(0, np.uint64)]))
        self.places: dict[int, list[tuple[int, int]]] = {}
        for h, place in zip(hashes, places):
            self.places.setdefault(int(np.searchsorted(self.hashes, np.uint64(h))), []).append(place)

    def _add(self, found: dict[int, set], d: int, t: int, n: int, words: np.ndarray, first: int, start: int, end: int, coverage: float) -> None:
        """Note a match if it is long enough and holds the template's distinguishing phrases."""
        share = n / len(self.words[t])
        if share >= coverage and all(holds(words[start:end], p) for p in self.phrases[t]):
            found.setdefault(d, set()).add((n, share, start - first, end - first, t))

    def _scan_long(self, b: Block, words: np.ndarray, t: int, hits: tuple, offsets: np.ndarray, coverage: float, found: dict[int, set]) -> None:
        """Align a full text wherever enough of its fingerprints stand close to their places."""
        key, at, doc = (x[hits[0] >= 0] for x in hits)
        size, enough = len(self.words[t]), LONG_SHARE * len(offsets)
        for d in np.flatnonzero(np.bincount(doc, minlength=b.n_docs) >= enough).tolist():
            here = doc == d
            begin = np.sort(at[here] - offsets[key[here]])
            # copies begin apart from each other; scattered common triples gather nowhere
            slack = max(BAND, size // 8)
            k = 0
            while k < len(begin):
                last = int(np.searchsorted(begin, begin[k] + slack, "right"))
                if last - k < enough:
                    k += 1
                    continue
                low = max(int(b.word_offsets[d]), int(begin[k]) - slack)
                high = min(int(b.word_offsets[d + 1]), int(begin[last - 1]) + size + slack)
                n, start, end = align_long(self.words[t], words[low:high])
                self._add(found, d, t, n, words, int(b.word_offsets[d]), low + start, low + end, coverage)
                k = int(np.searchsorted(begin, begin[k] + size // 2, "right"))

    def scan(self, b: Block, coverage: float) -> list[list[dict]]:
        """Per document of the block, its notices in order; of overlapping ones, the best matched."""
        out: list[list[dict]] = [[] for _ in range(b.n_docs)]
        words = b.word_hashes(LOWERED)
        h, at, doc = fingerprints(b, words)
        found: dict[int, set] = {}
        for t, (own, offsets) in self.long.items():
            self._scan_long(b, words, t, (find(own, h), at, doc), offsets, coverage, found)
        # templates shorter than a window are sought among all triples
        every = b.shingles(words, GRAM)
        few = find(self.tiny, every[0]) >= 0
        h, at, doc = (np.concatenate([x, y[few]]) for x, y in zip((h, at, doc), every))
        key = find(self.hashes, h)
        candidates = set()
        for k, place, d in zip(key[key >= 0].tolist(), at[key >= 0].tolist(), doc[key >= 0].tolist()):
            for t, offset in self.places[k]:
                # places within half a band of each other are one candidate
                candidates.add((d, t, (place - offset - int(b.word_offsets[d])) // (BAND // 2)))
        for d, t, cell in candidates:
            first, last = int(b.word_offsets[d]), int(b.word_offsets[d + 1])
            begin = max(first, first + cell * (BAND // 2) - BAND + BAND // 4)
            n, start, end = align(self.words[t], words[begin: min(last, begin + len(self.words[t]) + 2 * BAND)])
            self._add(found, d, t, n, words, first, begin + start, begin + end, coverage)
        for d, hits in found.items():
            taken: list[tuple[int, int]] = []
            for n, share, start, end, t in sorted(hits, reverse=True):
                if all(end <= a or start >= z for a, z in taken):
                    taken.append((start, end))
                    out[d].append({"license": self.names[t], "start_word": start, "end_word": end, "matched_words": n, "coverage": share})
            out[d].sort(key=lambda x: x["start_word"])
        return out


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = 0.8) -> DataFrame:
    """One row per notice: doc_id, license, start_word, end_word (exclusive), matched_words and coverage of the template.

    Words are runs of letters and digits; case and punctuation don't count. Null and empty texts have no notices.
    A notice is sure to be found if at least five words in a row are unchanged, so the shortest ones only when intact.
    Without ``templates`` the built-in notices and full texts are sought.
    ``templates`` maps names to notice texts and is held by every task, so keep it to some thousands.
    """
    index = TemplateIndex(templates or TEMPLATES, {} if templates else DISTINGUISHING)
    kind = pa.list_(pa.struct([("license", pa.string()), ("start_word", pa.int64()), ("end_word", pa.int64()),
                               ("matched_words", pa.int64()), ("coverage", pa.float64())]))
    hits = text_udf(lambda b: pa.array(index.scan(b, coverage), kind), ArrayType(HIT), PUNCTUATION)
    return docs.select("doc_id", F.inline(hits("text")))
