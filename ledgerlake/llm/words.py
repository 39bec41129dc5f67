"""Words and their hashes for whole batches of texts, without a Python loop over words.

A word is a run of characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Texts are read as UTF-8 bytes straight from Arrow buffers; since no byte of a
multi-byte character is white space, splitting bytes splits characters.

Every hash is a polynomial over 64-bit wrap-around integers, so the hash of any
stretch is a difference of two prefix sums. Hashes are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

U64 = np.uint64
# Texts are handled in blocks of about this many bytes and at most this many documents, so
# memory does not follow the size of an Arrow batch. A longer text is a block of its own.
BLOCK_BYTES = 1 << 18
BLOCK_DOCS = 1023
# Odd multipliers with residue 5 modulo 8, for the positions within words and of words.
CHAR_BASE = 0x9E3779B97F4A7C15 // 8 * 8 + 5
WORD_BASE = 0xC2B2AE3D27D4EB4F // 8 * 8 + 5


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _bytes_table(lower: bool) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
    if lower:
        table[65:91] = table[97:123]
    return table


SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
# Everything but letters and digits, for comparing texts whatever their punctuation.
PUNCTUATION = np.array([not (chr(i).isalnum() or i > 127) for i in range(256)])
EXACT, LOWERED = _bytes_table(False), _bytes_table(True)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse for ``i < n``, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(BLOCK_BYTES + 1, n)
        both = tuple(np.concatenate([np.ones(1, U64), np.full(size - 1, b, U64)]).cumprod(dtype=U64)
                     for b in (base, pow(base, -1, 1 << 64)))
        if size > BLOCK_BYTES + 1:  # for one very long text; not worth keeping
            return both
        _powers[base] = both
    return _powers[base]


def prefix(values: np.ndarray, base: int) -> np.ndarray:
    """Prefix sums from which ``stretch`` takes the hash of any stretch of ``values``."""
    out = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(base, len(values) + 1)[0][: len(values)], out=out[1:])
    return out


def stretch(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """The hash of each stretch; equal stretches have equal hashes wherever they start."""
    return mix((sums[ends] - sums[starts]) * powers(base, len(sums))[1][starts])


@dataclass
class Block:
    """Some whole documents: their rows ``first`` to ``first + n`` of the batch, their bytes, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    gaps: np.ndarray = field(default_factory=lambda: SPACE)

    def __post_init__(self) -> None:
        space = self.gaps[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        inside = ~space
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= space[:-1]
        after[:-1] |= space[1:]
        self.inside = inside
        self.starts = np.flatnonzero(inside & before)
        self.ends = np.flatnonzero(inside & after) + 1
        # word_offsets[d] is the first word of document d
        self.word_offsets = np.searchsorted(self.starts, self.offsets)

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def word_hashes(self, table: np.ndarray = EXACT) -> np.ndarray:
        return stretch(prefix(table[self.data], CHAR_BASE), self.starts, self.ends, CHAR_BASE)

    def shingles(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first word and document of each run of ``size`` words, given the words' hashes."""
        at, doc = self.windows(size)
        out = words[at]
        for k in range(1, size):
            out = out * U64(WORD_BASE) + words[at + k]
        return mix(out), at, doc

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and document of each ``size``-word window that lies within one document."""
        doc = np.repeat(np.arange(self.n_docs), self.n_words)
        at = np.arange(len(doc))
        fits = at + size <= self.word_offsets[1:][doc]
        return at[fits], doc[fits]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their offsets; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)), at


def blocks(texts: pa.Array, gaps: np.ndarray = SPACE) -> Iterator[Block]:
    """The texts in blocks of whole documents; ``gaps`` says which bytes separate words."""
    if not len(texts):
        return
    data, at = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + BLOCK_DOCS, len(texts))
        yield Block(first, data[at[first]: at[last]], at[first: last + 1] - at[first], gaps)
        first = last


def per_doc(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``offsets``."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[offsets])


def find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in the sorted ``table``, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values
