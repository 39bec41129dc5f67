"""Order-preserving packing of token streams into fixed windows.

Documents follow each other as stored; only the cuts between windows are chosen. A dynamic programme
over all document and sentence ends finds the cuts with the least padding plus penalties for cutting
documents, looking back through a monotone queue, so each possible cut costs constant time. Each Spark
partition is packed on its own in one pass with bounded memory, which costs one part-filled window each;
nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlake.llm.storage import small_batches
from ledgerlake.llm.tokens import WordTokenizer

WINDOW = 2048
# A cut at a document's end is free; these are the padding tokens that other cuts are worth.
SENTENCE_CUT, FORCED_CUT = 4, 16
# A sentence that no window holds may be cut at every such step.
FORCED_STEP = 32
# Windows are fixed once this many tokens wait; the last two stay open, as later documents may change them.
HORIZON = 128 * WINDOW
SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def cut_points(sentence_ends: np.ndarray, doc_ends: np.ndarray, total: int, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end, ascending, and the penalty of each."""
    penalty = np.full(total + 1, -1, np.int16)
    penalty[sentence_ends] = SENTENCE_CUT
    penalty[doc_ends] = 0
    penalty[[0, total]] = 0
    at = np.flatnonzero(penalty >= 0)
    for i in np.flatnonzero(np.diff(at) > window):
        penalty[at[i] + FORCED_STEP: at[i + 1]: FORCED_STEP] = FORCED_CUT
    at = np.flatnonzero(penalty >= 0)
    return at, penalty[at]


def best_cuts(at: list[int], penalty: list[int], window: int = WINDOW) -> list[int]:
    """Cuts from ``at[0]`` to ``at[-1]``, none over ``window`` apart, with the least padding plus penalties.

    With ``cost[j] = penalty[j] + window - at[j] + min(cost[i] + at[i])`` over the cuts ``i`` within reach,
    the minimum is the head of a queue kept in ascending order.
    """
    came = [0] * len(at)
    queue = deque([(at[0], 0, at[0])])
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][2] < here - window:
            queue.popleft()
        least, i, _ = queue[0]
        came[j] = i
        value = least + penalty[j] + window
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j, here))
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = came[j]
        cuts.append(at[j])
    return cuts[::-1]


class Packer:
    """Packs one partition's documents; ``waiting`` holds (doc_id, ids already placed, ids left, length)."""

    def __init__(self, partition: int, is_sentence_end: np.ndarray):
        self.next_id = partition << 40
        self.is_sentence_end = is_sentence_end
        self.waiting: list[tuple[int | None, int, np.ndarray, int]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        # a very long document is handed on in stretches, so the horizon holds for it too
        for start in range(0, len(ids), HORIZON):
            part = ids[start: start + HORIZON]
            self.waiting.append((doc_id, start, part, len(ids)))
            self.tokens += len(part)
            if self.tokens >= HORIZON:
                yield from self.flush(open_windows=2)

    def flush(self, open_windows: int = 0) -> Iterator[tuple]:
        if not self.tokens:
            return
        ids = np.concatenate([w[2] for w in self.waiting])
        ends = np.cumsum([len(w[2]) for w in self.waiting])
        whole = [start + len(part) == n for _, start, part, n in self.waiting]
        at, penalty = cut_points(np.flatnonzero(self.is_sentence_end[ids]) + 1, ends[whole], len(ids))
        cuts = best_cuts(at.tolist(), penalty.tolist())
        cuts = cuts[: len(cuts) - open_windows]
        done, window, begin = cuts[-1], 0, 0
        rest = []
        for (doc_id, start, part, n), end in zip(self.waiting, ends.tolist()):
            at_part = end - len(part)
            while begin < min(end, done):
                stop = min(end, cuts[window + 1])
                piece = part[begin - at_part: stop - at_part]
                yield (doc_id, start + begin - at_part, len(piece), zlib.crc32(piece), n, self.next_id + window,
                       begin - cuts[window])
                begin = stop
                window += begin == cuts[window + 1]
            if end > done:
                left = max(0, done - at_part)
                rest.append((doc_id, start + left, part[left:], n))
        self.next_id += len(cuts) - 1
        self.waiting, self.tokens = rest, len(ids) - done


def pack(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per piece of a document: where it starts and in which sequence and place it lies.

    Each document is its text's ids followed by id 1; a null or empty text is that id alone. Every id lies
    in exactly one piece. Sequences hold at most ``WINDOW`` ids. ``ids_crc32`` is the checksum of the
    piece's ids as little-endian 32-bit integers. Repeated rows are packed once each.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.load(tokenizer_file)
        packer = Packer(TaskContext.get().partitionId(), tokenizer.sentence_ends())
        names = [f.split()[0] for f in SCHEMA.split(", ")]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                rows += packer.add(doc_id, np.frombuffer(tokenizer.ids(text.as_py() or "") + b"\1\0\0\0", "<u4"))
            if rows:
                yield table(rows)
                rows = []
        if rows := list(packer.flush()):
            yield table(rows)

    small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
