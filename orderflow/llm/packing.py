"""Hierarchical packing of documents into training sequences of several context sizes.

Every document is routed to the smallest context size that holds it; longer ones first give off
whole sequences of the largest size. Each size then opens its windows with its own documents,
longest size first, and fills the gaps with the largest documents of the shorter sizes that fit.
Only what still gapes is filled by cutting a document, so all windows but each task's last are full.
Windows are dealt to step groups so that groups get like numbers of every size and like attention cost.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from orderflow.llm.tokens import TokenizerFile, encoded

CONTEXT_SIZES = (256, 512, 1024, 2048)
#: Tokens that a task holds back to have a choice of documents for each gap.
HELD_TOKENS = 1 << 20
STEP_SEQUENCES = 8

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                     ("context_size", pa.int32()), ("step_group", pa.int64())])


def pack_documents(docs: DataFrame, tokenizer: TokenizerFile, sizes: tuple[int, ...] = CONTEXT_SIZES) -> DataFrame:
    """Pieces of documents with their place in a sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and null texts are empty, so
    they hold the end id alone. Returns per piece: ``doc_id``, ``start`` (in the document's ids),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset``
    (in the sequence), ``context_size`` and ``step_group``. No row is shuffled: each task packs the
    documents it reads, and its packing is the same when it runs again. An empty table gives none.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(sizes, TaskContext.get().partitionId() << 36)
        for keys, ids, bounds in encoded(batches, tokenizer):
            for key, a, b in zip(keys.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                packer.add(key, ids[a:b])
                if packer.held > HELD_TOKENS:
                    yield packer.flush(last=False)
        yield packer.flush(last=True)

    return docs.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
              "context_size int, step_group long")


class _Packer:
    """One task's documents that wait for a window, by length."""

    def __init__(self, sizes: tuple[int, ...], first_id: int):
        self.sizes, self.largest = sorted(sizes, reverse=True), max(sizes)
        self.next_sequence = self.next_group = first_id
        self.waiting: list[tuple[int, int, int]] = []  # length, number in parts, start
        self.parts: dict[int, tuple[int, np.ndarray]] = {}
        self.count = self.held = 0
        self.done: list[tuple[int, list[tuple[int, int, int]]]] = []

    def add(self, key: int, ids: np.ndarray) -> None:
        self.count += 1
        self.parts[self.count] = (key, ids)
        self.held += len(ids)
        whole = len(ids) // self.largest * self.largest
        self.done += [(self.largest, [(self.largest, self.count, at)]) for at in range(0, whole, self.largest)]
        if whole < len(ids):
            self.waiting.append((len(ids) - whole, self.count, whole))

    def _fill(self, size: int, window: list[tuple[int, int, int]]) -> None:
        """Fill the window's gap with whole documents, largest first, and cut the last if need be."""
        gap = size - sum(x[0] for x in window)
        while gap and self.waiting:
            at = bisect_right(self.waiting, (gap, 1 << 62, 0))
            if at:
                window.append(self.waiting.pop(at - 1))
                gap -= window[-1][0]
            else:
                length, part, start = self.waiting.pop(0)
                window.append((gap, part, start))
                insort(self.waiting, (length - gap, part, start + gap))
                gap = 0

    def _pack(self, last: bool) -> None:
        self.waiting.sort()
        left = sum(x[0] for x in self.waiting)
        for size, shorter in zip(self.sizes, [*self.sizes[1:], 0], strict=True):
            while left >= size and self.waiting[-1][0] > shorter:
                at = bisect_left(self.waiting, (size + 1, 0, 0))
                if not at:
                    break
                window = [self.waiting.pop(at - 1)]
                self._fill(size, window)
                self.done.append((size, window))
                left -= size
        while last and self.waiting:
            size = next((x for x in self.sizes if x <= left), self.largest)
            window: list[tuple[int, int, int]] = []
            self._fill(size, window)
            self.done.append((size, window))
            left -= sum(x[0] for x in window)

    def flush(self, last: bool) -> pa.RecordBatch:
        """The pieces of all windows that are full (``last``: of all windows)."""
        self._pack(last)
        self.done.sort(key=lambda w: (w[0], sum(x[0] ** 2 for x in w[1])))
        groups = max(1, len(self.done) // STEP_SEQUENCES)
        rows: list[tuple] = []
        for i, (size, window) in enumerate(self.done):
            turn, place = divmod(i, groups)
            group = self.next_group + (place if turn % 2 == 0 else groups - 1 - place)
            offset = 0
            for length, part, start in window:
                key, ids = self.parts[part]
                rows.append((key, start, length, ids[start:start + length].astype("<u4").tobytes(), len(ids),
                             self.next_sequence, offset, size, group))
                offset += length
            self.next_sequence += 1
        self.next_group += groups
        self.done.clear()
        self.parts = {x[1]: self.parts[x[1]] for x in self.waiting}
        self.held = sum(x[0] for x in self.waiting)
        columns = zip(*rows, strict=True) if rows else [[] for _ in _SCHEMA]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA)
