"""White-space words of Arrow string batches as numpy arrays, and a per-worker table of their values.

Words are runs of bytes other than blank, tab, newline, vertical tab, form feed and carriage
return. They are found and hashed a block of bytes at a time, so memory follows the block and not
the text, and a text of any length is handled whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20
POWERS = 1 << 16
#: Words whose scores a worker keeps, at up to 200 bytes each.
SCORED_WORDS = 500_000
#: Words that are worked on at a time: their n-grams take some hundred bytes per letter meanwhile.
RUN_WORDS = 8_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[_SPACE] = 0
_POWER = np.cumprod(np.full(POWERS, 0x9E3779B97F4A7C15, dtype=np.uint64), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of several texts.

    ``data`` holds the texts' UTF-8 bytes, ``starts`` and ``ends`` each word's bytes in it,
    ``bounds`` the first word of each text and, last, the number of words, ``hashes`` a 64-bit
    hash per word. At ``cuts`` a new word begins without white space.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None):
        inside = ~_SPACE[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        for places in (offsets[(offsets > 0) & (offsets < len(data))], cuts):
            if places is not None:
                first[places] = inside[places]
                last[places - 1] = inside[places - 1]
        self.data, self.offsets = data, offsets
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        starts, ends = self.starts, self.ends
        out = np.empty(len(starts), dtype=np.uint64)
        i = 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(starts, starts[i] + BLOCK_BYTES)))
            block = self.data[starts[i]:ends[j - 1]]
            begin = starts[i:j] - starts[i]
            place = np.arange(len(block)) - np.repeat(begin, np.diff(begin, append=len(block)))
            out[i:j] = np.add.reduceat(_BYTE[block] * _POWER[place & (POWERS - 1)], begin)
            i = j
        return mix(out + (ends - starts).astype(np.uint64))

    def __len__(self) -> int:
        return len(self.starts)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of at most ``limit`` bytes (or one text).

    Yields the position of the run's first text, the run's bytes and the texts' offsets in them.
    Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.empty(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def words_of(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """The words of each run of :func:`slices`; ``lower`` turns A-Z into a-z first."""
    for i, data, offsets in slices(texts):
        yield i, Words(_LOWER[data] if lower else data, offsets)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum rows ``bounds[i]:bounds[i + 1]`` of ``values`` for every i; empty ranges give 0."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0)
    return out


class WordTable:
    """Rows of values per distinct word, computed once and kept for later batches.

    ``values_of`` takes words and the places of at most ``RUN_WORDS`` distinct ones among them; it returns a row for
    each. The table starts anew when it holds ``limit`` words, so its memory is bounded.
    """

    def __init__(self, values_of: Callable[[Words, np.ndarray], np.ndarray], limit: int = 1_000_000):
        self.values_of, self.limit = values_of, limit
        self.rows: dict[int, int] = {}
        self.values: np.ndarray | None = None

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """``(values, codes)``: ``values[codes[i]]`` is the row of word i."""
        if len(self.rows) > self.limit:
            self.rows.clear()
        codes, distinct = pd.factorize(words.hashes)
        keys = distinct.tolist()
        rows = np.fromiter(map(self.rows.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(rows < 0)
        if len(new) or self.values is None:
            seen = np.empty(len(keys), dtype=np.int64)
            seen[codes[::-1]] = np.arange(len(codes))[::-1]
            for i in range(0, max(len(new), 1), RUN_WORDS):
                run = new[i:i + RUN_WORDS]
                used = len(self.rows)
                self._store(self.values_of(words, seen[run]), used)
                rows[run] = np.arange(used, used + len(run))
                self.rows.update(zip([keys[k] for k in run], rows[run].tolist(), strict=True))
        return self.values, rows[codes]

    def _store(self, found: np.ndarray, used: int) -> None:
        if self.values is None or used + len(found) > len(self.values):
            grown = np.empty((max(1024, 2 * (used + len(found))), *found.shape[1:]), dtype=found.dtype)
            if used:
                grown[:used] = self.values[:used]
            self.values = grown
        self.values[used:used + len(found)] = found


def character_grams(words: list[bytes], sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of each word, a blank marking both of its ends.

    Returns the bucket of every n-gram and ``bounds`` as in :func:`sums`. Bytes that are no UTF-8
    count as replacement characters.
    """
    runs = [_grams_of_run(words[i:i + RUN_WORDS], sizes, buckets) for i in range(0, len(words), RUN_WORDS)]
    grams = np.concatenate([np.empty(0, np.int32), *(found for found, _ in runs)])
    return grams, np.cumsum(np.concatenate([np.zeros(1, np.int64), *(counts for _, counts in runs)]))


def _grams_of_run(words: list[bytes], sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all n-grams, word by word, and how many each word has."""
    texts = [f" {w.decode('utf-8', 'replace')} " for w in words]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    begins = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(texts)), lengths)
    left = np.repeat(begins + lengths, lengths) - np.arange(len(letters))
    found, owners = [], []
    rolled = np.zeros(len(letters), dtype=np.uint64)
    for n in range(1, max(sizes, default=0) + 1):
        rolled = rolled[:len(letters) - n + 1] * np.uint64(0x100000001B3) + letters[n - 1:] + np.uint64(1)
        if n in sizes:
            whole = np.flatnonzero(left[:len(rolled)] >= n)
            found.append(mix(rolled[whole] + np.uint64(n)) % np.uint64(buckets))
            owners.append(owner[whole])
    if not found:
        return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
    owners = np.concatenate(owners)
    return (np.concatenate(found).astype(np.int32)[np.argsort(owners, kind="stable")],
            np.bincount(owners, minlength=len(texts)))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``starts[i], starts[i] + 1, ...`` (``lengths[i]`` of them) of every i, in a row."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
