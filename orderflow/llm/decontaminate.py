"""Benchmark passages in documents, found by edit distance.

A CGK random walk embeds a sequence of words so that edit distance becomes Hamming distance: it
copies the current word at every step and moves on or stays, as a hash of step and word decides.
Sequences that differ by a few edits fall into step again and then copy the same words. Sampling a
few steps gives a key that similar windows share with good chance; many samplings, each starting at
another word of the benchmark item, find nearly all. Short items leave a walk no room: they are cut
into one piece more than edits are allowed, so that one piece stays whole, and found by their pieces.
Every hit is then checked by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.words import Words, mix, slices

#: Share of an item's words that may be inserted, deleted or replaced.
MOST_EDITS = 0.2
#: Items of fewer words come close to other texts by chance and are found word for word only.
LEAST_WORDS = 8
#: Items of up to so many words are found by their pieces.
PIECED_WORDS = 10
#: Samplings, and the steps sampled in each besides the first; 15 steps pass over about 8 words.
REPETITIONS, SAMPLES, LAST_STEP = 16, 3, 13
#: Most items that one pass over the documents looks for; more take further passes.
ITEMS_PER_PASS = 50_000

# Letters A-Z in lower case; ASCII punctuation parts words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32
_TABLE = 1 << 16


def plain_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words without case (ASCII and Latin-1 letters) and punctuation; their places are those in ``data``."""
    plain = _PLAIN[data]
    # The second bytes of the capitals U+00C0 to U+00DE, which U+00D7 is not one of.
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = plain[accented]
    plain[accented] += np.where((second <= 0x9E) & (second != 0x97), 0x20, 0).astype(np.uint8)
    return Words(plain, offsets)


class _Sampling:
    """One random walk and the steps sampled from it, with the keys of the items that ``numbers`` names."""

    def __init__(self, items: list[np.ndarray], numbers: np.ndarray, number: int):
        self.numbers, items = numbers, [items[i] for i in numbers]
        rng = np.random.default_rng(1000 + number)
        self.seed = rng.integers(1, 1 << 62, 64, dtype=np.uint64)
        self.steps = sorted(rng.choice(np.arange(2, LAST_STEP + 1), SAMPLES, replace=False).tolist())
        flat = np.concatenate(items)
        _, back, times = np.unique(flat, return_inverse=True, return_counts=True)
        common = np.split(times[back], np.cumsum([len(x) for x in items])[:-1])
        self.entries = np.array([self._entry(x, rng) for x in common])
        starts = np.cumsum([0, *map(len, items)])[:-1]
        self.first = np.zeros(_TABLE, dtype=bool)
        self.first[flat[starts + self.entries] % np.uint64(_TABLE)] = True
        keys = self.keys(flat, starts + self.entries)
        self.order = np.argsort(keys, kind="stable")
        self.ordered = keys[self.order]

    @staticmethod
    def _entry(common: np.ndarray, rng: np.random.Generator) -> int:
        """Where an item is entered: one of the rarer words of its first half, so that an edit near
        its start does no harm and few windows of the documents begin alike."""
        half = np.argsort(common[:max(1, min(len(common) - LEAST_WORDS + 1, len(common) // 2))], kind="stable")
        return int(rng.choice(half[:max(3, len(half) // 2)]))

    def keys(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The sampled words of the walk that starts at each place, as one hash."""
        at, key = places.copy(), mix(words[places])
        for step in range(self.steps[-1] + 1):
            word = words[np.minimum(at, len(words) - 1)]
            if step in self.steps:
                key = mix(key + word)
            at += (mix(word ^ self.seed[step]) & np.uint64(1)).astype(np.int64)
        return key

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(item numbers, places of the shared word, places where the items would start)`` for every
        window that shares an item's key."""
        places = np.flatnonzero(self.first[words % np.uint64(_TABLE)])
        if not len(places):
            return places, places, places
        keys = self.keys(words, places)
        low, high = np.searchsorted(self.ordered, keys), np.searchsorted(self.ordered, keys, side="right")
        found = np.flatnonzero(high > low)
        items = [self.order[a:b] for a, b in zip(low[found], high[found], strict=True)]
        counts = [len(x) for x in items]
        items = np.concatenate(items) if items else np.empty(0, np.int64)
        shared = np.repeat(places[found], counts)
        return self.numbers[items], shared, shared - self.entries[items]


class _Pieces:
    """All pieces of one length: the items they are from, and their places in them."""

    def __init__(self, size: int, pieces: list[tuple[int, int, np.ndarray]]):
        self.size = size
        flat = np.concatenate([words for *_, words in pieces])
        self.first = np.zeros(_TABLE, dtype=bool)
        self.first[flat[::size] % np.uint64(_TABLE)] = True
        keys = self.keys(flat, np.arange(0, len(flat), size))
        order = np.argsort(keys, kind="stable")
        self.ordered = keys[order]
        self.numbers, self.entries = np.array([piece[:2] for piece in pieces])[order].T

    def keys(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        key = np.zeros(len(places), dtype=np.uint64)
        for i in range(self.size):
            key = mix(key + words[places + i])
        return key

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As for a sampling, for every place where a piece stands whole."""
        places = np.flatnonzero(self.first[words[:max(0, len(words) - self.size + 1)] % np.uint64(_TABLE)])
        keys = self.keys(words, places)
        low = np.searchsorted(self.ordered, keys)
        counts = np.searchsorted(self.ordered, keys, side="right") - low
        shared = np.repeat(places, counts)
        found = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(shared))
        return self.numbers[found], shared, shared - self.entries[found]


def _edits_allowed(length: int, most_edits: float) -> int:
    return int(most_edits * length) if length >= LEAST_WORDS else 0


def _searches(items: list[np.ndarray], most_edits: float) -> list[_Sampling | _Pieces]:
    """What finds the items: samplings for the long ones, pieces by length for the short ones."""
    long = np.array([i for i, words in enumerate(items) if len(words) > PIECED_WORDS], dtype=np.int64)
    by_size: dict[int, list[tuple[int, int, np.ndarray]]] = {}
    for number, words in enumerate(items):
        if len(words) <= PIECED_WORDS:
            pieces = min(_edits_allowed(len(words), most_edits) + 1, len(words))
            cuts = [len(words) * i // pieces for i in range(pieces + 1)]
            for a, b in pairwise(cuts):
                by_size.setdefault(b - a, []).append((number, a, words[a:b]))
    samplings = [_Sampling(items, long, i) for i in range(REPETITIONS)] if len(long) else []
    return samplings + [_Pieces(size, pieces) for size, pieces in sorted(by_size.items())]


def closest_span(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """``(edits, start, end)`` of the run of ``text`` with the least edit distance to ``item``."""
    def ends(pattern: np.ndarray, within: np.ndarray) -> np.ndarray:
        steps = np.arange(len(within) + 1)
        row = np.zeros(len(within) + 1, dtype=np.int64)
        for i, word in enumerate(pattern):
            below = np.empty_like(row)
            below[0] = i + 1
            below[1:] = np.minimum(row[:-1] + (within != word), row[1:] + 1)
            row = np.minimum.accumulate(below - steps) + steps
        return row

    row = ends(item, text)
    end = int(row.argmin())
    back = ends(item[::-1], text[:end][::-1])
    return int(row[end]), end - int(back.argmin()), end


def find_passages(docs: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS) -> DataFrame:
    """Benchmark items in documents: ``doc_id``, ``item_id``, ``edits``, ``item_words`` and ``passage``.

    A row tells that ``passage`` (the document's own text) is within ``most_edits`` of the item, in
    words without case and punctuation; an item that occurs again elsewhere in a document has a row
    for each place. ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    other columns are ignored. Null and empty texts hold nothing; items of fewer than
    ``LEAST_WORDS`` words must occur without edits. Repeated items are found under each of their ids.
    """
    benchmark = benchmark.select("item_id", "text").filter("text is not null")
    passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    found = None
    for i in range(passes):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        rows = _one_pass(docs.select("doc_id", "text"), part.collect(), most_edits)
        found = rows if found is None else found.union(rows)
    return found


def _one_pass(docs: DataFrame, items: list, most_edits: float) -> DataFrame:
    kept = []
    for row in items:
        body = np.frombuffer(row["text"].encode(), np.uint8)
        hashes = plain_words(body, np.array([0, len(body)])).hashes
        if len(hashes):
            kept.append((row["item_id"], hashes))
    shared = docs.sparkSession.sparkContext.broadcast(kept)
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()),
                        ("item_words", pa.int32()), ("passage", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        searches = _searches([x for _, x in known], most_edits)
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for i, data, offsets in slices(batch.column("text")):
                words = plain_words(data, offsets)
                rows = [(keys[i + doc], known[item][0], edits, len(known[item][1]),
                         data[words.starts[a]:words.ends[b - 1]].tobytes().decode("utf-8", "replace"))
                        for doc, item, edits, a, b in _matches(words, [x for _, x in known], searches, most_edits)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return docs.mapInArrow(search, "doc_id long, item_id long, edits int, item_words int, passage string")


def _matches(words: Words, items: list[np.ndarray], searches: list[_Sampling | _Pieces], most_edits: float) -> Iterator[tuple[int, int, int, int, int]]:
    """``(text, item, edits, first word, end word)`` of each verified hit, once per place."""
    if not len(words) or not items:
        return
    hits = [s.hits(words.hashes) for s in searches]
    numbers, shared, places = (np.concatenate(x) for x in zip(*hits, strict=True))
    # The shared word tells the text: the item's start may lie before it, if that is missing here.
    texts = np.searchsorted(words.bounds, shared, side="right") - 1
    done: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for place, item, doc in sorted(set(zip(places.tolist(), numbers.tolist(), texts.tolist(), strict=True))):
        length = len(items[item])
        seen = done.setdefault((doc, item), [])
        if not _edits_allowed(length, most_edits):
            end = place + length
            if max(words.bounds[doc], seen[-1][1] if seen else 0) <= place and end <= words.bounds[doc + 1] and np.array_equal(items[item], words.hashes[place:end]):
                seen.append((place, end))
                yield doc, item, 0, place, end
            continue
        spare = int(most_edits * length) + 1
        low, high = max(place - spare, int(words.bounds[doc])), min(place + length + spare, int(words.bounds[doc + 1]))
        if high - low < length - spare or any(a <= place + length // 2 < b for a, b in seen):
            continue
        window = words.hashes[low:high]
        if np.isin(items[item], window).sum() < length - most_edits * length:
            continue  # each of an item's words that is missing costs an edit
        edits, a, b = closest_span(items[item], window)
        if edits <= most_edits * length and (low + a, low + b) not in seen:
            seen.append((low + a, low + b))
            yield doc, item, edits, low + a, low + b
