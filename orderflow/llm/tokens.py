"""Token ids of whole texts with a tokenizer whose words never reach across white space.

Each distinct word is encoded once per worker with the ``tokenizers`` library and looked up after
that, which gives the ids the library gives for the whole text at a fraction of the time. If the
tokenizer ignores case and parts letters from signs, words are cut and folded likewise first, so that
``Word``, ``word`` and ``word,`` share an entry.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from orderflow.llm.models import kept_in_worker
from orderflow.llm.words import Words, WordTable, slices, spans, sums

END_ID = 1
#: New words are encoded so many at a time, with this sign between them.
RUN_WORDS, MARK = 1000, "\N{BLACK STAR}"
#: The library takes longer per word on long texts, so a run is handed over in texts of so many words.
TEXT_WORDS = 100

#: With these steps a word's ids don't depend on the case of its letters, nor a letter's on the sign after it.
_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_PRE_TOKENIZER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
_BYTES = np.arange(256, dtype=np.uint8)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | (_BYTES >= 97) & (_BYTES <= 122)
_SIGN = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57)) & (_BYTES != 39)


class TokenizerFile:
    """A tokenizer definition read on the driver and shipped to the executors.

    ``path`` names a JSON file of the ``tokenizers`` library whose pre-tokenizer drops white space
    and whose normalizer doesn't look across it. ``kept_words`` is how many words' ids a worker holds,
    at about 200 bytes each; fewer save memory and cost time.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike, kept_words: int = 1_000_000):
        definition = Path(path).read_text(encoding="utf-8")
        self.key = f"{hashlib.sha1(definition.encode()).hexdigest()} {kept_words}"
        self.kept_words = kept_words
        self.shared = spark.sparkContext.broadcast(definition)

    def encoder(self) -> TextEncoder:
        """The worker's encoder; call it inside a task."""
        return kept_in_worker("tokenizer", self.key, lambda: TextEncoder(self.shared.value, self.kept_words))


class TextEncoder:
    """Encodes batches of texts into one array of ids."""

    def __init__(self, definition: str, kept_words: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.pool, self.used = np.empty(1 << 16, dtype=np.uint32), 0
        self.table = WordTable(self._encode_words, kept_words)
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else -1
        rules = json.loads(definition)
        added = rules.get("added_tokens") or []
        self.folds = (rules.get("normalizer") == _NORMALIZER and rules.get("pre_tokenizer") == _PRE_TOKENIZER
                      and not any(x["normalized"] for x in added))
        self.added = [x["content"].encode().lower() for x in added]

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """The words of texts, folded and cut where that leaves their ids as they are."""
        if not self.folds or len(data) < 2:
            return Words(data, offsets)
        plain = data.tobytes().lower()
        if any(x in plain for x in self.added):
            return Words(data, offsets)
        # Capitals before other than ASCII stay: a small letter may join an accent that its capital doesn't.
        folded = data.copy()
        folded[:-1] += (_CAPITAL[data[:-1]] & (data[1:] < 128)).view(np.uint8) << 5
        letter = _LETTER[data[:-1]]
        # The letters from À to ÿ, among which are two signs.
        letter[1:] |= (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
        return Words(folded, offsets, np.flatnonzero(letter & _SIGN[data[1:]]) + 1)

    def _encode_words(self, words: Words, places: np.ndarray) -> np.ndarray:
        if not self.table.rows:
            self.used = 0
        runs = [self._encode_run(words, places[i:i + RUN_WORDS]) for i in range(0, len(places), RUN_WORDS)]
        flat = np.concatenate([np.empty(0, np.uint32), *(ids for ids, _ in runs)])
        lengths = np.concatenate([np.empty(0, np.int64), *(counts for _, counts in runs)])
        if self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool[:self.used], np.empty(self.used + 2 * len(flat), np.uint32)])
        self.pool[self.used:self.used + len(flat)] = flat
        starts = self.used + np.cumsum(lengths) - lengths
        self.used += len(flat)
        return np.column_stack([starts, lengths])

    def _encode_run(self, words: Words, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in a row, and how many each has: they are joined to longer texts, with a mark after each."""
        begins, sizes = words.starts[places], words.ends[places] - words.starts[places]
        mark = np.frombuffer(f" {MARK} ".encode(), np.uint8)
        text = np.empty(int(sizes.sum()) + len(mark) * len(places), np.uint8)
        ends = np.cumsum(sizes + len(mark)) - len(mark)
        text[spans(ends - sizes, sizes)] = words.data[spans(begins, sizes)]
        text[ends[:, None] + np.arange(len(mark))] = mark
        cuts = [0, *(ends[TEXT_WORDS - 1:-1:TEXT_WORDS] + len(mark)).tolist(), len(text)]
        texts = [text[a:b].tobytes().decode("utf-8", "replace") for a, b in pairwise(cuts)]
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) == len(places):
            return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        # A word holds the mark itself, or the vocabulary has no single id for it.
        own = [x.ids for x in self.tokenizer.encode_batch_fast(
            [words.word(i).decode("utf-8", "replace") for i in places], add_special_tokens=False)]
        return np.array([i for x in own for i in x], np.uint32), np.fromiter(map(len, own), np.int64, len(own))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, ``END_ID`` after each, and the bounds of every text's ids."""
        values, codes = self.table.look_up(words)
        lengths = values[codes, 1]
        per_text = sums(lengths, words.bounds)
        ids = np.insert(self.pool[spans(values[codes, 0], lengths)], np.cumsum(per_text), np.uint32(END_ID))
        return ids, np.concatenate([[0], np.cumsum(per_text + 1)])


def encoded(batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(doc ids, token ids, bounds)`` of runs of documents, in the order of the rows."""
    encoder = tokenizer.encoder()
    for batch in batches:
        keys = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for i, data, offsets in slices(batch.column("text")):
            ids, bounds = encoder.encode(encoder.words(data, offsets))
            yield keys[i:i + len(bounds) - 1], ids, bounds
