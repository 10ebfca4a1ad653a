"""Quality classifier: supervised subword embeddings, averaged per document, with a softmax output.

Every word stands for itself, its character n-grams and a mark when it repeats the word before it.
Each of these features has a learned vector under a hash bucket; a document is the mean of its
features' vectors and goes through a softmax over the two labels.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.models import bounded_sample, kept_in_worker, with_id
from orderflow.llm.words import SCORED_WORDS, WordTable, Words, character_grams, mix, sums, words_of

GRAM_SIZES = (2, 3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 8
FIT_ROWS = 8_000
EPOCHS = 6
RATE = 0.5
#: The bucket of the feature "this word repeats the one before it".
REPEAT = BUCKETS
#: A repeated word weighs as much as this many features.
REPEAT_WEIGHT = 4


def _word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's character n-grams and of the word itself, with bounds as in ``sums``."""
    grams, bounds = character_grams(words, GRAM_SIZES, BUCKETS)
    whole = Words(np.frombuffer(b" ".join(words), np.uint8), np.array([0]))
    own = (mix(whole.hashes) % np.uint64(BUCKETS)).astype(np.int64)
    return np.insert(grams, bounds[:-1], own), bounds + np.arange(len(bounds))


def _repeats(words: Words) -> np.ndarray:
    """How many words of each text equal the word before them."""
    same = np.zeros(len(words), dtype=np.int64)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    inner = words.bounds[:-1][np.diff(words.bounds) > 0]
    same[inner] = 0
    return sums(same, words.bounds)


def fit_quality_model(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> dict:
    """Learn from ``text`` and ``label`` (0 or 1) by stochastic gradient descent in numpy.

    About ``fit_rows`` labelled rows are used (all, if fewer). Executors turn their whole texts into
    feature counts, and one task runs the descent over them in an order given by a hash, so the
    model is the same for the same rows. Rows with a null label or text are left out. Without rows
    every score is 0.5.
    """
    rows = with_id(labelled, "text", "label").withColumn("label", F.col("label").cast("int")).filter("text is not null and label in (0, 1)")
    counted = bounded_sample(rows, fit_rows).mapInArrow(
        _count_features, "mark long, label int, buckets binary, counts binary")
    found = counted.repartition(1).mapInArrow(_descend, "vectors binary, output binary").collect()
    vectors = np.frombuffer(found[0][0], np.float32).reshape(BUCKETS + 1, DIMENSIONS)
    return {"vectors": vectors, "output": np.frombuffer(found[0][1], np.float32).reshape(DIMENSIONS + 1, 2),
            "key": uuid.uuid4().hex}


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for i, words in words_of(batch.column("text")):
            codes, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            features, bounds = _word_features([words.word(k) for k in first])
            rows: dict[str, list] = {"mark": [], "label": [], "buckets": [], "counts": []}
            for k, repeats in enumerate(_repeats(words)):
                own, times = np.unique(back[words.bounds[k]:words.bounds[k + 1]], return_counts=True)
                sizes = bounds[own + 1] - bounds[own]
                picked = np.repeat(bounds[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                buckets, inverse = np.unique(features[picked], return_inverse=True)
                counts = np.bincount(inverse, np.repeat(times, sizes), len(buckets))
                rows["mark"].append(int(words.hashes[words.bounds[k]:words.bounds[k + 1]].sum() >> np.uint64(1)))
                rows["label"].append(int(labels[i + k]))
                rows["buckets"].append(np.append(buckets, REPEAT).astype(np.int32).tobytes())
                rows["counts"].append(np.append(counts, repeats * REPEAT_WEIGHT).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(
                [("mark", pa.int64()), ("label", pa.int32()), ("buckets", pa.binary()), ("counts", pa.binary())]))


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True)))
    data = [(y, np.frombuffer(b, np.int32), np.frombuffer(c, np.float32)) for _, y, b, c in rows]
    rng = np.random.default_rng(5)
    vectors = ((rng.random((BUCKETS + 1, DIMENSIONS)) - 0.5) / DIMENSIONS).astype(np.float32)
    output = np.zeros((DIMENSIONS + 1, 2), dtype=np.float32)
    steps = EPOCHS * len(data)
    for step in range(steps):
        if step % len(data) == 0:
            order = rng.permutation(len(data))
        label, buckets, counts = data[order[step % len(data)]]
        share = counts / max(counts.sum(), 1)
        hidden = np.append(share @ vectors[buckets], np.float32(1))
        odds = hidden @ output
        chance = np.exp(odds - odds.max())
        error = chance / chance.sum()
        error[label] -= 1
        rate = np.float32(RATE * (1 - step / steps))
        back = output[:-1] @ error
        output -= rate * np.outer(hidden, error)
        # The mean spreads a document's gradient thinly over its features; the factor undoes that.
        vectors[buckets] -= (rate * 20) * np.outer(share, back)
    yield pa.RecordBatch.from_pydict({"vectors": [vectors.tobytes()], "output": [output.astype(np.float32).tobytes()]})


def quality_scorer(spark, model: dict):
    """A column function giving the chance that a whole text's label is 1.

    The output layer is linear in the mean vector, so a word's features are reduced to one summed
    weight, worked out once per worker. Null and empty texts get the score of a text without features.
    """
    shared = spark.sparkContext.broadcast(pickle.dumps(model))
    model_key = model["key"]

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table, repeat, bias = kept_in_worker("quality", model_key, lambda: _word_table(pickle.loads(shared.value)))
        found = []
        for _, words in words_of(texts):
            values, codes = table.look_up(words)
            repeats = _repeats(words) * REPEAT_WEIGHT
            totals = sums(values[codes], words.bounds)
            odds = bias + (totals[:, 0] + repeats * repeat) / np.maximum(totals[:, 1] + repeats, 1)
            found.append(1 / (1 + np.exp(-np.clip(odds, -50, 50))))
        return pa.array(np.concatenate(found) if found else np.empty(0), pa.float64())

    return score


def _word_table(model: dict) -> tuple[WordTable, float, float]:
    lean = (model["output"][:, 1] - model["output"][:, 0]).astype(np.float64)
    weights = model["vectors"] @ lean[:-1]

    def values_of(words: Words, places: np.ndarray) -> np.ndarray:
        features, bounds = _word_features([words.word(i) for i in places])
        return np.column_stack([sums(weights[features], bounds), np.diff(bounds)])

    return WordTable(values_of, SCORED_WORDS), float(weights[REPEAT]), float(lean[-1])
