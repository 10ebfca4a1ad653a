"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import pickle
import re
import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.models import bounded_sample, kept_in_worker, with_id
from orderflow.llm.words import SCORED_WORDS, WordTable, Words, character_grams, sums, words_of

UNKNOWN = "und"
GRAM_SIZES = (1, 2, 3)
BUCKETS = 1 << 15
FIT_ROWS = 20_000
#: A text counts as at most this many n-grams of evidence, so that a score of 1 is rare.
EVIDENCE = 60.0
#: A text is in none of the learned languages if its n-grams' mean log-probability lies this far below what is usual
#: in each of them, and so many standard errors more, since a few n-grams, which overlap, tell little.
UNLIKELY, ERRORS = 0.8, 6.0

_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


def fit_language_model(docs: DataFrame, fit_rows: int = FIT_ROWS) -> dict:
    """Learn n-gram log-probabilities per language from ``text`` and non-null ``lang``.

    The counts come from about ``fit_rows`` labelled rows (all, if fewer), summed on the executors;
    the driver gets one vector of ``BUCKETS`` counts per language and task. Rows with a null or
    blank text add nothing. Without any labelled row the model knows no language and every text
    is ``und``.
    """
    labelled = with_id(docs, "text", "lang").filter("lang is not null and text is not null")
    sample = bounded_sample(labelled, fit_rows).repartition(8)
    counts: dict[str, np.ndarray] = {}
    for lang, found in sample.mapInArrow(_count_grams, "lang string, counts binary").collect():
        counts[lang] = counts.get(lang, 0) + np.frombuffer(found, dtype=np.float64)
    langs = sorted(counts)
    table = np.array([counts[x] for x in langs]).reshape(len(langs), BUCKETS) + 0.5
    return {"langs": langs, "log_probability": np.log(table / table.sum(axis=1, keepdims=True)).T.astype(np.float32),
            "key": uuid.uuid4().hex}


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for i, words in words_of(batch.column("text")):
            of_word = np.repeat(langs[i:i + len(words.bounds) - 1], np.diff(words.bounds))
            for lang in set(of_word):
                distinct, first, times = np.unique(words.hashes[of_word == lang], return_index=True, return_counts=True)
                places = np.flatnonzero(of_word == lang)[first]
                grams, bounds = character_grams([words.word(k) for k in places], GRAM_SIZES, BUCKETS)
                weights = np.repeat(times, np.diff(bounds))
                counts[lang] = counts.get(lang, 0) + np.bincount(grams, weights, BUCKETS)
    yield pa.RecordBatch.from_pydict({"lang": pa.array(list(counts), pa.string()),
                                      "counts": pa.array([x.tobytes() for x in counts.values()], pa.binary())})


def _has_letter(words: Words) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[words.data])])
    found = letters[words.offsets[1:]] > letters[words.offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(words.offsets) > 0)):
        text = words.data[words.offsets[i]:words.offsets[i + 1]].tobytes()
        found[i] = any(map(str.isalpha, text.decode("utf-8", "replace")))
    return found


def language_scorer(spark, model: dict, reject_unlikely: bool = False):
    """A column function giving ``struct<lang_pred string, score double>`` for whole texts.

    A word's summed log-probabilities are worked out once per worker; a text's are the sums over
    its words. The score is the posterior of the winner. Null texts and texts without a letter are
    ``und`` with score 0; equal languages go to the first in alphabetical order. With
    ``reject_unlikely``, so are texts that are clearly unlike every learned language.
    """
    shared = spark.sparkContext.broadcast(pickle.dumps(model))

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        table, langs = kept_in_worker("language", model_key, lambda: _word_table(pickle.loads(shared.value), reject_unlikely))
        best, score = [], []
        for _, words in words_of(texts):
            values, codes = table.look_up(words)
            totals = sums(values[codes].astype(np.float64), words.bounds)
            totals, plain = totals[:, :len(langs) + 1], totals[:, len(langs) + 1:]
            evidence = totals[:, :-1] * np.minimum(1, EVIDENCE / np.maximum(totals[:, -1:], 1))
            known = _has_letter(words) & (len(langs) > 0)
            if len(langs):
                if reject_unlikely:
                    known &= ~_unlikely(plain, *usual)
                chance = np.exp(evidence - evidence.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                best += np.where(known, np.array(langs, dtype=object)[chance.argmax(axis=1)], UNKNOWN).tolist()
                score += np.where(known, chance.max(axis=1), 0.0).tolist()
            else:
                best += [UNKNOWN] * len(known)
                score += [0.0] * len(known)
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())],
                                          ["lang_pred", "score"])

    model_key = f"{model['key']} {reject_unlikely}"
    usual = _usual(model["log_probability"].astype(np.float64))
    return identify


def _usual(log_probability: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of an n-gram's log-probability in each language's own texts."""
    share = np.exp(log_probability)
    mean = (share * log_probability).sum(axis=0)
    return mean, np.sqrt((share * (log_probability - mean) ** 2).sum(axis=0))


def _unlikely(totals: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Whether texts are unlike every language, from summed log-probabilities and, last, n-gram counts."""
    count = totals[:, -1:]
    below = mean - totals[:, :-1] / np.maximum(count, 1)
    return (count[:, 0] > 0) & (below > UNLIKELY + ERRORS * spread / np.sqrt(np.maximum(count, 1))).all(axis=1)


def _plain(word: bytes) -> bytes:
    """A word in small letters without punctuation; nothing of numbers and codes, which are in no language."""
    return b"" if re.search(rb"\d", word) else word.translate(None, string.punctuation.encode()).decode("utf-8", "ignore").lower().encode()


def _word_table(model: dict, with_plain: bool = False) -> tuple[WordTable, list[str]]:
    def chances_of(words: list[bytes]) -> np.ndarray:
        grams, bounds = character_grams(words, GRAM_SIZES, BUCKETS)
        return np.column_stack([sums(model["log_probability"][grams], bounds), np.diff(bounds)])

    def values_of(words: Words, places: np.ndarray) -> np.ndarray:
        found = [words.word(i) for i in places]
        values = chances_of(found)
        if with_plain:
            plain = [_plain(word) for word in found]
            values = np.column_stack([values, chances_of([x or b"-" for x in plain]) * np.array([[x != b""] for x in plain])])
        return values.astype(np.float32)

    return WordTable(values_of, SCORED_WORDS), model["langs"]


def identify_languages(docs: DataFrame, model: dict, text: str | Column = "text") -> DataFrame:
    """``docs`` with a struct column ``language`` of the predicted language and its score."""
    scorer = language_scorer(docs.sparkSession, model)
    return docs.withColumn("language", scorer(F.col(text) if isinstance(text, str) else text))
