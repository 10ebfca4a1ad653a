"""Hard negatives and whitening against plain numpy, token counts against the library, on made-up rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm.hard_negatives import mine_hard_negatives
from orderflow.llm.token_counts import CountingTokenizer, count_tokens
from orderflow.llm.whitening import whiten

SCHEMA = "vec_id long, label int, vector array<long>, anchor_id string"


def clustered(size, width=8, spots=12, seed=3):
    """Whole-number vectors around a few spots, every third one a copy of an earlier one."""
    rng = np.random.default_rng(seed)
    found = rng.integers(-90, 90, (spots, width))[rng.integers(0, spots, size)] + rng.integers(-12, 12, (size, width))
    found[::3] = found[size // 2]
    return found, rng.integers(0, 4, size)


def frame(spark, ids, labels, vectors):
    """The last column clashes with a name of the result."""
    return spark.createDataFrame([(int(i), int(y), [int(x) for x in v], "kept") for i, y, v in zip(ids, labels, vectors)], SCHEMA)


ODD = [(None, 1, [1] * 8, ""), (900_001, None, [1] * 8, ""), (900_002, 1, None, ""), (900_003, 1, [1, None] * 4, ""), (900_004, 1, [], ""), (900_005, 1, [7, 7], "")]


def brute_negatives(ids, labels, vectors, every):
    found = []
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and ids[i] != ids[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(near[:3])]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("size", [3, 3000])
def test_hard_negatives_equal_brute_force(spark, size):
    vectors, labels = clustered(size)
    ids = np.random.default_rng(1).permutation(size) * 2
    rows = frame(spark, ids, labels, vectors).union(spark.createDataFrame(ODD, SCHEMA)).repartition(3)
    got = mine_hard_negatives(rows, F.col("vec_id") % 50 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == brute_negatives(ids, labels, vectors, 50)


def test_anchors_skip_blocks_that_cannot_matter(spark):
    from orderflow.llm.hard_negatives import _Index

    rng = np.random.default_rng(0)
    spots = np.repeat(np.eye(8) * 1000, 200, axis=0) + rng.integers(-9, 9, (1600, 8))
    rows = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(spots)], "vec_id long, label long, vector array<double>")
    index = _Index.fit(rows, len(spots))
    codes, apart = index.codes(spots)
    cells = {}
    for a, b, x, y in zip(*codes, *apart):
        c = cells.setdefault((int(a), int(b)), {"first": int(a), "second": int(b), "rows": 0, "anchors": 40, "first_apart": 0.0, "second_apart": 0.0})
        c.update(rows=c["rows"] + 1, first_apart=max(c["first_apart"], x), second_apart=max(c["second_apart"], y))
    index.lay_out([cells[c] for c in sorted(cells)])
    assert index.blocks_within(spots[0], -np.inf) == set(range(index.total_blocks))
    assert 0 < len(index.blocks_within(spots[0], 900_000)) < index.total_blocks / 2


def test_no_vectors_give_no_rows(spark):
    for rows in (spark.createDataFrame([], SCHEMA), spark.createDataFrame(ODD[:5], SCHEMA)):
        assert mine_hard_negatives(rows.filter("vec_id is null"), F.lit(True)).count() == 0
        assert whiten(rows.filter("size(vector) = 0")).count() == 0


def test_whitening_equals_numpy_far_from_the_origin(spark):
    vectors, labels = clustered(2500)
    vectors = vectors + 1_000_000
    ids = np.arange(len(vectors))
    got = whiten(frame(spark, ids, labels, vectors).union(spark.createDataFrame(ODD[3:], SCHEMA)).repartition(3), components=5)
    got = got.orderBy("vec_id", "component").toPandas()
    fit = np.unique(vectors, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = (n * fit - total) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = (n * vectors - total) / n @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = got["whitened"].to_numpy().reshape(-1, 5)
    assert got["vec_id"].tolist() == np.repeat(ids, 5).tolist() and got["component"].tolist() == [1, 2, 3, 4, 5] * len(ids)
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-9
    assert (got["deviation"].to_numpy()[::5] == ((n * vectors - total) ** 2).sum(axis=1)).all() and (got["n"] == n).all()
    assert np.allclose(got["explained"][:5], values[::-1][:5] / values.sum()) and got["identity_error"].max() < 1e-9


def test_whitening_leaves_out_components_without_variance(spark):
    rows = [(i, 0, [i % 7, 5, 2 * (i % 7)], "") for i in [*range(20), 3]] + [(None, 0, [1, 5, 2], "")]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 22 and {(r.component, r.n) for r in got} == {(1, 7)} and all(abs(r.explained - 1) < 1e-9 for r in got)
    assert whiten(spark.createDataFrame([(1, 0, [4, 4], ""), (2, 0, [4, 4], "")], SCHEMA)).count() == 0


TEXTS = ["One text.", "One text.", None, "", "  two  blanks\n\tand <s> signs</s> ", "漢字 é́", "long " * 5000, "One text. "]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_token_counts_equal_the_library(spark, tmp_path, name):
    tokenizer = CountingTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
    rows = [(i, x, "kept") for i, x in enumerate(TEXTS)] + [(None, "no id", ""), (None, "no id", ""), (3, "a repeated id", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    got = count_tokens(docs, tokenizer, str(tmp_path), limit=4000)
    want = [(i, len((x or "").encode()), n := tokenizer.count(x or ""), n > 4000) for i, x, _ in rows]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert got.filter("over_limit").count() == 1
    assert count_tokens(docs.limit(0), tokenizer, str(tmp_path), limit=1).count() == 0


def test_only_texts_missing_from_the_cache_are_counted(spark, tmp_path):
    tokenizer = CountingTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    cache = str(tmp_path)
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(TEXTS)], "doc_id long, text string")
    count_tokens(docs, tokenizer, cache, 9)
    assert spark.read.parquet(cache).count() == len({x or "" for x in TEXTS})
    spark.read.parquet(cache).withColumn("n_tokens", F.lit(77)).write.partitionBy("tokenizer").parquet(cache + "/../second")
    more = docs.union(spark.createDataFrame([(50, "new words"), (51, "new words")], "doc_id long, text string"))
    got = {r.doc_id: r.n_tokens for r in count_tokens(more, tokenizer, cache + "/../second", 9).collect()}
    assert got.pop(50) == got.pop(51) == tokenizer.count("new words") and set(got.values()) == {77}


def test_normalised_texts_share_a_count(spark, tmp_path):
    tokenizer = CountingTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame([(1, "Some WORDS"), (2, "some words")], "doc_id long, text string")
    got = count_tokens(docs, tokenizer, str(tmp_path), 9, normalise=F.lower).collect()
    assert spark.read.parquet(str(tmp_path)).count() == 1 and {r.n_tokens for r in got} == {tokenizer.count("some words")}
