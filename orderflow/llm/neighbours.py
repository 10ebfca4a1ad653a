"""Nearest neighbours by inner product along shifted Hilbert curves.

Vectors are projected to a few random directions and laid along a Hilbert curve, several times with
other directions and shifts. Each curve is range-partitioned into blocks. A query visits the blocks
around its own place, every row in them is scored, and the best of all curves are merged.

How many curves there are and how far a query looks is fitted on a bounded sample: the cheapest
choice that finds the wanted share of the sample's true neighbours. Where vectors have no
neighbourhoods to speak of, windows grow to most of the curve, and the recall holds all the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIT_ROWS, FIT_QUERIES = 8_000, 400
#: Share of true neighbours that the windows must hold on the sample.
RECALL = 0.97
CURVES = (2, 3, 4, 6)
DIRECTIONS, BITS = 3, 10
#: Rows of a block and queries of a chunk that meet in one task.
BLOCK_ROWS, CHUNK_QUERIES = 8_192, 4_096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (one row of coordinates below ``2**bits``) on the Hilbert curve.

    Works from the highest bit down: every level mirrors and turns the lower bits as the curve does
    in the part it has entered, after which the Gray code of the coordinates' bits counts along it.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level & 1).astype(bool)
            turned = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ turned)
            if i:
                x[i] ^= turned
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> level & 1)
    return keys


class _Curve:
    """One ordering: its directions, shift, grid and the sample's keys, by which places are read."""

    def __init__(self, sample: np.ndarray, seed: int):
        rng = np.random.default_rng(seed)
        self.directions = np.linalg.qr(rng.normal(size=(sample.shape[1], min(DIRECTIONS, sample.shape[1]))))[0]
        along = sample @ self.directions
        self.low, self.span = along.min(axis=0), np.ptp(along, axis=0) + 1e-12
        self.shift = rng.random(self.directions.shape[1])
        self.ordered = np.sort(self.keys(sample))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        # The grid is twice as wide as the data, which leaves room for the shift.
        share = (np.clip((vectors @ self.directions - self.low) / self.span, 0, 1) + self.shift) / 2
        return hilbert_keys(np.minimum((share * (1 << BITS)).astype(np.int64), (1 << BITS) - 1), BITS)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Share of the sample that lies before each vector on the curve."""
        keys = self.keys(vectors)
        return (np.searchsorted(self.ordered, keys) + np.searchsorted(self.ordered, keys, side="right")) / (2 * len(self.ordered))


def fit_curves(sample: np.ndarray, k: int) -> tuple[list[_Curve], float]:
    """The curves, and how far (as a share of the curve) a query looks to either side."""
    curves = [_Curve(sample, seed) for seed in range(max(CURVES))]
    queries = np.arange(min(FIT_QUERIES, len(sample)))
    scores = sample[queries] @ sample.T
    scores[queries, queries] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :min(k, max(1, len(sample) - 1))]
    places = np.array([c.places(sample) for c in curves])
    apart = np.abs(places[:, queries, None] - places[:, near])
    choices = []
    for n in CURVES:
        reach = float(np.quantile(apart[:n].min(axis=0), RECALL))
        choices.append((n * min(1.0, 2 * reach), n, reach))
    _, n, reach = min(choices)
    return curves[:n], reach


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without null and zero vectors, those with null or
    non-finite components and those of another length than most."""
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        "embedding is not null and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.filter(F.size("embedding") == (lengths["n"] if lengths else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, per row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. A query is no neighbour of
    itself. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. Of equal vectors only the ``k + 1`` smallest ids can be among the nearest, so the rest
    of a group of copies is left out before anything is shuffled to the curves.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors)
    total = rows.count()
    asked = usable_vectors(queries).withColumnRenamed("vec_id", "query_id")
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(FIT_ROWS).select("embedding").toPandas()
    curves, reach = fit_curves(np.stack(sample["embedding"].to_numpy()), k)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    blocks = max(1, min(FIT_ROWS // 8, round(total / BLOCK_ROWS)))
    parts = max(1, round(total / blocks / BLOCK_ROWS))
    chunks = max(1, round(asked.count() / CHUNK_QUERIES))
    shared = spark.sparkContext.broadcast((curves, reach))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows go to their block of each curve, once for every chunk of queries."""
        for batch in batches:
            ids, found = _matrix(batch, "vec_id")
            for number, curve in enumerate(shared.value[0]):
                block = np.minimum((curve.places(found) * blocks).astype(np.int64), blocks - 1)
                for chunk in range(chunks):
                    yield _cells(ids, found, number, block, ids % parts, np.full(len(ids), chunk))

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries go to every part of the blocks in their window of each curve."""
        for batch in batches:
            ids, found = _matrix(batch, "query_id")
            for number, curve in enumerate(shared.value[0]):
                place = curve.places(found)
                first = np.clip((place - shared.value[1]) * blocks, 0, blocks - 1).astype(np.int64)
                last = np.clip((place + shared.value[1]) * blocks, 0, blocks - 1).astype(np.int64)
                for block in range(int(first.min(initial=0)), int(last.max(initial=-1)) + 1):
                    at = np.flatnonzero((first <= block) & (block <= last))
                    for part in range(parts):
                        yield _cells(ids[at], found[at], number, np.full(len(at), block), np.full(len(at), part), ids[at] % chunks)

    layout = "cell string, id long, vector binary"
    near = (asked.mapInArrow(look_around, layout).groupBy("cell")
            .cogroup(rows.mapInArrow(lay_out, layout).groupBy("cell"))
            .applyInArrow(lambda q, r: _best(q, r, k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(batch: pa.RecordBatch, key: str) -> tuple[np.ndarray, np.ndarray]:
    ids = batch.column(key).to_numpy(zero_copy_only=False)
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(ids), -1) if len(ids) else np.empty((0, 1))


def _cells(ids, vectors, curve, block, part, chunk) -> pa.RecordBatch:
    names = [f"{curve}/{b}/{p}/{c}" for b, p, c in zip(block.tolist(), part.tolist(), chunk.tolist(), strict=True)]
    return pa.RecordBatch.from_pydict({"cell": pa.array(names, pa.string()), "id": pa.array(ids, pa.int64()),
                                       "vector": pa.array([v.tobytes() for v in vectors], pa.binary())})


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best rows of a block for each query, scored on the whole vectors."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and rows.num_rows:
        ids, vectors = _table(rows)
        asked, wanted = _table(queries)
        for i in range(0, len(asked), 256):
            scores = wanted[i:i + 256] @ vectors.T
            scores[asked[i:i + 256, None] == ids] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.finfo(float).max)
            # The product may round equal vectors differently, so near ties are scored again one by one.
            q, r = np.nonzero(scores >= np.maximum(least - 1e-9 * np.abs(least), -np.finfo(float).max)[:, None])
            exact = (wanted[i + q] * vectors[r]).sum(axis=1)
            order = np.lexsort((ids[r], -exact, q))
            q, r, exact = q[order], r[order], exact[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            found.append((asked[i + q[rank < k]], ids[r[rank < k]], exact[rank < k]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0)] * 3
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def _table(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.float64)
    return rows.column("id").to_numpy(), vectors.reshape(rows.num_rows, -1)
