"""Whitening of embeddings with distributed block matrices.

Centred rows are laid into the blocks of a :class:`BlockMatrix`. Its transpose times itself is the
scatter matrix, whose eigenvectors are found on the driver (it has one row per dimension), and the
blocks times the whitening matrix are the projected rows.

Spark multiplies all blocks that meet in one cell of the result's grid in one task. A tall matrix has
one such cell for its scatter and a single column of them for a projection. The blocks are therefore
numbered anew for each product, so that its result is a square grid whose cells each take few blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.storage import stored

BLOCK_ROWS = 1024
#: Blocks whose products are summed in one cell of the scatter matrix's grid.
CELL_BLOCKS = 16

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Every row's coordinates along the strongest principal components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; ``n`` times a component must fit
    a 64-bit integer. Mean and covariance (divisor ``n``) are those of the ``n`` distinct vectors, so copies
    don't weigh more, and are taken from exact sums. Returns a row for each input row and component:

    * ``component`` from 1, by falling variance; those without variance are left out,
    * ``deviation``: the squared distance of ``n`` times the vector from the sum of all (null if too large for a long),
    * ``whitened``: the coordinate, ``explained``: the component's share of the whole variance,
    * ``identity_error``: how far the whitened vectors' covariance, as measured, is from the identity.

    Null vectors, those with null components and those of another length than most take no part. Null and
    repeated ids keep their rows, and other columns are ignored. Without rows, or if all are equal, the result is empty.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).filter(
        "vector is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if length is None:
        return spark.createDataFrame([], RESULT)
    rows = rows.filter(F.size("vector") == length["size"])
    distinct = stored(rows.select(F.lit(None).cast("long").alias("vec_id"), "vector").distinct(), "distinct-vectors")
    n = distinct.count()
    sums = distinct.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    total = np.array([r["total"] for r in sorted(sums)], dtype=np.int64)

    fitted = _Blocks(distinct, n, total)
    covariance = fitted.scatter() / n
    values, directions = np.linalg.eigh(covariance)
    strongest = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * values[-1]]
    if not strongest or values[-1] <= 0:
        return spark.createDataFrame([], RESULT)
    onto = directions[:, strongest] / np.sqrt(values[strongest])
    error = float(np.abs(fitted.times(onto).scatter() / n - np.eye(len(strongest))).max())
    explained = values[strongest] / np.trace(covariance)

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, deviations, found in zip(*(batch.column(c).to_pylist() for c in ("ids", "deviations", "found")), strict=True):
                whitened = np.frombuffer(found).reshape(-1, len(explained))
                size, each = whitened.shape
                yield pa.RecordBatch.from_pydict({
                    "vec_id": _longs(ids).take(pa.array(np.repeat(np.arange(size), each))),
                    "component": pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), size)),
                    "n": pa.array(np.full(size * each, n)),
                    "deviation": _longs(deviations).take(pa.array(np.repeat(np.arange(size), each))),
                    "whitened": pa.array(whitened.ravel()),
                    "explained": pa.array(np.tile(explained, size)),
                    "identity_error": pa.array(np.full(size * each, error))})

    return _Blocks(rows, n, total).times(onto).rows().mapInArrow(lay_out, RESULT)


class _Blocks:
    """Centred rows in blocks of equal size, the last of each task filled up with zeros."""

    def __init__(self, rows: DataFrame, n: int, total: np.ndarray):
        self.spark = rows.sparkSession

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, len(batch), BLOCK_ROWS):
                    part = batch.slice(i, BLOCK_ROWS)
                    apart = n * part.column("vector").flatten().to_numpy().reshape(len(part), -1) - total
                    near = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
                    block = np.zeros((BLOCK_ROWS, len(total)))
                    block[:len(part)] = apart / n
                    yield pa.RecordBatch.from_pydict({
                        "ids": [_packed(part.column("vec_id"))],
                        "deviations": [_packed(pa.array((apart * apart).sum(axis=1), mask=~near))],
                        "cells": [block.tobytes()]})

        table = stored(rows.mapInArrow(cut, "ids binary, deviations binary, cells binary"), "blocks")
        numbered = table.rdd.zipWithIndex()
        self.labels = numbered.map(lambda r: (r[1], (bytes(r[0]["ids"]), bytes(r[0]["deviations"]))))
        self.count, self.width = table.count(), len(total)
        self.cells = numbered.map(lambda r: (r[1], np.frombuffer(r[0]["cells"]).reshape(BLOCK_ROWS, -1)))

    def _matrix(self, cells: RDD, place, height: int, width: int) -> BlockMatrix:
        """The numbered blocks as a matrix, each at the place of the grid that its number gets."""
        blocks = cells.map(lambda c: (place(c[0]), DenseMatrix(*c[1].shape, c[1].ravel(), isTransposed=True)))
        return BlockMatrix(blocks, BLOCK_ROWS, self.width, height * BLOCK_ROWS, width * self.width)

    def scatter(self) -> np.ndarray:
        """The sum of every row's product with itself."""
        side = math.ceil(math.sqrt(self.count / CELL_BLOCKS))
        left = self._matrix(self.cells, lambda i: (i, i // side % side), self.count, side)
        right = self._matrix(self.cells, lambda i: (i, i % side), self.count, side)
        return left.transpose().multiply(right).blocks.map(lambda b: b[1].toArray()).treeReduce(np.add)

    def times(self, onto: np.ndarray) -> _Blocks:
        """Every row times ``onto``."""
        side = math.ceil(math.sqrt(self.count))
        width = onto.shape[1]
        matrix = self._matrix(self.cells, lambda i: (i // side, i % side), side, side)
        diagonal = self.spark.sparkContext.parallelize(range(side)).map(
            lambda i: ((i, i), DenseMatrix(*onto.shape, onto.ravel(), isTransposed=True)))
        product = matrix.multiply(BlockMatrix(diagonal, self.width, width, side * self.width, side * width))
        found = object.__new__(_Blocks)
        found.spark, found.labels, found.count, found.width = self.spark, self.labels, self.count, width
        found.cells = product.blocks.map(lambda b: (b[0][0] * side + b[0][1], b[1].toArray()))
        return found

    def rows(self) -> DataFrame:
        """The blocks with their rows' ids and deviations, without the rows that fill them up."""
        def trimmed(pair) -> tuple[bytearray, bytearray, bytearray]:
            cells, (ids, deviations) = pair[1]
            return bytearray(ids), bytearray(deviations), bytearray(cells[:len(_longs(ids))].tobytes())

        return self.spark.createDataFrame(self.cells.join(self.labels).map(trimmed), "ids binary, deviations binary, found binary")


def _packed(values: pa.Array) -> bytes:
    """A column of longs, nulls included, as bytes."""
    batch = pa.RecordBatch.from_arrays([values], ["x"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _longs(packed: bytes) -> pa.Array:
    return pa.ipc.open_stream(packed).read_next_batch().column(0)
