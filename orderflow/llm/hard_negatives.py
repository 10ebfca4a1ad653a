"""Hard negatives for contrastive training, found exactly through an inverted multi-index.

Each half of the dimensions has a codebook, and a row's two nearest codewords name its cell. No row of a
cell can score higher with an anchor than the sum of two bounds, one per half: the codeword's own score
and what the distance of its farthest row can add. An anchor visits cells by falling bound, taking the
next one from a heap, and stops at the first that cannot reach the scores it still needs. A sample of the
rows, scored beforehand, says which scores those are, so what is left out is certain not to matter.

Rows are dealt to blocks by cell, large cells to several blocks, and anchors are sent to the blocks that
hold their cells, where they stream past the block's rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.models import bounded_sample
from orderflow.llm.storage import stored

#: Rows that codebooks and first scores are taken from, and rounds of fitting a codebook.
SAMPLE_ROWS, FIT_ROUNDS = 8_000, 10
MAX_CODES = 64
#: Rows that a block holds at most, by expectation, and anchors that meet them at a time.
BLOCK_ROWS, ANCHOR_ROWS = 32_768, 128
#: The windows of scores that an anchor looks for: a key and a score to hand on, and the least and greatest score.
WINDOW = np.dtype([("key", "<i8"), ("score", "<i8"), ("least", "<f8"), ("most", "<f8")])
MESSAGE = "block int, anchor boolean, id long, label long, vector binary, windows binary"


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """The nearest rows of other labels that are still clearly farther than a positive.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers; rows are scored by inner
    product, which is exact below 2**53. ``is_anchor`` picks the anchors among them. An anchor's positives
    are its best ``positives`` other rows of the same label. For each, the best ``negatives`` rows of other
    labels are returned whose scores lie between the two percentages of the positive's, both included:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    Ties go to the smaller id. Fewer rows come back where there are fewer; a positive with a negative score has none.

    Rows with a null id, label, vector or component, and those of another length than most, take no part.
    A row with its anchor's own id is never a positive. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.filter("vec_id is not null and label is not null and vector is not null and size(vector) > 1 "
                       "and forall(vector, x -> x is not null)")
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if length is None:
        return spark.createDataFrame([], empty)
    rows = rows.filter(F.size("vector") == length["size"])
    index = _Index.fit(rows, length["count"])
    shared = spark.sparkContext.broadcast(index)

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch.column("vector"))
            codes, apart = shared.value.codes(found)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("vec_id"), "label": batch.column("label"), "anchor": batch.column("anchor"),
                "first": codes[0], "second": codes[1], "first_apart": apart[0], "second_apart": apart[1], "vector": _packed(found)})

    rows = stored(rows.mapInArrow(to_cells, "id long, label long, anchor boolean, first int, second int, "
                                            "first_apart double, second_apart double, vector binary"), "cells")
    cells = rows.groupBy("first", "second").agg(
        F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"),
        F.max("first_apart").alias("first_apart"), F.max("second_apart").alias("second_apart")).orderBy("first", "second").collect()
    index.lay_out(cells)
    search = _Search(rows, index)

    anchors = rows.filter("anchor").select("id", "label", "vector")
    anyone = np.array([(0, 0, -np.inf, np.inf)], WINDOW).tobytes()
    near = search.best(anchors.withColumn("windows", F.lit(bytearray(anyone))), positives, same_label=True)
    wanted = near.groupBy("anchor_id").agg(F.collect_list(F.struct("found_id", "found_score")).alias("positives"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The scores that a negative may have, for each positive."""
        for batch in batches:
            found = []
            for near in batch.column("positives").to_pylist():
                scores = [p["found_score"] for p in near]
                found.append(np.array([(p["found_id"], s, -(-s * least_percent // 100), s * most_percent // 100)
                                       for p, s in zip(near, scores, strict=True)], WINDOW).tobytes())
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in ("id", "label", "vector")}, "windows": pa.array(found, pa.binary())})

    asked = (anchors.join(wanted, anchors["id"] == wanted["anchor_id"]).select("id", "label", "vector", "positives")
             .mapInArrow(windows, "id long, label long, vector binary, windows binary"))
    return search.best(asked, negatives, same_label=False).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        F.col("key_score").alias("positive_score"), F.col("found_score").alias("negative_score"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 2))


def _packed(vectors: np.ndarray) -> pa.Array:
    return pa.array([v.tobytes() for v in vectors], pa.binary())


def _unpacked(column: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _fit_codebook(points: np.ndarray, codes: int) -> np.ndarray:
    """Codewords by k-means, started from points spread over the sample."""
    book = np.unique(points, axis=0)
    book = book[np.linspace(0, len(book) - 1, min(codes, len(book))).astype(int)]
    for _ in range(FIT_ROUNDS):
        nearest = _nearest(points, book)[0]
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(book))
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


def _nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest codeword and its distance from it."""
    nearest = ((book ** 2).sum(axis=1) - 2 * points @ book.T).argmin(axis=1).astype(np.int32)
    return nearest, np.sqrt(((points - book[nearest]) ** 2).sum(axis=1))


@dataclass
class _Index:
    """Codebooks of both halves, the sample, and, once rows have cells, their reach and blocks."""

    books: tuple[np.ndarray, np.ndarray]
    ids: np.ndarray
    labels: np.ndarray
    sample: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, total: int) -> _Index:
        """With about the fourth root of the rows as codewords, there are as many cells as rows in each."""
        found = bounded_sample(rows.select("vec_id", "label", "vector"), SAMPLE_ROWS).toPandas().sort_values("vec_id")
        sample = np.stack(found["vector"].to_numpy()) if len(found) else np.zeros((1, 2))
        codes = int(min(MAX_CODES, max(2, round(total ** 0.25))))
        half = sample.shape[1] // 2
        return cls((_fit_codebook(sample[:, :half], codes), _fit_codebook(sample[:, half:], codes)),
                   found["vec_id"].to_numpy(np.int64), found["label"].to_numpy(np.int64), sample[:len(found)])

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.books[0].shape[1]
        return vectors[:, :half], vectors[:, half:]

    def codes(self, vectors: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        found = [_nearest(part, book) for part, book in zip(self.halves(vectors), self.books, strict=True)]
        return [f[0] for f in found], [f[1] for f in found]

    def lay_out(self, cells: list) -> None:
        """Deal the rows of all cells, in order, to blocks of equal size.

        Every anchor may have to see every block, so there are no more than cost the anchors twice the rows'
        own shuffle, unless the blocks would then outgrow a task.
        """
        total, anchors = sum(c["rows"] for c in cells), sum(c["anchors"] for c in cells)
        self.block_rows = max(1, min(BLOCK_ROWS, anchors // 2))
        self.reach = [np.full(len(book), -np.inf) for book in self.books]
        self.blocks: dict[tuple[int, int], range] = {}
        self.starts, start = [], 0
        for c in cells:
            for side, name in enumerate(("first", "second")):
                self.reach[side][c[name]] = max(self.reach[side][c[name]], c[f"{name}_apart"])
            self.blocks[c["first"], c["second"]] = range(start // self.block_rows, (start + c["rows"] - 1) // self.block_rows + 1)
            self.starts.append((c["first"], c["second"], start, c["rows"]))
            start += c["rows"]
        self.total_blocks = -(-total // self.block_rows)

    def blocks_within(self, vector: np.ndarray, least: float) -> set[int]:
        """The blocks of all cells whose rows can score ``least`` or more, visited by falling bound."""
        sides = []
        for part, book, reach in zip(self.halves(vector[None]), self.books, self.reach, strict=True):
            bounds = part[0] @ book.T + np.linalg.norm(part) * reach
            order = np.argsort(-bounds)
            sides.append((order[np.isfinite(bounds[order])], bounds))
        (first, high), (second, low) = sides
        # Bounds are worked out in floating point; the margin covers their rounding.
        least -= 1e-9 * (np.abs(high[first]).max() + np.abs(low[second]).max()) + 1e-6
        found: set[int] = set()
        heap = [(-high[first[0]] - low[second[0]], 0, 0)]
        while heap and len(found) < self.total_blocks:
            bound, i, j = heapq.heappop(heap)
            if -bound < least:
                break
            found.update(self.blocks.get((int(first[i]), int(second[j])), ()))
            if j + 1 < len(second):
                heapq.heappush(heap, (-high[first[i]] - low[second[j + 1]], i, j + 1))
            if not j and i + 1 < len(first):
                heapq.heappush(heap, (-high[first[i + 1]] - low[second[0]], i + 1, 0))
        return found


def _pick(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, windows: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The best ``count`` allowed columns of each row with scores in its window: rows, columns and scores."""
    q, r = np.nonzero(allowed & (scores >= windows["least"][:, None]) & (scores <= windows["most"][:, None]))
    found = scores[q, r]
    order = np.lexsort((ids[r], -found, q))
    q, r, found = q[order], r[order], found[order]
    kept = np.arange(len(q)) - np.searchsorted(q, q) < count
    return q[kept], r[kept], found[kept]


def _allowed(ids: np.ndarray, labels: np.ndarray, row_ids: np.ndarray, row_labels: np.ndarray, same_label: bool) -> np.ndarray:
    if same_label:
        return (labels[:, None] == row_labels) & (ids[:, None] != row_ids)
    return labels[:, None] != row_labels


def _by_place(windows: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The anchors that have a first window, a second and so on, and these windows."""
    sizes = np.array([len(w) // WINDOW.itemsize for w in windows])
    flat = np.frombuffer(b"".join(windows), WINDOW)
    starts = np.cumsum(sizes) - sizes
    for place in range(sizes.max(initial=0)):
        having = np.flatnonzero(sizes > place)
        yield having, flat[starts[having] + place]


class _Search:
    def __init__(self, rows: DataFrame, index: _Index):
        spark = rows.sparkSession
        self.index, self.shared = index, spark.sparkContext.broadcast(index)
        starts = spark.createDataFrame(index.starts, "first int, second int, start long, cell_rows long")
        place = F.col("start") + F.pmod(F.xxhash64("id"), F.col("cell_rows"))
        self.rows = rows.join(F.broadcast(starts), ["first", "second"]).select(
            F.floor(place / index.block_rows).cast("int").alias("block"), F.lit(False).alias("anchor"), "id", "label", "vector",
            F.lit(None).cast("binary").alias("windows"))

    def best(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """The best ``count`` rows in each window of each anchor.

        ``anchors`` has ``id``, ``label``, ``vector`` and ``windows``. Returns ``anchor_id``, ``key``, ``key_score``,
        ``rank``, ``found_id`` and ``found_score``.
        """
        shared = self.shared

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Anchors go to every block in which they can find something better than in the sample."""
            index = shared.value
            for batch in batches:
                for i in range(0, len(batch), ANCHOR_ROWS):
                    part = batch.slice(i, ANCHOR_ROWS).to_pydict()
                    found, ids, labels = _unpacked(part["vector"]), np.array(part["id"]), np.array(part["label"])
                    scores = found @ index.sample.T
                    allowed = _allowed(ids, labels, index.ids, index.labels, same_label)
                    least = np.full(len(ids), np.inf)
                    for having, windows in _by_place(part["windows"]):
                        q, _, best = _pick(scores[having], index.ids, allowed[having], windows, count)
                        needed = windows["least"].copy()
                        full = np.bincount(q, minlength=len(having)) == count
                        last = np.flatnonzero(np.diff(q, append=-1))
                        needed[q[last][full[q[last]]]] = best[last][full[q[last]]]
                        least[having] = np.minimum(least[having], np.where(windows["least"] <= windows["most"], needed, np.inf))
                    blocks = [sorted(index.blocks_within(v, x)) if x < np.inf else [] for v, x in zip(found, least, strict=True)]
                    again = np.repeat(np.arange(len(ids)), [len(b) for b in blocks])
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([b for each in blocks for b in each], pa.int32()), "anchor": pa.array([True] * len(again), pa.bool_()),
                        "id": ids[again], "label": labels[again], "vector": pa.array([part["vector"][k] for k in again], pa.binary()),
                        "windows": pa.array([part["windows"][k] for k in again], pa.binary())})

        def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """A block's rows come first and are kept; its anchors follow and are scored against them."""
            block, parts, rows = None, [], None
            for batch in batches:
                kinds = batch.column("block").to_numpy() * 2 + batch.column("anchor").to_numpy(zero_copy_only=False)
                cuts = [0, *(np.flatnonzero(np.diff(kinds)) + 1), len(kinds)]
                for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                    part = batch.slice(low, high - low).to_pydict()
                    if not part["id"]:
                        continue
                    if part["block"][0] != block:
                        block, parts, rows = part["block"][0], [], None
                    if not part["anchor"][0]:
                        parts.append((np.array(part["id"]), np.array(part["label"]), _unpacked(part["vector"])))
                    elif parts:
                        rows = rows or tuple(np.concatenate(x) for x in zip(*parts, strict=True))
                        for i in range(0, len(part["id"]), ANCHOR_ROWS):
                            yield from _score({k: v[i:i + ANCHOR_ROWS] for k, v in part.items()}, rows, count, same_label)

        near = (self.rows.unionByName(anchors.mapInArrow(send, MESSAGE)).repartition("block")
                .sortWithinPartitions("block", "anchor", "id")
                .mapInArrow(meet, "anchor_id long, key long, key_score long, found_id long, found_score long"))
        order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("found_score"), "found_id")
        return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _score(anchors: dict[str, list], rows: tuple[np.ndarray, ...], count: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    row_ids, row_labels, vectors = rows
    ids = np.array(anchors["id"])
    scores = _unpacked(anchors["vector"]) @ vectors.T
    allowed = _allowed(ids, np.array(anchors["label"]), row_ids, row_labels, same_label)
    for having, windows in _by_place(anchors["windows"]):
        q, r, found = _pick(scores[having], row_ids, allowed[having], windows, count)
        yield pa.RecordBatch.from_pydict({"anchor_id": ids[having][q], "key": windows["key"][q], "key_score": windows["score"][q],
                                          "found_id": row_ids[r], "found_score": found.astype(np.int64)})
