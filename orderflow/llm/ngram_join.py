"""Exact Jaccard self-join of documents on word n-grams, by vertical partitioning.

All n-grams have one global order, common ones last. Two documents can only be similar enough if
they share some of the first n-grams of each in that order, the more the larger they are, so only
these are shuffled to find candidates. The order is cut into fragments; a candidate pair's overlap is counted in each fragment
on its own and summed per pair.

Groups of copies stay cheap without losing a link. Documents with equal sets form one class, and in
each list of classes that share an n-gram, all are first compared with the most copied one and with
their neighbour by size: that joins near copies, and only pairs that no links connect yet follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.components import connected_components
from orderflow.llm.storage import stored
from orderflow.llm.words import Words, mix, words_of

WORDS, PERCENT = 4, 85
FRAGMENT_BITS = 3
#: Counters of how common n-grams are; only the order depends on them, never the result.
COUNTERS = 1 << 18
#: Bits of a set's parity sketch, and of the second one that sets of more than LONG_SET n-grams have.
SKETCH_BITS, WIDE_BITS, LONG_SET = 1 << 10, 1 << 14, 2_000
#: Of so many n-grams of a set, one more must be shared among the first ones for a pair to be compared.
GRAMS_PER_HIT = 50

_PAIR = ("a", "b", "n_a", "n_b")


def shingle_sets(words: Words, size: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; of all its words, if there are fewer."""
    hashes = words.hashes
    grams = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for i in range(size):
        grams = mix(grams + hashes[i:i + len(grams)] + np.uint64(i))
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= size:
            ordered = np.sort(grams[a:b - size + 1])
            yield ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
        else:
            whole = np.full(min(1, b - a), b - a, dtype=np.uint64)
            for i in range(a, b):
                whole = mix(whole + hashes[i:i + 1])
            yield whole


def _class_of(shingles: np.ndarray) -> int:
    return int(mix(shingles).sum().astype(np.int64)) if len(shingles) else 0


def _sketch(shingles: np.ndarray, bits: int) -> list[int]:
    """Bit i tells whether an odd number of n-grams fall to i: bits that differ count as differences."""
    counts = np.bincount((shingles >> np.uint64(20)) % np.uint64(bits), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).tolist()


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document, and at the end one row with the task's n-gram counts."""
        counters = np.zeros(COUNTERS, dtype=np.int64)
        schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("class", pa.int64()),
                            ("sketch", pa.list_(pa.int64())), ("wide", pa.list_(pa.int64())), ("counters", pa.binary())])
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for i, words in words_of(batch.column("text"), lower=True):
                sets = list(shingle_sets(words, size))
                counters += np.bincount(np.concatenate(sets) % np.uint64(COUNTERS), minlength=COUNTERS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[i:i + len(sets)], pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                     pa.array([_class_of(x) for x in sets], pa.int64()), pa.array([_sketch(x, SKETCH_BITS) for x in sets], pa.list_(pa.int64())),
                     pa.array([_sketch(x, WIDE_BITS) if len(x) > LONG_SET else None for x in sets], pa.list_(pa.int64())),
                     pa.nulls(len(sets), pa.binary())], schema=schema)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, t) for t in schema.types[:-1]] + [pa.array([counters.tobytes()], pa.binary())], schema=schema)
    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for counters in batch.column("counters"):
            total += np.frombuffer(counters.as_buffer(), np.int64)
    yield pa.RecordBatch.from_pydict({"counters": pa.array([total.tobytes()], pa.binary())})


def _first_grams(size: int, percent: int, levels):
    """The n-grams by which each class is found, once per task and class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, seen = levels.value, set()
        for batch in batches:
            for _, words in words_of(batch.column("text"), lower=True):
                grams, classes, sizes = [], [], []
                for shingles in shingle_sets(words, size):
                    own = _class_of(shingles)
                    if own in seen or not len(shingles):
                        continue
                    seen.add(own)
                    place = level[shingles % np.uint64(COUNTERS)] << np.uint64(57) | shingles >> np.uint64(7)
                    first = len(place) - -(-percent * len(place) // 100) + 1 + len(place) // GRAMS_PER_HIT
                    grams.append(np.partition(place, first - 1)[:first] if first < len(place) else place)
                    classes.append(own)
                    sizes.append(len(shingles))
                if grams:
                    counts = [len(x) for x in grams]
                    yield pa.RecordBatch.from_pydict({
                        "gram": pa.array(np.concatenate(grams).astype(np.int64)), "class": pa.array(np.repeat(classes, counts)),
                        "n": pa.array(np.repeat(sizes, counts))})
    return run


def _segments(size: int):
    """Each set cut into the fragments of the hash range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, 1 << FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - FRAGMENT_BITS)
        for batch in batches:
            keys = batch.column("class").to_pylist()
            for i, words in words_of(batch.column("text"), lower=True):
                rows = [(keys[i + k], f, x.tobytes()) for k, s in enumerate(shingle_sets(words, size))
                        for f, x in enumerate(np.split(s, np.searchsorted(s, edges))) if len(x)]
                columns = list(zip(*rows, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.binary())],
                    names=["class", "fragment", "segment"])
    return run


@F.arrow_udf(T.LongType())
def _shared(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many n-grams two segments share."""
    def common(a: pa.Scalar, b: pa.Scalar) -> int:
        both = np.sort(np.concatenate([np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)]))
        return int((both[1:] == both[:-1]).sum())

    return pa.array([common(a, b) for a, b in zip(left, right, strict=True)], pa.int64())


def _shared_lists(rows: DataFrame, group: str = "class") -> DataFrame:
    """Rows whose n-gram stands with more than one class, or another group, each once."""
    same = Window.partitionBy("gram")
    several = F.min(group).over(same) < F.max(group).over(same)
    return rows.withColumn("several", several).filter("several").drop("several").distinct()


def _linked(overlap: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (F.col("n_a") + F.col("n_b") - overlap)


class _Join:
    """The tables of one join and the steps that both rounds of comparisons share."""

    def __init__(self, docs: DataFrame, size: int, percent: int):
        self.docs, self.size, self.percent = docs.select("doc_id", "text"), size, percent
        described = stored(self.docs.mapInArrow(
            _describe(size), "doc_id long, n long, class long, sketch array<long>, wide array<long>, counters binary"), "shingles")
        self.sets = described.filter("doc_id is not null").select("doc_id", "n", "class")
        self.classes = stored(described.filter("n > 0").groupBy("class").agg(
            F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"), F.first("wide").alias("wide"), F.count("*").alias("copies")), "classes")
        parts = described.filter("counters is not null").select("counters").coalesce(8).mapInArrow(_summed, "counters binary").collect()
        common = np.sum([np.frombuffer(x[0], np.int64) for x in parts], axis=0, dtype=np.float64)
        levels = np.log2(np.maximum(common / max(common.mean(), 1e-9), 1)).astype(np.uint64)
        self.levels = docs.sparkSession.sparkContext.broadcast(np.minimum(levels, np.uint64(63)))

    def lists(self) -> DataFrame:
        """``(gram, class, n)`` of the classes found by an n-gram that others are found by too."""
        grams = self.docs.mapInArrow(_first_grams(self.size, self.percent, self.levels), "gram long, class long, n long")
        return stored(_shared_lists(grams), "lists")

    def hopeful(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose sketches allow a link; the long sketches are fetched for pairs that the short ones leave."""
        long = F.least("n_a", "n_b") > LONG_SET
        left = stored(self._within(pairs, "sketch"), "pairs")
        return left.filter(~long).union(self._within(left.filter(long), "wide"))

    def _within(self, pairs: DataFrame, sketch: str) -> DataFrame:
        """The pairs with an overlap that is large enough even if no two differences fell to one bit."""
        for side in ("a", "b"):
            pairs = pairs.join(self.classes.select(F.col("class").alias(side), F.col(sketch).alias(f"sketch_{side}")), side)
        differ = F.expr("aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")
        most = F.least("n_a", "n_b", F.floor((F.col("n_a") + F.col("n_b") - differ) / 2))
        return pairs.filter(_linked(most, self.percent)).select(*_PAIR)

    def counted(self, pairs: DataFrame) -> DataFrame:
        """Add ``overlap``: the n-grams that ``a`` and ``b`` share, summed over the fragments."""
        wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
                        .join(self.classes.select("class", "doc_id"), "class"), "compared")
        texts = self.docs.join(wanted, "doc_id").select("class", "text")
        segments = stored(texts.mapInArrow(_segments(self.size), "class long, fragment int, segment binary"), "segments")
        left = segments.select(F.col("class").alias("a"), "fragment", F.col("segment").alias("left"))
        right = segments.select(F.col("class").alias("b"), "fragment", F.col("segment").alias("right"))
        partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", _shared("left", "right").alias("part"))
        return pairs.join(partial.groupBy("a", "b").agg(F.sum("part").alias("overlap")), ["a", "b"], "left").fillna(0, ["overlap"])

    def components(self) -> DataFrame:
        """``(node, root)`` of all classes that similarity links connect; the others have no row.

        First the classes of every list are compared with the one that has the most exact copies, which
        is likely what the others were made from, and with their neighbour by size. That joins groups of
        near copies at the cost of two comparisons per row. Then all pairs of a list that no links
        connect yet are compared.
        """
        lists = self.lists()
        linked = _linked(F.col("overlap"), self.percent)
        same = Window.partitionBy("gram")
        before = F.lag(F.struct("class", "n")).over(same.orderBy("n", "class"))
        source = F.max(F.struct("copies", "class", "n")).over(same)
        led = lists.join(self.classes.select("class", "copies"), "class").withColumn("before", before).withColumn("source", source)
        led = led.select(F.col("class").alias("b"), F.col("n").alias("n_b"), F.explode(F.array(
            "before", F.struct("source.class", "source.n"))).alias("other"))
        led = led.filter("other.class <> b").select(
            F.least("other.class", "b").alias("a"), F.greatest("other.class", "b").alias("b"),
            F.when(F.col("other.class") < F.col("b"), F.col("other.n")).otherwise(F.col("n_b")).alias("n_a"),
            F.when(F.col("other.class") < F.col("b"), F.col("n_b")).otherwise(F.col("other.n")).alias("n_b"))
        chain = stored(self.hopeful(led.filter(self._close(F.col("n_a"), F.col("n_b"))).distinct()), "chain")
        first = stored(self.counted(chain).filter(linked).select("a", "b"), "links")
        roots = stored(connected_components(first), "roots").withColumnRenamed("node", "class")
        rest = lists.join(roots, "class", "left").select("gram", "class", "n", F.coalesce("root", "class").alias("root"))
        pairs = stored(self.hopeful(self._across(stored(_shared_lists(rest, "root"), "rest"))), "across")
        return connected_components(first.union(self.counted(pairs).filter(linked).select("a", "b")))

    def _across(self, lists: DataFrame) -> DataFrame:
        """Pairs that stand in enough lists together, that no links connect yet and whose sizes and folded sketches allow a link.

        Each set brought its first ``n - least overlap + k`` n-grams, ``k`` growing with its size ``n``. Sets that
        overlap enough share at least the smaller of their two ``k`` among these.
        """
        folded = [F.expr(f"sketch[{i}] ^ sketch[{i + 4}] ^ sketch[{i + 8}] ^ sketch[{i + 12}]").alias(f"fold{i}") for i in range(4)]
        lists = lists.join(self.classes.select("class", *folded), "class").select("gram", "class", "n", "root", *(f"fold{i}" for i in range(4)))
        left, right = (lists.toDF("gram", x, f"n_{x}", f"root_{x}", *(f"fold{i}_{x}" for i in range(4))) for x in ("a", "b"))
        differ = F.expr(" + ".join(f"bit_count(fold{i}_a ^ fold{i}_b)" for i in range(4)))
        possible = _linked((F.col("n_a") + F.col("n_b") - differ) / 2, self.percent) & self._close(F.col("n_a"), F.col("n_b"))
        return left.join(right, "gram").filter((F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b")) & possible)\
            .groupBy(*_PAIR).count().filter(F.col("count") > F.floor(F.least("n_a", "n_b") / GRAMS_PER_HIT)).select(*_PAIR)

    def _close(self, n: Column, other: Column) -> Column:
        """Whether two sizes allow a link."""
        return 100 * F.least(n, other) >= self.percent * F.greatest(n, other)


def similar_documents(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest document that links reach.

    Two documents link if their sets of word n-grams (A-Z in lower case) have a Jaccard similarity of
    at least ``percent`` hundredths. ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    A text of fewer words than ``size`` has one n-gram, all its words. Null texts and texts without
    words have no n-grams and link with nothing.
    """
    join = _Join(docs, size, percent)
    classes = join.classes.select("class", "doc_id").join(join.components().withColumnRenamed("node", "class"), "class", "left")
    classes = classes.select("class", "doc_id", F.coalesce("root", "class").alias("root"))
    least = classes.groupBy("root").agg(F.min("doc_id").alias("least"))
    return (join.sets.join(classes.join(least, "root").select("class", "least"), "class", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")))
