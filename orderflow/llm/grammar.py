"""Token files compressed by a Re-Pair grammar.

A file holds rows of consecutive documents (blocks). In each block the most frequent pairs of
neighbouring ids are replaced by new symbols, again and again; the rules and the number of ids that
each stands for are stored with the symbols that remain. No rule holds the end id, so any document can be decoded from its own symbols.

Columns of a file: ``part`` and ``start_in_part`` (the ids before it there), ``doc_ids`` (int64), ``symbol_counts``
and ``token_counts`` (int64, per document), ``rules`` (uint16 pairs; rule i defines symbol
``first_symbol + i``), ``rule_lengths`` (uint32) and ``symbols`` (uint16), all little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.tokens import END_ID, TokenizerFile, encoded
from orderflow.llm.words import spans

BLOCK_TOKENS = 1 << 20
PASSES = 6
#: A pair is replaced if it occurs at least so often in a block.
LEAST_PAIRS = 24
#: New symbols of one pass, at most.
PASS_RULES = 2048

_FILE = ("part int, start_in_part long, tokens long, first_symbol int, doc_ids binary, symbol_counts binary, "
         "token_counts binary, rules binary, rule_lengths binary, symbols binary")


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """``(symbols, rules)``: replace frequent pairs by symbols from ``first_symbol`` on.

    All ids are below ``first_symbol``, which leaves room for rules in 16 bits. Overlapping
    occurrences, as in a run of one id, are taken from the left.
    """
    symbols, rules = ids.astype(np.uint16), np.empty((0, 2), dtype=np.uint16)
    for _ in range(PASSES):
        room = min(PASS_RULES, (1 << 16) - first_symbol - len(rules))
        pairs = symbols[:-1].astype(np.uint32) << 16 | symbols[1:]
        ordered = np.sort(pairs[(symbols[:-1] != END_ID) & (symbols[1:] != END_ID)])
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(ordered) else np.zeros(1, int)
        counts = np.diff(edges)
        often = np.flatnonzero(counts >= LEAST_PAIRS)
        if room <= 0 or not len(often):
            break
        often = often[np.argsort(-counts[often], kind="stable")[:room]]
        chosen = np.sort(ordered[edges[often]])
        symbols = _replace(symbols, pairs, chosen, first_symbol + len(rules))
        rules = np.concatenate([rules, np.column_stack([chosen >> 16, chosen & 0xFFFF]).astype(np.uint16)])
    return symbols, rules


def _replace(symbols: np.ndarray, pairs: np.ndarray, chosen: np.ndarray, first: int) -> np.ndarray:
    # A table of hashed pairs rules out nearly all others before the exact look-up.
    table, factor, shift = np.zeros(1 << 20, dtype=bool), np.uint32(0x9E3779B1), np.uint32(12)
    table[chosen * factor >> shift] = True
    at = np.flatnonzero(table[pairs * factor >> shift])
    rule = np.searchsorted(chosen, pairs[at])
    hit = chosen[np.minimum(rule, len(chosen) - 1)] == pairs[at]
    at, rule = at[hit], rule[hit]
    # In a run of neighbouring places every second one is taken.
    run = np.concatenate([[True], np.diff(at) > 1])
    since = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
    at, rule = at[since % 2 == 0], rule[since % 2 == 0]
    symbols = symbols.copy()
    symbols[at] = first + rule
    kept = np.ones(len(symbols), dtype=bool)
    kept[at + 1] = False
    return symbols[kept]


def rule_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    found: list[int] = []
    for pair in rules.tolist():
        found.append(sum(found[x - first_symbol] if x >= first_symbol else 1 for x in pair))
    return np.array(found, dtype=np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    whole: list[list[int]] = []
    for a, b in rules.tolist():
        whole.append((whole[a - first_symbol] if a >= first_symbol else [a]) + (whole[b - first_symbol] if b >= first_symbol else [b]))
    pool = np.concatenate([np.arange(first_symbol, dtype=np.uint32), np.fromiter((i for x in whole for i in x), np.uint32)])
    sizes = np.concatenate([np.ones(first_symbol, dtype=np.int64), lengths.astype(np.int64)])
    starts = np.cumsum(sizes) - sizes
    return pool[spans(starts[symbols], sizes[symbols])]


def write_token_file(docs: DataFrame, tokenizer: TokenizerFile, path: str) -> None:
    """Encode ``text`` with an end id per document and write the blocks in ascending ``doc_id`` order.

    Null texts are empty; other columns are ignored; an empty table gives a file without blocks. A
    block holds about ``BLOCK_TOKENS`` ids, so no task holds more than that and one document.
    """
    spark = docs.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, before, part = [], 0, 0, TaskContext.get().partitionId()
        vocabulary = tokenizer.encoder().vocabulary
        if vocabulary >= 1 << 16:
            raise ValueError("the file format holds vocabularies of fewer than 65,536 ids")
        for keys, ids, bounds in encoded(batches, tokenizer):
            held.append((keys, ids, np.diff(bounds)))
            size += len(ids)
            if size >= BLOCK_TOKENS:
                yield _block(held, part, before, vocabulary)
                held, size, before = [], 0, before + size
        if held:
            yield _block(held, part, before, vocabulary)

    (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _FILE).write.parquet(path))


def _block(held: list[tuple], part: int, before: int, first: int) -> pa.RecordBatch:
    keys, ids, counts = (np.concatenate(x) for x in zip(*held, strict=True))
    symbols, rules = compress(ids, first)
    lengths = rule_lengths(rules, first)
    sizes = np.ones(1 << 16, dtype=np.int64)
    sizes[first:first + len(rules)] = lengths
    ends = np.searchsorted(np.cumsum(sizes[symbols]), np.cumsum(counts)) + 1
    row = {"part": part, "start_in_part": before, "tokens": len(ids), "first_symbol": first,
           "doc_ids": keys.astype("<i8"), "symbol_counts": np.diff(ends, prepend=0).astype("<i8"),
           "token_counts": counts.astype("<i8"), "rules": rules.astype("<u2"), "rule_lengths": lengths.astype("<u4"),
           "symbols": symbols.astype("<u2")}
    types = {"part": pa.int32(), "start_in_part": pa.int64(), "tokens": pa.int64(), "first_symbol": pa.int32()}
    return pa.RecordBatch.from_arrays(
        [pa.array([v.tobytes() if isinstance(v, np.ndarray) else v], types.get(k, pa.binary())) for k, v in row.items()],
        names=list(row))


def decode_documents(row: dict, wanted: set[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """``(doc_id, ids)`` of a block's documents, or of the wanted ones alone, from their own symbols."""
    keys, cuts = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["symbol_counts"], "<i8")
    rules, lengths = np.frombuffer(row["rules"], "<u2").reshape(-1, 2), np.frombuffer(row["rule_lengths"], "<u4")
    symbols, counts = np.frombuffer(row["symbols"], "<u2"), np.frombuffer(row["token_counts"], "<i8")
    picked = np.arange(len(keys)) if wanted is None else np.flatnonzero(np.isin(keys, list(wanted)))
    own = symbols if wanted is None else symbols[spans((np.cumsum(cuts) - cuts)[picked], cuts[picked])]
    ids = expand(own, rules, lengths, row["first_symbol"])
    ends = np.cumsum(counts[picked])
    for k, a, b in zip(picked, ends - counts[picked], ends, strict=True):
        yield int(keys[k]), ids[a:b]


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    """
    blocks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
              .select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                keys, ids = zip(*decode_documents(row), strict=True)
                counts = np.fromiter(map(len, ids), np.int64, len(ids))
                starts_of = row["part_start"] + row["start_in_part"] + np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(starts_of), pa.array(counts),
                     pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    # One row per written part, of which there are as many as shuffle partitions: small enough to broadcast.
    return blocks.join(F.broadcast(starts), "part").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")
