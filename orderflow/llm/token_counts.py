"""Token counts of whole texts, looked up in a cache by digest.

A text's count depends on its content and on the tokenizer alone. Both are known by a digest, and
counts once worked out are kept in a table under the two. A run encodes each distinct text that the
table lacks once, appends its count and answers every document from the table.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.models import kept_in_worker
from orderflow.llm.storage import stored

CACHE_COLUMNS = "content binary, n_tokens long, tokenizer string"


class CountingTokenizer:
    """A tokenizer file read on the driver and shipped to the executors.

    ``.model`` files are counted by the ``sentencepiece`` library, all others by ``tokenizers``; in
    both cases without begin, end or other added tokens. ``version`` is the digest of the file.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        definition = Path(path).read_bytes()
        self.version = hashlib.sha256(definition).hexdigest()
        self.pieces = str(path).endswith(".model")
        self.shared = spark.sparkContext.broadcast(definition)

    def count(self, text: str) -> int:
        """Call it inside a task."""
        return kept_in_worker("token counts", self.version, self._counter)(text)

    def _counter(self) -> Callable[[str], int]:
        if self.pieces:
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.shared.value)
            return lambda text: len(processor.encode(text))
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def count_tokens(docs: DataFrame, tokenizer: CountingTokenizer, cache: str, limit: int,
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    ``cache`` is a folder on shared storage that holds the counts of earlier runs; it may be empty. Runs
    with other tokenizers can share it. ``normalise`` is applied to a text before its digest is taken and
    before it is counted, so texts that it makes equal share an entry; by default texts count as they are.
    ``n_bytes`` is the size of the original text.

    A null text is an empty one. Null and repeated ids keep their rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("original")).withColumn("text", normalise(F.col("original")))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    asked = texts.select("doc_id", F.octet_length("original").cast("long").alias("n_bytes"), "content")

    # Creates the folder's first entry, so that it can be read before anything has been counted.
    spark.createDataFrame([], CACHE_COLUMNS).write.mode("append").partitionBy("tokenizer").parquet(cache)
    known = _cached(spark, cache, tokenizer)
    missing = (asked.groupBy("content").agg(F.min("doc_id").alias("first_id"))
               .join(known, "content", "left_anti").withColumnRenamed("content", "missing"))
    one_of_each = texts.join(missing, (F.col("content") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [tokenizer.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    (one_of_each.select("content", "text").mapInArrow(encode, "content binary, n_tokens long")
     .withColumn("tokenizer", F.lit(tokenizer.version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache))

    # Runs at the same time may have added a text twice. Written out, the single counts leave the join
    # two plain shuffles, of which Spark can split the one where many documents share a text.
    counts = stored(_cached(spark, cache, tokenizer).groupBy("content").agg(F.min("n_tokens").alias("n_tokens")), "counts")
    return (asked.join(counts, "content", "left")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def _cached(spark: SparkSession, cache: str, tokenizer: CountingTokenizer) -> DataFrame:
    rows = spark.read.schema(CACHE_COLUMNS).parquet(cache)
    return rows.filter(F.col("tokenizer") == tokenizer.version).select("content", "n_tokens")
