"""Corpus jobs over a folder of tables: each applies one operator to its whole table.

Every job takes ``(spark, root)``, where ``root`` holds ``documents.parquet``, ``pages.parquet``,
``embeddings.parquet``, ``benchmark.parquet`` and ``labels.parquet``. Tokenizer files are looked up
in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import decontaminate, grammar, html_text, language, neighbours, ngram_join, packing, quality, reputation, warc
from orderflow.llm.token_counts import CountingTokenizer, count_tokens
from orderflow.llm.tokens import TokenizerFile
from orderflow.session import new_run_dir, use_job_conf

TOKENIZER = "word_bpe_49k.json"
RULES: list[reputation.Rule] = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
GOOD_QUALITY = 0.7
#: The tokenizer that documents are counted for, and its model's context.
COUNTED_TOKENIZER, CONTEXT_TOKENS = "piece_bpe_32k.model", 4096
#: Rows of an Arrow batch: a few MB of ordinary texts, so that many long ones in a row still fit.
BATCH_ROWS = "1000"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_job_conf(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer(spark: SparkSession, **options) -> TokenizerFile:
    return TokenizerFile(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), **options)


def _fold(modulus: int) -> Column:
    """A fixed split of the documents by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page: ``page_id``, ``url``, ``text``, ``n_chars``."""
    pages = table(spark, root, "pages").select("page_id", "url", html_text.extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, repeated payloads as revisits, and list the records read back."""
    pages = table(spark, root, "pages")
    path = new_run_dir(spark, "archives") + "/warc"
    warc.write_archives(pages, path, least_bytes=0)
    return warc.read_archives(spark, path)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned without the held-out third."""
    docs = table(spark, root, "documents")
    held_out = _fold(3) == 1
    scorer = language.language_scorer(spark, language.fit_language_model(docs.filter(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), scorer("text").alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of up to 2,048 tokens."""
    pieces = packing.pack_documents(table(spark, root, "documents"), tokenizer(spark))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' tokens to a compressed token file and list what is read back."""
    path = new_run_dir(spark, "tokens") + "/file"
    grammar.write_token_file(table(spark, root, "documents"), tokenizer(spark), path)
    return grammar.read_token_file(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their quality label, for fitting."""
    return docs.select("doc_id", "text").join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned without the held-out quarter of the labels."""
    docs = table(spark, root, "documents")
    held_out = _fold(4) == 2
    labels = table(spark, root, "labels").filter(~held_out)
    scorer = quality.quality_scorer(spark, quality.fit_quality_model(labelled_documents(docs, labels)))
    return (docs.select("doc_id", held_out.alias("held_out"), scorer("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the written rules, else by its host's record.

    The number in an address names the document that the page shows; a page counts as bad if that
    document is labelled toxic or of low quality.
    """
    pages = table(spark, root, "pages")
    shown = F.regexp_extract(reputation.path_of(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    labels = table(spark, root, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int").alias("bad"))
    outcomes = (pages.select(reputation.host_of(F.col("url")).alias("host"), shown.try_cast("long").alias("doc_id"))
                .join(labels, "doc_id").select("host", "bad"))
    return reputation.judge_urls(pages, outcomes, RULES)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, on 4-word n-grams with a similarity of 0.85."""
    return ngram_join.similar_documents(table(spark, root, "documents"), size=4, percent=85)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """All places where a document holds a benchmark item, up to a few edits."""
    return decontaminate.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it is longer than the context."""
    counted = CountingTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], COUNTED_TOKENIZER))
    return count_tokens(table(spark, root, "documents"), counted, new_run_dir(spark, "token-counts") + "/cache", CONTEXT_TOKENS)
