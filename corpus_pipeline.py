"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those that it keeps, with the
same columns; the last returns the packed pieces. ``run`` applies all of them to a folder's
``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import decontaminate, language, ngram_join, packing, quality
from orderflow.llm.queries import GOOD_QUALITY, labelled_documents, table, tokenizer
from orderflow.llm.storage import stored

#: Near copies share this much of their n-grams of so many words.
COPY_WORDS, COPY_PERCENT = 5, 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the folder's labels, scores too low."""
    model = quality.fit_quality_model(labelled_documents(docs, table(spark, sf_dir, "labels")))
    return docs.filter(quality.quality_scorer(spark, model)("text") >= GOOD_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those unlike every language that the others are labelled with."""
    scorer = language.language_scorer(spark, language.fit_language_model(docs), reject_unlikely=True)
    return docs.filter(scorer("text")["lang_pred"] != language.UNKNOWN)


def keep_one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    found = ngram_join.similar_documents(docs, size=COPY_WORDS, percent=COPY_PERCENT)
    copies = stored(found.filter("component_id <> doc_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, up to a few edits."""
    found = decontaminate.find_passages(docs, table(spark, sf_dir, "benchmark"))
    leaks = stored(found.select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences.

    The executors' heaps have grown by the stages before, so the tokenizer keeps fewer words than it would alone.
    """
    return packing.pack_documents(docs, tokenizer(spark, kept_words=300_000)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_copy),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; each one's result is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
