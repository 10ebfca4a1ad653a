"""Readers for the landed tables: ``<root>/<name>.parquet`` read with the declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderflow.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Path of a table ``<name>.parquet`` under ``root``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one root: ``Tables(spark, root).order_headers``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
