"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderflow.session import new_run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` under the shared checkpoint folder and read them back.

    Later steps then start from the written files: nothing is computed twice, and a lost executor
    takes nothing with it.
    """
    path = new_run_dir(rows.sparkSession, name) + "/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
