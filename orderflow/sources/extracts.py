"""Readers for delimited extract files of the route lookup and the change tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators.landing import load_routes

# Column layout of the headerless route extract: branch, ship method, route type, route name.
ROUTE_EXTRACT = T.StructType([
    T.StructField("branch_id", T.StringType()), T.StructField("ship_method", T.StringType()),
    T.StructField("route_type", T.StringType()), T.StructField("route_name", T.StringType()),
])


def read_route_extract(spark: SparkSession, path: str) -> DataFrame:
    """Route lines of a headerless, blank-padded extract, with their place in it.

    ``place`` orders the lines of one file, and several files by their paths; ``line_no`` is unique. Fields keep their padding here; ``load_route_extract`` trims them. The branch must be a
    whole number, else it reads as null and the line counts as bad.
    """
    raw = (spark.read.schema(ROUTE_EXTRACT)
           .option("header", "false").option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false").csv(path))
    line_no = F.monotonically_increasing_id()
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), line_no.alias("line"))
    return raw.select(F.trim("branch_id").try_cast("int").alias("branch_id"), "ship_method", "route_type",
                      "route_name", line_no.alias("line_no"), place.alias("place"))


def load_route_extract(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Route lookup from an extract: trimmed codes, blanks as nulls, the last line per
    (branch, ship method) wins; also returns the bad lines."""
    lines = read_route_extract(spark, path).select(
        F.col("line_no").alias("route_id"), "branch_id", "ship_method", "route_type", "route_name",
        F.col("place").alias("change_seq"))
    routes, bad = load_routes(lines)
    return routes.withColumn("change_seq", F.col("route_id")), bad


def read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV extract read with a declared schema; padded codes are kept as they are."""
    return (spark.read.schema(schema).option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
