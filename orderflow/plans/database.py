"""Relational sources and sinks over JDBC, and the revenue-history sync built on them.

Reading is split over ``num_partitions`` range-partitioned queries on a numeric or time column
so that no single connection reads the whole table; writing is batched (``batchsize``) over the
DataFrame's partitions, each partition on its own connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators.revenue import cumulative_revenue


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower=None, upper=None, num_partitions: int = 1) -> DataFrame:
    """Read a table over JDBC, in ``num_partitions`` parallel range queries when a partition
    column and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 5000,
               mode: str = "append") -> None:
    """Write a DataFrame over JDBC in batches of ``batch_size`` rows per round trip."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def sync_revenue_to_database(spark: SparkSession, url: str, properties: dict | None = None,
                             orders_table: str = "orders", revenue_table: str = "customer_revenue",
                             batch_size: int = 5000) -> None:
    """Recompute the revenue history from the database's orders and replace the history table.

    The running totals are computed by Spark (``cumulative_revenue``) and written back in batches;
    ``overwrite`` replaces the earlier history, as a backfill should.
    """
    orders = read_jdbc(spark, url, orders_table, properties).select("customer_id", "total_amount", "order_date")
    write_jdbc(cumulative_revenue(orders), url, revenue_table, properties, batch_size, mode="overwrite")
