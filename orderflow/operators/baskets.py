"""What shop customers buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.times import utc_date


def products_bought_together(items: DataFrame) -> DataFrame:
    """Each pair of products that share an order, with how much more often than chance they do.

    An order holds a product once, however many lines name it. ``lift`` compares the orders with both
    products to those expected if each product were bought on its own.
    """
    held = items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    counts = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count")))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    all_orders = held.agg(F.countDistinct("order_id").cast("double")).scalar()
    lift = F.col("order_count") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "order_count", "orders_a", "orders_b", lift.alias("lift"))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers, orders and revenue by month of the first order and months since.

    Of rows with one order id the latest counts. Orders are summed per customer and month first, so a
    customer with very many orders is a few rows when their first month is looked up.
    """
    latest = orders.filter(F.col("customer_id").isNotNull()).groupBy("order_id").agg(
        F.max(F.struct("order_date", "customer_id", "total_amount")).alias("o"))
    monthly = latest.groupBy("o.customer_id", F.trunc(utc_date("o.order_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o.total_amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_count"), F.sum("orders").alias("order_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_count"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "active_count", "order_count", "revenue")
