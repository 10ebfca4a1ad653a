"""Shop reports over customers, orders and payments.

Joins to the customer table happen after the fact side has been reduced per customer, so a
customer holding a tenth of all orders contributes one pre-aggregated row per task to the join
instead of a skewed partition. Top-k reports end in ``orderBy().limit()``, which Spark runs as
a per-partition top-k followed by a small final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.times import minute_of, utc_date, whole_hours

COMPLETED = "completed"


def as_ts(value) -> Column:
    """A timestamp column from text or a column."""
    return value if isinstance(value, Column) else F.to_timestamp(F.lit(value))


def in_closed_range(col: Column, start=None, end=None) -> Column:
    """``start <= col <= end``; an unset bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= as_ts(start))
    if end is not None:
        cond = cond & (col <= as_ts(end))
    return cond


def mean_2dp(col: Column, total_type: str = "decimal(14,2)") -> Column:
    """Mean of non-null decimals, rounded half-up to 2 places; null if there are none."""
    return F.round(F.sum(col) / F.count(col), 2).cast(total_type)


def table_counts(customers: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Row counts side by side. Each scan reads no columns, only row counts."""
    tagged = (customers.select(F.lit("customers").alias("t"))
              .unionByName(orders.select(F.lit("orders").alias("t")))
              .unionByName(items.select(F.lit("order_items").alias("t")))
              .unionByName(payments.select(F.lit("payments").alias("t"))))
    return tagged.agg(*[F.count_if(F.col("t") == n).alias(n)
                        for n in ("customers", "orders", "order_items", "payments")])


def completed_payment_stats(payments: DataFrame, start=None, end=None) -> DataFrame:
    """Total (0 if none) and mean of completed payments in a closed range."""
    p = payments.filter((F.col("status") == COMPLETED) & in_closed_range(F.col("transaction_date"), start, end))
    return p.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
                 mean_2dp(F.col("amount")).alias("avg_amount"))


def average_order_value(orders: DataFrame) -> DataFrame:
    """Mean order total over all rows, half-up to 2 places; 0 when there is none."""
    return orders.agg(F.coalesce(mean_2dp(F.col("total_amount")), F.lit(0)).cast("decimal(14,2)")
                      .alias("avg_order_value"))


def order_count(orders: DataFrame, status_like: str = "%", start=None, end=None) -> DataFrame:
    """Order rows whose status matches a LIKE pattern in a closed range."""
    o = orders.filter(F.col("status").like(status_like) & in_closed_range(F.col("order_date"), start, end))
    return o.agg(F.count(F.lit(1)).alias("order_count"))


def completion_ratio(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Percent of order rows in range with status 'completed', half-up to 2 places."""
    o = orders.filter(in_closed_range(F.col("order_date"), start, end))
    pct = F.round(F.count_if(F.col("status") == COMPLETED).cast("decimal(20,0)") * 100
                  / F.count(F.lit(1)).cast("decimal(20,0)"), 2)
    return o.agg(F.when(F.count(F.lit(1)) > 0, pct).cast("decimal(5,2)").alias("completed_pct"))


def orders_by_status(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Order rows per status (exact strings; null is a group of its own) in a closed order-time range."""
    return (orders.filter(in_closed_range(F.col("order_date"), start, end))
            .groupBy("status").agg(F.count(F.lit(1)).alias("order_count")))


def payments_by_method(payments: DataFrame, start=None, end=None) -> DataFrame:
    """Payment rows per payment method (null is a group of its own), all statuses, in a closed range."""
    return (payments.filter(in_closed_range(F.col("transaction_date"), start, end))
            .groupBy("payment_method").agg(F.count(F.lit(1)).alias("payment_count")))


def payments_by_status(payments: DataFrame, start=None, end=None) -> DataFrame:
    """Payment rows and summed amount per status in a closed transaction-time range."""
    return (payments.filter(in_closed_range(F.col("transaction_date"), start, end))
            .groupBy("status").agg(F.count(F.lit(1)).alias("payment_count"),
                                   F.sum("amount").cast("decimal(20,2)").alias("total_amount")))


def daily_orders_by_status(orders: DataFrame, status_like: str = "%", start=None, end=None) -> DataFrame:
    """Order rows per UTC day and status, for statuses matching a LIKE pattern."""
    o = orders.filter(F.col("status").like(status_like) & in_closed_range(F.col("order_date"), start, end))
    return o.groupBy(utc_date("order_date").alias("day"), "status").agg(F.count(F.lit(1)).alias("order_count"))


def daily_payment_revenue(payments: DataFrame, start=None, end=None) -> DataFrame:
    """Completed payment amount per UTC day of the transaction."""
    p = payments.filter((F.col("status") == COMPLETED) & in_closed_range(F.col("transaction_date"), start, end))
    return p.groupBy(utc_date("transaction_date").alias("day")).agg(
        F.sum("amount").cast("decimal(20,2)").alias("revenue"))


def daily_average_order_value(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Per UTC day: order rows, and summed totals over rows rounded half-up to 2 places."""
    o = orders.filter(in_closed_range(F.col("order_date"), start, end))
    n = F.count(F.lit(1))
    avg = F.round(F.sum("total_amount") / n, 2).cast("decimal(14,2)")
    return o.groupBy(utc_date("order_date").alias("day")).agg(n.alias("order_count"), avg.alias("avg_order_value"))


def orders_vs_payments(orders: DataFrame, payments: DataFrame, start=None, end=None) -> DataFrame:
    """Daily row counts of orders and of payments as two tagged series."""
    o = (orders.filter(in_closed_range(F.col("order_date"), start, end))
         .groupBy(utc_date("order_date").alias("day")).agg(F.count(F.lit(1)).alias("row_count"))
         .select(F.lit("orders").alias("series"), "day", "row_count"))
    p = (payments.filter(in_closed_range(F.col("transaction_date"), start, end))
         .groupBy(utc_date("transaction_date").alias("day")).agg(F.count(F.lit(1)).alias("row_count"))
         .select(F.lit("payments").alias("series"), "day", "row_count"))
    return o.unionByName(p)


def _last_hour(col: Column, as_of) -> Column:
    now = as_ts(as_of)
    return (col >= now - F.expr("INTERVAL 1 HOUR")) & (col < now)


def orders_per_minute(orders: DataFrame, as_of) -> DataFrame:
    """Order rows per minute over the hour before ``as_of``."""
    return (orders.filter(_last_hour(F.col("order_date"), as_of))
            .groupBy(minute_of("order_date").alias("minute")).agg(F.count(F.lit(1)).alias("order_count")))


def revenue_per_minute(payments: DataFrame, as_of) -> DataFrame:
    """Completed payment amount per minute over the hour before ``as_of``."""
    p = payments.filter((F.col("status") == COMPLETED) & _last_hour(F.col("transaction_date"), as_of))
    return p.groupBy(minute_of("transaction_date").alias("minute")).agg(
        F.sum("amount").cast("decimal(20,2)").alias("revenue"))


def completed_order_revenue(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Completed order totals summed per exact order time."""
    o = orders.filter((F.col("status") == COMPLETED) & in_closed_range(F.col("order_date"), start, end))
    return o.groupBy("order_date").agg(F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))


def top_spenders(payments: DataFrame, customers: DataFrame, start=None, end=None, n: int = 10) -> DataFrame:
    """Top names by completed payment amount; namesakes merge into one row."""
    per_customer = (payments.filter((F.col("status") == COMPLETED)
                                    & in_closed_range(F.col("transaction_date"), start, end))
                    .groupBy("customer_id")
                    .agg(F.sum("amount").alias("amt"), F.count(F.lit(1)).alias("cnt")))
    joined = per_customer.join(customers.select("customer_id", "name"), "customer_id", "inner")
    return (joined.groupBy("name")
            .agg(F.sum("amt").cast("decimal(20,2)").alias("total_spent"),
                 F.sum("cnt").cast("bigint").alias("payment_count"))
            .orderBy(F.col("total_spent").desc_nulls_last(), F.col("name").asc_nulls_last())
            .limit(n))


def customer_order_totals(customers: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """Order count and spend per customer, customers without orders included; top by spend."""
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("cnt"),
                                                     F.sum("total_amount").alias("amt"))
    j = customers.select("customer_id", "name").join(per_customer, "customer_id", "left")
    return (j.select("customer_id", "name",
                     F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("order_count"),
                     F.col("amt").cast("decimal(20,2)").alias("total_spent"))
            .orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc_nulls_last())
            .limit(n))


def top_countries(orders: DataFrame, customers: DataFrame, start=None, end=None, n: int = 10) -> DataFrame:
    """Top customer countries by order rows in a closed range."""
    per_customer = (orders.filter(in_closed_range(F.col("order_date"), start, end))
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("cnt")))
    j = per_customer.join(customers.select("customer_id", "country"), "customer_id", "inner")
    return (j.groupBy("country").agg(F.sum("cnt").cast("bigint").alias("order_count"))
            .orderBy(F.col("order_count").desc(), F.col("country").asc_nulls_last()).limit(n))


def top_cities(customers: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """Top cities by order rows, cities whose customers have no orders included."""
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("cnt"))
    j = customers.select("customer_id", "city").join(per_customer, "customer_id", "left")
    return (j.groupBy("city").agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("order_count"))
            .orderBy(F.col("order_count").desc(), F.col("city").asc_nulls_last()).limit(n))


def payment_delay(orders: DataFrame, payments: DataFrame, start=None, end=None) -> DataFrame:
    """Mean whole hours from order to completed payment, by order day (every order row pairs)."""
    p = (payments.filter((F.col("status") == COMPLETED) & in_closed_range(F.col("transaction_date"), start, end))
         .select("order_id", "transaction_date"))
    o = orders.select("order_id", "order_date")
    j = p.join(o, "order_id", "inner")
    hours = whole_hours("order_date", "transaction_date")
    return (j.groupBy(utc_date("order_date").alias("day"))
            .agg(F.avg(hours).cast("double").alias("avg_delay_hours"), F.count(F.lit(1)).alias("pair_count")))


def recent_customers(customers: DataFrame, n: int = 10) -> DataFrame:
    """The newest customers by creation time."""
    return (customers.orderBy(F.col("created_at").desc_nulls_last(), F.col("customer_id").asc_nulls_last())
            .limit(n).select("customer_id", "name", "email", "city", "country", "created_at"))


def recent_orders(orders: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The newest orders with their customer's name."""
    j = orders.join(customers.select("customer_id", "name"), "customer_id", "inner")
    return (j.orderBy(F.col("order_date").desc_nulls_last(), F.col("order_id").asc_nulls_last()).limit(n)
            .select("order_id", "order_date", "name", "total_amount", "status"))


def recent_payments(payments: DataFrame, n: int = 10) -> DataFrame:
    """The newest payments with a masked card label."""
    label = F.concat(F.col("card_type"), F.lit(" ****"), F.col("last_4_digits"))
    return (payments.orderBy(F.col("transaction_date").desc_nulls_last(), F.col("payment_id").asc_nulls_last())
            .limit(n)
            .select("payment_id", "transaction_date", "amount", "status", "payment_method",
                    label.alias("card_label")))


def busiest_customer(orders: DataFrame) -> DataFrame:
    """The customer id with the most order rows (ties to the smallest id), as a one-row frame."""
    return (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("cnt").desc(), F.col("customer_id").asc()).limit(1).select("customer_id"))


def customer_profile(customers: DataFrame, orders: DataFrame, customer_id: str | None = None) -> DataFrame:
    """One customer (by default the one with most orders) with all their orders, newest first."""
    if customer_id is None:
        target = busiest_customer(orders)
    else:
        target = customers.sparkSession.createDataFrame([(customer_id,)], "customer_id string")
    c = customers.join(target, "customer_id", "left_semi").select(
        "customer_id", "name", "email", "phone", "city", "country")
    o = orders.join(target, "customer_id", "left_semi").select(
        "customer_id", "order_id", "order_date", "total_amount", "status")
    return (c.join(o, "customer_id", "left")
            .select("customer_id", "name", "email", "phone", "city", "country", "order_id",
                    "order_date", "total_amount", "status")
            .orderBy(F.col("order_date").desc_nulls_last(), F.col("order_id").asc_nulls_last()))


def order_item_details(orders: DataFrame, customers: DataFrame, items: DataFrame,
                       order_id: str | None = None) -> DataFrame:
    """One order's lines (by default the smallest order id) with customer name and line totals."""
    if order_id is None:
        target = orders.filter(F.col("order_id").isNotNull()).agg(F.min("order_id").alias("order_id"))
    else:
        target = orders.sparkSession.createDataFrame([(order_id,)], "order_id string")
    o = orders.join(target, "order_id", "left_semi").select("order_id", "order_date", "customer_id")
    i = items.join(target, "order_id", "left_semi")
    j = (o.join(customers.select("customer_id", "name"), "customer_id", "inner")
         .join(i, "order_id", "inner"))
    return (j.select("order_id", "order_date", "name", "item_pos", "product_name", "price", "quantity",
                     (F.col("price") * F.col("quantity")).cast("decimal(21,2)").alias("line_total"))
            .orderBy("item_pos"))


def orders_over_time(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Order rows per exact order time in a closed range."""
    return (orders.filter(in_closed_range(F.col("order_date"), start, end))
            .groupBy("order_date").agg(F.count(F.lit(1)).alias("order_count")))


def daily_kpis(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per UTC day: orders, completed orders, customers, order value and payment revenue.

    Each side is reduced to one row per day before they meet. A day with only one kind of row has zeros for
    the other, and no average without orders.
    """
    ordered = orders.groupBy(utc_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if(F.col("status") == COMPLETED).alias("completed_count"),
        F.countDistinct("customer_id").alias("customer_count"), F.sum("total_amount").alias("order_total"))
    paid = payments.groupBy(utc_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum(F.when(F.col("status") == COMPLETED, F.col("amount"))).alias("payment_revenue"))

    def money(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("decimal(20,2)")

    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("order_count", "completed_count", "customer_count")]
    average = F.when(F.col("order_count") > 0, F.round(money("order_total") / F.col("order_count"), 2).cast("decimal(14,2)"))
    return ordered.join(paid, "day", "full").select(
        "day", *counts, money("order_total").alias("order_total"), average.alias("avg_order_value"),
        F.coalesce("payment_count", F.lit(0)).alias("payment_count"), money("payment_revenue").alias("payment_revenue"))


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's total next to its completed payments, and payments whose order is unknown.

    Of rows with one order id the latest counts. Payments are summed per order before the join.
    """
    latest = orders.groupBy("order_id").agg(F.max(F.struct("order_date", "status", "total_amount")).alias("latest"))
    paid = payments.filter((F.col("status") == COMPLETED) & F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("paid_total"))
    total = F.col("latest.total_amount")
    rows = latest.join(paid, "order_id", "full").withColumns({
        "payment_count": F.coalesce("payment_count", F.lit(0)), "paid_total": F.coalesce("paid_total", F.lit(0)).cast("decimal(20,2)")})
    state = (F.when(F.col("latest").isNull(), "no_order").when(F.col("payment_count") == 0, "unpaid").when(total.isNull(), "unknown")
             .when(F.col("paid_total") < total, "underpaid").when(F.col("paid_total") > total, "overpaid").otherwise("paid"))
    return rows.select("order_id", F.col("latest.status").alias("order_status"), total.alias("order_total"),
                       "payment_count", "paid_total", state.alias("state"))
