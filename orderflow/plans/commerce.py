"""Shop report jobs and revenue-history jobs. Each takes ``(spark, root)`` plus parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import baskets as BA
from orderflow.operators import commerce as C
from orderflow.operators import messages as M
from orderflow.operators import revenue as R
from orderflow.operators.snapshots import Store
from orderflow.session import new_run_dir, use_job_conf
from orderflow.sources.tables import Tables

DEFAULT_AS_OF = "2026-04-01 00:00:00"
HISTORY = "revenue_history"


def _t(spark: SparkSession, root: str) -> Tables:
    use_job_conf(spark)
    return Tables(spark, root)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four shop tables side by side."""
    t = _t(spark, root)
    return C.table_counts(t.shop_customers, t.shop_orders, t.shop_order_items, t.shop_payments)


def completed_payment_stats(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Total and mean amount of completed payments in a closed time range."""
    return C.completed_payment_stats(_t(spark, root).shop_payments, start, end)


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean order total over all orders, 0 when there are none."""
    return C.average_order_value(_t(spark, root).shop_orders)


def order_count(spark: SparkSession, root: str, status_like: str = "%", start=None, end=None) -> DataFrame:
    """Orders whose status matches a LIKE pattern in a closed range."""
    return C.order_count(_t(spark, root).shop_orders, status_like, start, end)


def completion_ratio(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Percent of orders in range whose status is exactly 'completed'."""
    return C.completion_ratio(_t(spark, root).shop_orders, start, end)


def orders_by_status(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Order rows per status (exact strings; null is a group of its own) in a closed order-time range."""
    return C.orders_by_status(_t(spark, root).shop_orders, start, end)


def payments_by_method(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Payment rows per payment method (null is a group of its own), all statuses, in a closed range."""
    return C.payments_by_method(_t(spark, root).shop_payments, start, end)


def payments_by_status(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Payment rows and summed amount per status in a closed transaction-time range."""
    return C.payments_by_status(_t(spark, root).shop_payments, start, end)


def daily_orders_by_status(spark: SparkSession, root: str, status_like: str = "%", start=None, end=None) -> DataFrame:
    """Order rows per UTC day and status, for statuses matching a LIKE pattern."""
    return C.daily_orders_by_status(_t(spark, root).shop_orders, status_like, start, end)


def daily_payment_revenue(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Completed payment amount per UTC day of the transaction."""
    return C.daily_payment_revenue(_t(spark, root).shop_payments, start, end)


def daily_average_order_value(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per UTC day: order rows, and summed totals over rows rounded half-up to 2 places."""
    return C.daily_average_order_value(_t(spark, root).shop_orders, start, end)


def orders_vs_payments(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Daily row counts of orders and of payments as two tagged series."""
    t = _t(spark, root)
    return C.orders_vs_payments(t.shop_orders, t.shop_payments, start, end)


def orders_per_minute(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order rows per minute over the hour before ``as_of``."""
    return C.orders_per_minute(_t(spark, root).shop_orders, as_of)


def revenue_per_minute(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Completed payment amount per minute over the hour before ``as_of``."""
    return C.revenue_per_minute(_t(spark, root).shop_payments, as_of)


def completed_order_revenue(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Completed order totals summed per exact order time."""
    return C.completed_order_revenue(_t(spark, root).shop_orders, start, end)


def top_spenders(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Top customer names by completed payment amount; namesakes merge into one row."""
    t = _t(spark, root)
    return C.top_spenders(t.shop_payments, t.shop_customers, start, end)


def customer_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order count and spend per customer, customers without orders included; top by spend."""
    t = _t(spark, root)
    return C.customer_order_totals(t.shop_customers, t.shop_orders)


def top_countries(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Top customer countries by order rows in a closed range."""
    t = _t(spark, root)
    return C.top_countries(t.shop_orders, t.shop_customers, start, end)


def top_cities(spark: SparkSession, root: str) -> DataFrame:
    """Top cities by order rows, cities whose customers have no orders included."""
    t = _t(spark, root)
    return C.top_cities(t.shop_customers, t.shop_orders)


def payment_delay(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Mean whole hours from order to completed payment, per UTC order day."""
    t = _t(spark, root)
    return C.payment_delay(t.shop_orders, t.shop_payments, start, end)


def recent_customers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest customers by creation time."""
    return C.recent_customers(_t(spark, root).shop_customers, n)


def recent_orders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest orders with their customer's name."""
    t = _t(spark, root)
    return C.recent_orders(t.shop_orders, t.shop_customers, n)


def recent_payments(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest payments with a masked card label."""
    return C.recent_payments(_t(spark, root).shop_payments, n)


def customer_profile(spark: SparkSession, root: str, customer_id: str | None = None) -> DataFrame:
    """One customer (by default the one with most orders) with all their orders, newest first."""
    t = _t(spark, root)
    return C.customer_profile(t.shop_customers, t.shop_orders, customer_id)


def order_item_details(spark: SparkSession, root: str, order_id: str | None = None) -> DataFrame:
    """One order's lines (by default the smallest order id) with customer name and line totals."""
    t = _t(spark, root)
    return C.order_item_details(t.shop_orders, t.shop_customers, t.shop_order_items, order_id)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders unpaid, underpaid or overpaid, and payments without an order."""
    t = _t(spark, root)
    return C.payment_reconciliation(t.shop_orders, t.shop_payments)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought in one order, and how much more often than chance."""
    return BA.products_bought_together(_t(spark, root).shop_order_items)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers come back in the months after their first order, and what they spend."""
    return BA.customer_retention(_t(spark, root).shop_orders)


def commerce_daily_kpis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Raw shop messages to a stored daily table of orders, customers, order value and payment revenue.

    The landed orders and payments, the messages that could not be decoded and the daily table are
    published together in the store at ``out_dir``.
    """
    messages = _t(spark, root).topic_messages
    change = Store(spark, out_dir or new_run_dir(spark, "shop")).change()
    change.replace("shop_orders", M.land_orders(messages))
    change.replace("shop_payments", M.land_payments(messages))
    change.replace("dead_letters", M.split_dead_letters(messages.filter(F.col("topic").isin("orders", "payments")))[1])
    change.replace("daily_kpis", C.daily_kpis(change.written("shop_orders"), change.written("shop_payments")))
    return change.store.read("daily_kpis", change.publish())


# revenue history -------------------------------------------------------------------------
def cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Backfilled revenue history: running total per customer over order time."""
    return R.cumulative_revenue(_t(spark, root).shop_orders)


def write_revenue_history(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Backfill the revenue history into the store at ``out_dir`` and read it back."""
    store = Store(spark, out_dir)
    change = store.change()
    change.upsert(HISTORY, cumulative_revenue(spark, root), ["customer_id"], lambda stored, new: new)
    return store.read(HISTORY, change.publish())


def revenue_history_update(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Bring the stored revenue history up to date with orders that only the order messages know.

    The store at ``out_dir`` is filled from the landed orders if it has no history yet. New orders may be
    backdated; they correct every later total of their customers, and only those customers' buckets are
    written. Returns the whole history with what became of each row.
    """
    t = _t(spark, root)
    store = Store(spark, out_dir or new_run_dir(spark, "revenue-history"))
    before = store.read(HISTORY)
    if before is None:
        before = write_revenue_history(spark, root, store.root)
    landed = t.shop_orders.select("order_id", "order_date").distinct()
    arrived = M.land_orders(t.topic_messages).join(landed, ["order_id", "order_date"], "left_anti")
    change = store.change()
    change.upsert(HISTORY, arrived, ["customer_id"], R.add_orders)
    return R.history_changes(before, store.read(HISTORY, change.publish()))


def _history(spark: SparkSession, root: str, stored_in: str | None) -> DataFrame:
    """The revenue history that a report reads: the stored one, or else one worked out for it."""
    return cumulative_revenue(spark, root) if stored_in is None else Store(spark, stored_in).read(HISTORY)


def revenue_summary(spark: SparkSession, root: str, stored_in: str | None = None) -> DataFrame:
    """Distinct customers, rows, first and last time and summed snapshots of the revenue history."""
    return R.revenue_summary(_history(spark, root, stored_in))


def top_customers_by_revenue(spark: SparkSession, root: str, n: int = 10, start=None, end=None, stored_in: str | None = None) -> DataFrame:
    """Customers with the highest running revenue, with their snapshot counts."""
    return R.top_customers_by_revenue(_history(spark, root, stored_in), n, start, end)


def revenue_kpis(spark: SparkSession, root: str, start=None, end=None, stored_in: str | None = None) -> DataFrame:
    """Snapshot rows, distinct customers and largest running total in a closed range."""
    return R.revenue_kpis(_history(spark, root, stored_in), start, end)


def revenue_over_time(spark: SparkSession, root: str, start=None, end=None, stored_in: str | None = None) -> DataFrame:
    """Sum of running-total snapshots per exact time, in time order."""
    return R.revenue_over_time(_history(spark, root, stored_in), start, end)


def customer_revenue_details(spark: SparkSession, root: str, start=None, end=None, stored_in: str | None = None) -> DataFrame:
    """Per customer the largest and smallest running total, snapshot count and first and last time."""
    return R.customer_revenue_details(_history(spark, root, stored_in), start, end)


def customer_revenue_series(spark: SparkSession, root: str, customer_id: str | None = None,
                            start=None, end=None, stored_in: str | None = None) -> DataFrame:
    """Running-total snapshots of one customer or all, in time order."""
    return R.customer_revenue_series(_history(spark, root, stored_in), customer_id, start, end)


def latest_revenue(spark: SparkSession, root: str, n: int = 100, stored_in: str | None = None) -> DataFrame:
    """The newest running-total snapshots."""
    return R.latest_revenue(_history(spark, root, stored_in), n)


def daily_revenue_snapshots(spark: SparkSession, root: str, n: int = 30, stored_in: str | None = None) -> DataFrame:
    """Summed snapshots per UTC day for the newest days that have any."""
    return R.daily_revenue_snapshots(_history(spark, root, stored_in), n)


def encode_revenue_messages(spark: SparkSession, root: str, stored_in: str | None = None) -> DataFrame:
    """The revenue history as key/value JSON messages keyed by customer."""
    return R.encode_revenue_messages(_history(spark, root, stored_in))


def orders_over_time(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Order counts per exact order time, the shop dashboard's raw order series."""
    return C.orders_over_time(_t(spark, root).shop_orders, start, end)
