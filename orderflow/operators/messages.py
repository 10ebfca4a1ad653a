"""Decoding raw topic messages into the shop tables and the metrics series.

Message bodies are parsed once into Spark's VARIANT type (``try_parse_json``); fields are read
with ``try_variant_get``, so numbers and numeric strings are told apart only where it matters,
and a malformed body simply yields nulls instead of failing the job.

Landing follows "first message sets the row, later ones update chosen columns": per key a
``min`` and a ``max`` of structs led by the message position (partition, offset), in one grouped
aggregation. Min and max are associative and idempotent, so per-batch partials merge into the
same table whatever the batch boundaries, and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.times import epoch_or_iso_timestamp, parse_iso_timestamp
from orderflow.sources.schemas import TOPIC_ID_FIELD

NUMERIC_TEXT = r"^\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*$"
ORDER_POS = ("kafka_partition", "kafka_offset")


def body(value: Column) -> Column:
    """The text parsed as VARIANT if it is exactly one JSON object, else null.

    The parser ignores whatever follows the first JSON value, so the text is parsed as the first
    element of an array whose second is the text's checksum. Anything left over, or a bracket that
    ends the array early, keeps the checksum from standing there.
    """
    seal = F.crc32(value)
    parsed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), seal.cast("string"), F.lit("]")))
    first = F.try_variant_get(parsed, "$[0]", "variant")
    whole = (F.try_variant_get(parsed, "$[1]", "bigint") == seal) & F.schema_of_variant(first).startswith("OBJECT")
    return F.when(whole, first)


def field(path: str, typ: str = "string") -> Column:
    """A field of the parsed message body read as ``typ``."""
    return F.try_variant_get(F.col("_v"), f"$.{path}", typ)


def with_body(messages: DataFrame) -> DataFrame:
    """Attach the parsed body ``_v`` and whether it is a valid JSON object ``_ok``.

    The body comes out of a generator, which Spark doesn't copy into the expressions that use it, so
    each message is parsed once.
    """
    parsed = messages.select("*", F.inline(F.array(F.struct(body(F.col("msg_value")).alias("_v")))))
    return parsed.withColumn("_ok", F.col("_v").isNotNull())


def dead_letter_reason() -> Column:
    """First reason that applies: empty, malformed, missing_id, unknown_topic (null if good)."""
    id_missing = F.lit(False)
    for topic, id_field in TOPIC_ID_FIELD.items():
        id_missing = id_missing | ((F.col("topic") == topic) & field(id_field).isNull())
    known = F.col("topic").isin(*TOPIC_ID_FIELD)
    return (F.when(F.col("msg_value").isNull() | (F.col("msg_value") == ""), F.lit("empty"))
            .when(~F.col("_ok"), F.lit("malformed"))
            .when(F.coalesce(id_missing, F.lit(False)), F.lit("missing_id"))
            .when(F.coalesce(~known, F.lit(True)), F.lit("unknown_topic")))


def split_dead_letters(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good messages (with parsed ``_v``) and dead letters with their envelope and reason."""
    m = with_body(messages).withColumn("reason", dead_letter_reason())
    dead = m.filter(F.col("reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "msg_value", "reason")
    good = m.filter(F.col("reason").isNull()).drop("reason")
    return good, dead


def _decodable(messages: DataFrame, topic: str) -> DataFrame:
    m = with_body(messages.filter(F.col("topic") == topic))
    return m.filter(F.col("_ok") & field(TOPIC_ID_FIELD[topic]).isNotNull())


def money(path: str) -> Column:
    """A JSON number or numeric string, rounded half-up to 2 places."""
    raw = field(path, "string")
    return F.when(raw.rlike(NUMERIC_TEXT), F.round(raw.try_cast("decimal(38,10)"), 2))


def _first(*cols: str) -> Column:
    """Struct led by the message position, so ``min`` picks the earliest message's values."""
    return F.struct(*[F.col(c) for c in ORDER_POS], *[F.col(c) for c in cols])


CUSTOMER_FIRSTS = ("phone", "street", "city", "state", "zip_code", "country", "created_at")


def customer_partials(messages: DataFrame) -> DataFrame:
    """Per customer in these messages: earliest message's row and latest name and email.

    Partials of disjoint message sets merge with ``merge_customer_partials``; because the merge
    is a min/max by message position it is associative and idempotent.
    """
    m = _decodable(messages, "customers").select(
        field("customerId").alias("customer_id"), field("name").alias("name"), field("email").alias("email"),
        field("phone").alias("phone"), field("address.street").alias("street"),
        field("address.city").alias("city"), field("address.state").alias("state"),
        field("address.zipCode").alias("zip_code"), field("address.country").alias("country"),
        parse_iso_timestamp(field("createdAt")).alias("created_at"), *ORDER_POS)
    return m.groupBy("customer_id").agg(F.min(_first(*CUSTOMER_FIRSTS)).alias("_first"),
                                        F.max(_first("name", "email")).alias("_last"))


def merge_customer_partials(partials: DataFrame) -> DataFrame:
    """Fold customer partials into the customer table."""
    agg = partials.groupBy("customer_id").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    return agg.select("customer_id", F.col("_last.name").alias("name"), F.col("_last.email").alias("email"),
                      *[F.col(f"_first.{c}").alias(c) for c in CUSTOMER_FIRSTS])


def land_customers(messages: DataFrame) -> DataFrame:
    """Customer table: the first message sets the row, the last one's name and email win."""
    return merge_customer_partials(customer_partials(messages))


def decodable_orders(messages: DataFrame) -> DataFrame:
    """Order messages with an id and an ISO order date, one row per message."""
    m = _decodable(messages, "orders").withColumn("_order_date", parse_iso_timestamp(field("orderDate")))
    return m.filter(F.col("_order_date").isNotNull())


def order_partials(messages: DataFrame) -> DataFrame:
    """Per (order, time) in these messages: earliest customer and total, latest status."""
    m = decodable_orders(messages).select(
        field("orderId").alias("order_id"), F.col("_order_date").alias("order_date"),
        field("customerId").alias("customer_id"), money("totalAmount").alias("total_amount"),
        field("status").alias("status"), *ORDER_POS)
    return m.groupBy("order_id", "order_date").agg(F.min(_first("customer_id", "total_amount")).alias("_first"),
                                                   F.max(_first("status")).alias("_last"))


def merge_order_partials(partials: DataFrame) -> DataFrame:
    """Fold order partials into the order table."""
    agg = partials.groupBy("order_id", "order_date").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    return agg.select("order_id", F.col("_first.customer_id").alias("customer_id"),
                      F.col("_first.total_amount").try_cast("decimal(10,2)").alias("total_amount"),
                      F.col("_last.status").alias("status"), "order_date")


def land_orders(messages: DataFrame) -> DataFrame:
    """Order headers keyed by (order, order time): first message sets customer and total,
    the last one sets the status."""
    return merge_order_partials(order_partials(messages))


ITEM_TYPE = "array<struct<productId:string,productName:string,price:string,quantity:string>>"


def item_partials(messages: DataFrame) -> DataFrame:
    """Per order: the items array of its earliest message in these messages."""
    m = decodable_orders(messages).select(field("orderId").alias("order_id"),
                                          field("items", ITEM_TYPE).alias("items"), *ORDER_POS)
    return m.groupBy("order_id").agg(F.min(_first("items")).alias("_first"))


def merge_item_partials(partials: DataFrame) -> DataFrame:
    """Fold item partials and explode the first message's items."""
    first = partials.groupBy("order_id").agg(F.min("_first").alias("_first"))
    exploded = first.select("order_id", F.posexplode("_first.items").alias("item_pos", "item"))
    price = F.col("item.price")
    qty = F.col("item.quantity")
    return exploded.select(
        "order_id", F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.productId").alias("product_id"), F.col("item.productName").alias("product_name"),
        F.when(price.rlike(NUMERIC_TEXT), F.round(price.try_cast("decimal(38,10)"), 2)).try_cast("decimal(10,2)").alias("price"),
        qty.try_cast("int").alias("quantity"))


def explode_order_items(messages: DataFrame) -> DataFrame:
    """Items of the first message of each order, one row per element, keyed by position."""
    return merge_item_partials(item_partials(messages))


def order_totals_from_messages(messages: DataFrame) -> DataFrame:
    """Each decodable order message's item total next to its stated total."""
    m = decodable_orders(messages).select(
        "kafka_partition", "kafka_offset", field("orderId").alias("order_id"),
        field("items", ITEM_TYPE).alias("items"), money("totalAmount").alias("stated_total"))

    def line(x):
        p = F.when(x["price"].rlike(NUMERIC_TEXT), x["price"].try_cast("decimal(20,6)"))
        q = x["quantity"].try_cast("decimal(12,0)")
        return p * q

    total = F.aggregate("items", F.lit(0).cast("decimal(38,6)"),
                        lambda acc, x: (acc + line(x)).cast("decimal(38,6)"))
    items_total = F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.round(total, 2))
    return m.select("kafka_partition", "kafka_offset", "order_id",
                    items_total.try_cast("decimal(20,2)").alias("items_total"),
                    F.col("stated_total").try_cast("decimal(20,2)").alias("stated_total")).withColumn(
        "matches", F.col("items_total") == F.col("stated_total"))


PAYMENT_FIRSTS = ("order_id", "customer_id", "payment_method", "card_type", "last_4_digits", "amount")


def payment_partials(messages: DataFrame) -> DataFrame:
    """Per (payment, time) in these messages: earliest row, latest status."""
    m = _decodable(messages, "payments").withColumn("_tx", parse_iso_timestamp(field("transactionDate")))
    m = m.filter(F.col("_tx").isNotNull()).select(
        field("paymentId").alias("payment_id"), F.col("_tx").alias("transaction_date"),
        field("orderId").alias("order_id"), field("customerId").alias("customer_id"),
        field("paymentMethod").alias("payment_method"), field("status").alias("status"),
        field("cardDetails.cardType").alias("card_type"), field("cardDetails.last4Digits").alias("last_4_digits"),
        money("amount").alias("amount"), *ORDER_POS)
    return m.groupBy("payment_id", "transaction_date").agg(F.min(_first(*PAYMENT_FIRSTS)).alias("_first"),
                                                           F.max(_first("status")).alias("_last"))


def merge_payment_partials(partials: DataFrame) -> DataFrame:
    """Fold payment partials into the payment table."""
    agg = (partials.groupBy("payment_id", "transaction_date")
           .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last")))
    return agg.select("payment_id", *[F.col(f"_first.{c}").alias(c) for c in PAYMENT_FIRSTS[:5]],
                      F.col("_last.status").alias("status"),
                      F.col("_first.amount").try_cast("decimal(10,2)").alias("amount"), "transaction_date").select(
        "payment_id", "order_id", "customer_id", "payment_method", "status", "card_type", "last_4_digits",
        "amount", "transaction_date")


def land_payments(messages: DataFrame) -> DataFrame:
    """Payments keyed by (payment, time): first message sets the row, the last the status."""
    return merge_payment_partials(payment_partials(messages))


def decode_metrics(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Metric samples and the metric messages whose time is missing or unusable."""
    m = with_body(messages.filter(F.col("topic") == "executive_metrics")).filter(F.col("_ok"))
    value_text = field("value")
    m = m.select(
        epoch_or_iso_timestamp(field("timestamp")).alias("time"), field("metric").alias("metric"),
        F.when(value_text.rlike(NUMERIC_TEXT), value_text.try_cast("double")).alias("value"),
        field("region").alias("region"), field("instance").alias("instance"),
        "kafka_partition", "kafka_offset", "topic", "kafka_ts", "msg_key", "msg_value")
    good = m.filter(F.col("time").isNotNull()).select("time", "metric", "value", "region", "instance",
                                                      "kafka_partition", "kafka_offset")
    dead = m.filter(F.col("time").isNull()).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "msg_value",
        F.lit("bad_time").alias("reason"))
    return good, dead
