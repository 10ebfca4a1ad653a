"""Odd message bodies and amounts: what lands, what is a dead letter, and that nothing stops a job.

All messages are made up for these tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderflow.functions.times import epoch_or_iso_timestamp
from orderflow.operators import commerce, landing, messages

GOOD = '{"orderId": "o1", "customerId": "c1", "totalAmount": 5, "status": "pending", "timestamp": "2026-03-31T10:00:00Z"}'


@pytest.mark.parametrize(("text", "valid"), [
    (GOOD, True), (GOOD + "\n", True), ("\t" + GOOD, True), ("\r\n " + GOOD, True), ("{}", True),
    (GOOD + GOOD, False), (GOOD + "," + GOOD, False), (GOOD + "}", False), (GOOD + " x }", False), (GOOD + "] {}", False),
    (GOOD + ", 0] {}", False), ("[" + GOOD + "]", False), ("5", False), ("", False), ("null", False), (GOOD[:-1], False), (None, False)])
def test_only_one_whole_object_is_a_valid_body(spark, text, valid):
    rows = spark.createDataFrame([(text,)], "msg_value string")
    assert messages.with_body(rows).select("_ok").first()[0] is valid


def test_an_amount_beyond_the_column_becomes_null_and_the_row_lands(spark):
    first = F.struct(F.lit("c").alias("customer_id"), F.lit("123456789.00").cast("decimal(20,2)").alias("total_amount"))
    partials = spark.range(1).select(F.lit("o").alias("order_id"), F.lit(datetime(2026, 3, 1)).alias("order_date"),
                                     first.alias("_first"), F.struct(F.lit("pending").alias("status")).alias("_last"))
    assert messages.merge_order_partials(partials).select("order_id", "total_amount").collect() == [("o", None)]


@pytest.mark.parametrize("text", ["1" * 20, "9" * 40, "soon", ""])
def test_an_unusable_time_is_null(spark, text):
    assert spark.range(1).select(epoch_or_iso_timestamp(F.lit(text))).first()[0] is None


def test_a_mean_is_rounded_once(spark):
    orders = spark.range(20_001).select(F.when(F.col("id") == 0, 100).otherwise(0).cast("decimal(10,2)").alias("total_amount"))
    assert float(commerce.average_order_value(orders).first()[0]) == 0.0


def test_codes_lose_all_white_space_around_them(spark):
    rows = spark.createDataFrame([("\t AB C\r\n",), (" \t",)], "code string")
    assert [r[0] for r in rows.select(landing.blank_to_null(F.col("code"))).collect()] == ["AB C", None]
