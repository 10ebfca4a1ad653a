"""Topic envelopes, framed values, ingest metadata, column merges and history layouts.

Messages and byte strings below are made up for the tests.
"""

from pyspark.sql import functions as F

from orderflow.operators import landing as L
from orderflow.sources.tables import read_table
from orderflow.sources.topics import add_ingest_metadata, route_by_schema


def test_framed_values_split_into_id_and_payload(spark):
    rows = [(bytes([0, 0, 0, 1, 44]) + b'{"a":1}',), (bytes([0, 0, 0]),), (None,)]
    df = route_by_schema(spark.createDataFrame(rows, "value binary"))
    got = df.select("magic", "schema_id", "payload").collect()
    assert (got[0].magic, got[0].schema_id, bytes(got[0].payload)) == (0, 300, b'{"a":1}')
    assert got[1].schema_id is None and got[2].schema_id is None


def test_ingest_metadata_uses_record_time(spark, odd):
    env = read_table(spark, odd, "topic_messages")
    out = add_ingest_metadata(env, "shop")
    assert out.filter(~F.col("received_at").eqNullSafe(F.col("kafka_ts"))).count() == 0
    assert out.select("source").distinct().collect()[0][0] == "shop"


def test_merge_columns_against_brute_force(spark):
    rows = [("k1", 1, "a", "x"), ("k1", 3, "b", "y"), ("k1", 2, "c", "z"), ("k2", 5, "d", None), ("k2", 4, None, "w")]
    df = spark.createDataFrame(rows, "k string, pos int, first_col string, last_col string")
    got = {r.k: (r.first_col, r.last_col) for r in L.merge_columns(df, ["k"], ["last_col"], ["pos"]).collect()}
    assert got == {"k1": ("a", "y"), "k2": (None, None)}


def test_encode_messages_takes_first_present_key(spark):
    from orderflow.sources.topics import encode_messages
    import json
    # made-up payment rows
    df = spark.createDataFrame([("p1", "o1", 12.5), (None, "o2", 3.0)], "payment_id string, order_id string, amount double")
    got = encode_messages(df, ["payment_id", "order_id"], field_names={"amount": "amountPaid"}).collect()
    assert [r.msg_key for r in got] == ["p1", "o2"]
    assert json.loads(got[0].msg_value) == {"payment_id": "p1", "order_id": "o1", "amountPaid": 12.5}


def test_rule_overrides_win_when_newer(spark, odd):
    from orderflow.operators.landing import current_rules, rules_with_overrides
    rules = read_table(spark, odd, "sla_rules")
    override = rules.filter(F.col("order_type") == "HotShot").limit(1).withColumn("pick_sla_minutes", F.lit(7)) \
        .withColumn("updated_at", F.to_timestamp(F.lit("2030-01-01 00:00:00")))
    merged = {r.order_type: r for r in rules_with_overrides(rules, override).collect()}
    assert merged["HotShot"].pick_sla_minutes == 7
    base = {r.order_type: r for r in current_rules(rules).collect()}
    assert {k: v for k, v in merged.items() if k != "HotShot"} == {k: v for k, v in base.items() if k != "HotShot"}
