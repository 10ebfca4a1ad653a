"""Topic sources: Kafka when its connector is on the classpath, or files with the same envelope.

Either way a topic stream has the envelope columns ``topic, kafka_partition, kafka_offset,
kafka_ts, msg_key, msg_value``, so decoding and landing do not care where messages come from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.schemas import TOPIC_MESSAGES

ENVELOPE = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "msg_value"]


def read_topics(spark: SparkSession, source: str, topics: Sequence[str], start: str = "latest",
                bootstrap_servers: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topics`` as a stream.

    ``source`` is ``"kafka"`` (needs ``bootstrap_servers``; ``start`` is ``latest``,
    ``earliest`` or a JSON offsets document) or a folder of envelope files (``start`` is then
    ignored: every file not yet seen by the checkpoint is read).
    """
    if source == "kafka":
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", ",".join(topics)).option("startingOffsets", start))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        raw = reader.load()
        return raw.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                          F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("msg_value"))
    reader = spark.readStream.schema(TOPIC_MESSAGES)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(source).filter(F.col("topic").isin(*topics)).select(*ENVELOPE)


def add_ingest_metadata(envelope: DataFrame, source_name: str | None = None) -> DataFrame:
    """Tag records with their topic, partition, offset and arrival time (the record timestamp),
    plus an optional constant source name."""
    out = envelope.withColumn("received_at", F.col("kafka_ts"))
    if source_name is not None:
        out = out.withColumn("source", F.lit(source_name))
    return out


def split_framed(value: Column) -> Column:
    """Split a registry-framed binary value into ``magic`` (first byte), ``schema_id`` (next four
    bytes, big-endian) and ``payload`` (the rest), as a struct. Values shorter than five bytes
    give nulls."""
    ok = F.octet_length(value) >= 5
    return F.when(ok, F.struct(
        F.conv(F.hex(F.substring(value, 1, 1)), 16, 10).cast("int").alias("magic"),
        F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long").alias("schema_id"),
        F.substring(value, 6, 2147483647).alias("payload"),
    ))


def route_by_schema(framed: DataFrame, value_col: str = "value") -> DataFrame:
    """Framed records with their schema id and payload split out, so each schema's records can
    be decoded by the decoder registered for that id; malformed frames have a null id."""
    parts = split_framed(F.col(value_col))
    return framed.withColumns({"magic": parts["magic"], "schema_id": parts["schema_id"], "payload": parts["payload"]})


def encode_messages(df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str] | None = None,
                    field_names: dict | None = None) -> DataFrame:
    """Rows as key/value JSON messages: the key is the first non-null of ``key_cols``, the value
    a JSON object of ``value_cols`` (all columns by default), renamed by ``field_names``."""
    names = field_names or {}
    cols = list(value_cols) if value_cols is not None else df.columns
    value = F.to_json(F.struct(*[F.col(c).alias(names.get(c, c)) for c in cols]))
    key = F.coalesce(*[F.col(c).cast("string") for c in key_cols])
    return df.select(key.alias("msg_key"), value.alias("msg_value"))


def write_messages(messages: DataFrame, topic: str, target: str, bootstrap_servers: str | None = None) -> None:
    """Write ``msg_key``/``msg_value`` rows to a topic: Kafka when ``target`` is ``"kafka"``,
    else appended as envelope files (topic, key, value) under the folder ``target``."""
    if target == "kafka":
        (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
        return
    messages.select(F.lit(topic).alias("topic"), "msg_key", "msg_value").write.mode("append").parquet(target)
