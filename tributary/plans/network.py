"""Network interface records: counts per netmask, re-keying, Avro and replay.

The netmask job re-keys each record by its netmask (value: the lower-cased
address) and counts records per netmask; a repeated address counts each
time. Netmasks compare as exact text, so ' 255.255.255.0' is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import json_string_literal
from ..session import new_work_dir, use_utc
from ..sources.avro import KEYED_NET_CONFIG_SCHEMA, NET_CONFIG_SCHEMA, avro_message, read_avro, read_messages, write_avro
from ..sources.records import distinct_records, envelope_schema, read_topic

TOPIC = "net_configs"
NET_FIELDS = ("inet", "netmask", "broadcast", "packetsRecieved", "activeStatus")
# Declared record schema of the network topic (field names as published).
NET_RECORD = envelope_schema(
    "struct<inet: string, netmask: string, broadcast: string, packetsRecieved: int, activeStatus: boolean>")


def read_net(spark: SparkSession, base_dir: str, columns=("key", "value", "partition", "offset")) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, base_dir, TOPIC, list(columns), schema=NET_RECORD)


def rekey_by_netmask(records: DataFrame) -> DataFrame:
    """Live records re-keyed: key = netmask, value = lower-cased address (both from the old row)."""
    live = records.filter(F.col("value").isNotNull())
    return distinct_records(live.select(
        "partition", "offset", F.col("value.netmask").alias("key"), F.lower(F.col("value.inet")).alias("value")))


def netmask_counts(records: DataFrame) -> DataFrame:
    """Records per netmask; tombstones and null netmasks are skipped."""
    named = records.filter(F.col("value.netmask").isNotNull())
    once = distinct_records(named.select("partition", "offset", F.col("value.netmask").alias("netmask")))
    return once.groupBy("netmask").agg(F.count(F.lit(1)).alias("count"))


def record_text(value) -> F.Column:
    """A network record as JSON text with ': ' and ', ' separators, in schema order."""
    parts = [F.lit("{")]
    for i, name in enumerate(NET_FIELDS):
        f = value[name]
        if name in ("inet", "netmask", "broadcast"):
            rendered = F.coalesce(json_string_literal(f), F.lit("null"))
        elif name == "activeStatus":
            rendered = F.when(f.isNull(), F.lit("null")).when(f, F.lit("true")).otherwise(F.lit("false"))
        else:
            rendered = F.coalesce(f.cast("string"), F.lit("null"))
        parts += [F.lit(("" if i == 0 else ", ") + f'"{name}": '), rendered]
    parts.append(F.lit("}"))
    return F.when(value.isNotNull(), F.concat(*parts))


def replay(records: DataFrame) -> DataFrame:
    """The log from the beginning: partition, offset, key and the record as text."""
    return distinct_records(records).select("partition", "offset", "key", record_text(F.col("value")).alias("value_text"))


def avro_roundtrip(records: DataFrame, path: str) -> DataFrame:
    """Write live records as Avro under the record schema, then read them back."""
    live = distinct_records(records.filter(F.col("value").isNotNull()))
    write_avro(live.select("key", *[F.col(f"value.{n}").alias(n) for n in NET_FIELDS]), path, KEYED_NET_CONFIG_SCHEMA)
    return read_avro(live.sparkSession, path, KEYED_NET_CONFIG_SCHEMA)


def net_messages(records: DataFrame, schema_id: int) -> DataFrame:
    """Complete records as keyed Avro messages: partition, offset, key and the message's bytes."""
    whole = records.select("partition", "offset", "key", *[F.col(f"value.{n}").alias(n) for n in NET_FIELDS]).dropna(subset=list(NET_FIELDS))
    return distinct_records(whole).select("partition", "offset", "key", avro_message(NET_CONFIG_SCHEMA, schema_id).alias("value"))


def publish_net_messages(records: DataFrame, path: str, schema_id: int) -> DataFrame:
    """Store the Avro messages under ``path`` and return them as stored; ``decoded_messages`` reads them."""
    net_messages(records, schema_id).write.parquet(path)
    return records.sparkSession.read.parquet(path)


def decoded_messages(messages: DataFrame, schema_id: int = 1) -> DataFrame:
    """Network records read back from their messages (partition, offset, key, value), with an ``error`` where one can't be decoded."""
    return read_messages(messages.select("partition", "offset", "key", "value"), NET_CONFIG_SCHEMA, schema_id)


# Queries over a folder of topic dumps ---------------------------------------------------------


def netmask_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of network records per netmask."""
    return netmask_counts(read_net(spark, base_dir, ("value", "partition", "offset")))


def rekey_net_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records re-keyed by netmask with the lower-cased address as value."""
    return rekey_by_netmask(read_net(spark, base_dir, ("value", "partition", "offset")))


def net_log_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The network topic replayed from the beginning, tombstones included."""
    return replay(read_net(spark, base_dir))


def net_avro_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network records written as Avro in a fresh folder under the checkpoint root, read back."""
    return avro_roundtrip(read_net(spark, base_dir), new_work_dir(spark, "net_avro_roundtrip"))


def net_avro_messages(spark: SparkSession, base_dir: str, schema_id: int = 1) -> DataFrame:
    """Network records published as Avro messages in a fresh folder under the checkpoint root."""
    return publish_net_messages(read_net(spark, base_dir), new_work_dir(spark, "net_avro_messages"), schema_id)


def run_netmask_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Batch entry point: write the netmask table."""
    netmask_counts(read_net(spark, input_dir)).write.mode("overwrite").parquet(f"{output_dir}/netmask_count")


# DuckDB statements that state the same results over the raw topic tables -------------------

NETMASK_COUNT_SQL = """
SELECT value.netmask AS netmask, count(*) AS "count"
FROM (SELECT DISTINCT "partition", "offset", value FROM net_configs)
WHERE value IS NOT NULL AND value.netmask IS NOT NULL GROUP BY 1
"""

REKEY_NET_RECORDS_SQL = """
SELECT DISTINCT "partition", "offset", value.netmask AS key, lower(value.inet) AS value
FROM net_configs WHERE value IS NOT NULL
"""

NET_AVRO_ROUNDTRIP_SQL = """
SELECT key, value.inet AS inet, value.netmask AS netmask, value.broadcast AS broadcast,
       value.packetsRecieved AS packetsRecieved, value.activeStatus AS activeStatus
FROM (SELECT DISTINCT * FROM net_configs) WHERE value IS NOT NULL
"""

NET_LOG_REPLAY_SQL = """
SELECT DISTINCT "partition", "offset", key,
  CASE WHEN value IS NOT NULL THEN
    '{"inet": ' || to_json(value.inet) || ', "netmask": ' || to_json(value.netmask)
    || ', "broadcast": ' || to_json(value.broadcast) || ', "packetsRecieved": ' || CAST(value.packetsRecieved AS VARCHAR)
    || ', "activeStatus": ' || CASE WHEN value.activeStatus THEN 'true' ELSE 'false' END || '}'
  END AS value_text
FROM net_configs
"""
