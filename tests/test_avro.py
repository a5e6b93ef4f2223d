"""Avro files under the declared record schemas read back into the same rows."""

import json

from pyspark.sql import functions as F

from tributary.plans import accounts, network, requests
from tributary.sources.avro import ACCOUNT_BATCH_SCHEMA, FILE_REQUEST_SCHEMA, avro_message, read_messages, write_avro

from .helpers import assert_same, rows


def test_nested_account_records_from_avro(spark, odd_dir, scratch):
    batches = spark.read.parquet(f"{odd_dir}/account_batches.parquet")
    write_avro(batches, f"{scratch}/accounts", ACCOUNT_BATCH_SCHEMA)
    decoded = accounts.read_account_files(spark, f"{scratch}/accounts")
    assert_same(rows(accounts.flatten(decoded)), rows(accounts.account_batch_flatten(spark, odd_dir)))


def test_request_records_from_avro(spark, odd_dir, scratch):
    log = spark.read.parquet(f"{odd_dir}/file_requests.parquet").filter(F.col("value").isNotNull())
    write_avro(log.select("value.*"), f"{scratch}/requests", FILE_REQUEST_SCHEMA)
    back = requests.read_request_files(spark, f"{scratch}/requests")
    assert_same(rows(back), rows(log.select("value.*")))


def test_published_messages_read_back_as_their_records(spark, odd_dir):
    back = network.decoded_messages(network.net_avro_messages(spark, odd_dir))
    assert back.where("error IS NOT NULL").count() == 0
    records = network.read_net(spark, odd_dir).distinct().select("partition", "offset", "key", "value.*").dropna(subset=list(network.NET_FIELDS))
    assert_same(rows(back.drop("error")), rows(records))


def test_messages_that_cannot_be_decoded(spark):
    schema = json.dumps({"type": "record", "name": "R", "fields": [{"name": "n", "type": "int"}, {"name": "s", "type": "string"}, {"name": "b", "type": "boolean"}]})
    records = [(0, "", True), (-1, "é\U0001f600", False), (2**31 - 1, "x" * 70_000, True), (-(2**31), "\0", False)]
    good = spark.createDataFrame(records, "n int, s string, b boolean").coalesce(1).select(F.lit("k").alias("key"), avro_message(schema, 7).alias("value"))
    assert [tuple(r) for r in read_messages(good, schema, 7).collect()] == [("k", *r, None) for r in records]
    assert {r["error"] for r in read_messages(good, schema, 8).collect()} == {"unknown_schema"}
    whole = bytes(good.collect()[1]["value"])
    bad = [None, b"", whole[:3], whole[:-1], whole + b"\0", b"\1" + whole[1:], whole[:6] + b"\x7f" + whole[7:], whole[:5] + b"\xff" * 12,
           whole[:-1] + b"\2", whole[:7] + b"\xff" + whole[8:], whole[:5] + b"\xfe\xff\xff\xff\x1f" + whole[6:]]
    found = read_messages(spark.createDataFrame([(k, m) for k, m in enumerate([*bad, whole])], "id int, value binary").coalesce(1), schema, 7).collect()
    assert [tuple(r) for r in found] == [*((k, None, None, None, "bad_data") for k in range(len(bad))), (len(bad), *records[1], None)]
