"""Hand-worked cases of customer versions, batch owners, sessions, statements and Avro messages.

All names and amounts are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tributary.plans import balances, history, network, sessions
from tributary.sources.avro import NET_CONFIG_SCHEMA, read_messages

from .records import T0, log

CHUNKS = [2_000_000, 3_600_000_000]


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def customer_log(spark):
    values = [(7, "ann"), (7, "ann"), (7, "bea"), None, None, (7, "bea"), (8, None), (8, "cy"), (9, "nobody"), None]
    keys = ["7"] * 6 + ["8", "8", None, "5"]
    times = [at(s) for s in (0, 1, 5, 8, 9, 12, 3, 3, 4, 1)]
    records = log(spark, values, keys, times=times, value_type="struct<ID: bigint, CUST_NAME: string>")
    return records.unionByName(records)


@pytest.mark.parametrize("chunk", CHUNKS)
def test_customer_versions(spark, chunk):
    found = history.versions(customer_log(spark), chunk).select("key", "valid_from", "valid_to", "ID", "CUST_NAME").collect()
    assert sorted(map(tuple, found)) == [
        ("7", at(0), at(5), 7, "ann"), ("7", at(5), at(8), 7, "bea"), ("7", at(12), None, 7, "bea"),
        ("8", at(3), None, 8, "cy"),  # of two records with the same time the last one counts
    ]


@pytest.mark.parametrize("chunk", CHUNKS)
def test_batch_owner_at_the_moment_of_processing(spark, chunk):
    def text(second):
        return f"2021-01-29T01:00:{second}Z"
    asked = [(7, text("04.999999999"), "ann"), (7, text("05"), "bea"), (7, text("08"), None), (7, text("30"), "bea"), (7, text("30"), "bea"),
             (8, text("02"), None), (4, text("02"), None), (None, text("02"), None), (7, "yesterday", None), (7, None, None)]
    batches = spark.createDataFrame([(1, account, moment, "DEBIT") for account, moment, _ in asked],
                                    "count long, Account long, dateProcessed string, type string")
    found = history.batch_owners(batches, customer_log(spark), chunk).select("Account", "dateProcessed", "CUST_NAME", "known").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(*row, row[2] is not None) for row in asked], key=repr)


@pytest.mark.parametrize("chunk", [600_000_000, 10**14])
def test_sessions_end_after_thirty_idle_minutes(spark, chunk):
    events = [("a", 0, "x"), ("a", 0, "x"), ("a", 1799, None), ("a", 3598, "y"), ("a", 5398, "y"), ("b", 10, None), (None, 0, "x")]
    df = spark.createDataFrame([(user, at(s), file) for user, s, file in events], "username string, event_time timestamp, filename string")
    assert sorted(map(tuple, sessions.sessions(df, chunk_micros=chunk).collect())) == [
        ("a", at(0), at(3598), 4, 2), ("a", at(5398), at(5398), 1, 1), ("b", at(10), at(10), 1, 0)]


def test_statement_carries_the_balance_over(spark):
    day = 86_400_000
    moves = [("a", 5, 0), ("a", -7, day - 1), ("a", 2, 3 * day), ("b", 0, -1)]
    df = spark.createDataFrame(moves, "key string, amount int, time_ms long")
    found = balances.daily_statements(df).withColumn("day", F.col("day").cast("string")).collect()
    assert sorted(map(tuple, found)) == [
        ("a", "1970-01-01", 2, 0, 5, -7, -2), ("a", "1970-01-04", 1, -2, 2, 0, 0), ("b", "1969-12-31", 1, 0, 0, 0, 0)]


def test_avro_messages(spark, scratch):
    values = [("10.0.0.1", "ß", "", 1, True), ("x" * 70, "m", "b" * 20_000, -1, False), ("", "", "", 2**31 - 1, True),
              ("", "", "", -2**31, False), ("a", None, "b", 1, True), None]
    records = log(spark, values, ["0", None, "2", "2", "1", "1"],
                  value_type="struct<inet: string, netmask: string, broadcast: string, packetsRecieved: int, activeStatus: boolean>")
    stored = network.publish_net_messages(records.unionByName(records), f"{scratch}/messages", schema_id=258)
    found = {row["offset"]: row for row in stored.collect()}
    records = {row["offset"]: tuple(row)[3:] for row in read_messages(stored, NET_CONFIG_SCHEMA, 258).collect()}
    assert bytes(found[0]["value"]) == b"\x00\x00\x00\x01\x02" + b"\x1010.0.0.1" + b"\x04\xc3\x9f" + b"\x00" + b"\x02" + b"\x01"
    assert records == {offset: (*value, None) for offset, value in enumerate(values[:4])}
    assert found[1]["key"] is None and stored.count() == 4
