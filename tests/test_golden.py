"""Small worked cases with known answers for each job."""

import datetime as dt

from pyspark.sql import functions as F

from tributary.plans import balances, customers, files, preferences

from .helpers import rows
from .records import T0, log


def test_balance_worked_example(spark):
    # Transfers made up for the test, including deliberately malformed values and times.
    values = [
        '{"name":"ann","amount":2000,"time":"2021-01-29T01:00:00Z"}',
        '{"name":"ann","amount":2100,"time":"2021-01-29T01:00:05.123999Z"}',
        '{"name":"bo","amount":12.9,"time":"1969-12-31T23:59:59Z"}',
        '{"name":"ann","amount":-100,"time":"2021-01-29T00:59:00Z"}',
        '{"name":"bo","amount":"7","time":"2021-01-29T01:00:01.5Z"}',
        '{"name":"bo","amount":null,"time":"2021-01-29T01:00:02Z"}',
        '{"name":"cy","amount":5,"time":"2021-01-29T01:00:02Z"}',
        '{"name":"ann","time":"2021-01-29T01:00:02Z"}',
        '{"name":"ann","amount":1,"time":"2021-01-29 01:00:02"}',
        '{"name":"big","amount":2147483647,"time":"2021-01-29T01:00:00Z"}',
        '{"name":"big","amount":1,"time":"2021-01-29T01:00:00Z"}',
        '{"name":"ann","amount":1,"time":"2021-02-30T01:00:00Z"}',
        '{"name":"ann"',
        None,
    ]
    keys = ["ann", "ann", "bo", "ann", "bo", "bo", None, "ann", "ann", "big", "big", "ann", "ann", "ann"]
    records = log(spark, values, keys)
    records = records.unionByName(records.filter(F.col("offset") == 1))  # an exact copy counts once
    accepted = balances.accepted_transfers(records)
    changes = sorted(tuple(r) for r in balances.balance_changes(accepted, chunk_offsets=2)
                     .select("offset", "key", "count", "balance", "time").collect())
    assert changes[:6] == [
        (0, "ann", 1, 2000, "2021-01-29T01:00:00Z"),
        (1, "ann", 2, 4100, "2021-01-29T01:00:05.123Z"),
        (2, "bo", 1, 12, "1970-01-01T00:00:00Z"),
        (3, "ann", 3, 4000, "2021-01-29T01:00:05.123Z"),
        (4, "bo", 2, 19, "2021-01-29T01:00:01.500Z"),
        (5, "bo", 3, 19, "2021-01-29T01:00:02Z"),
    ]
    table = {r["key"]: (r["count"], r["balance"]) for r in balances.balance_table(accepted).collect()}
    assert table == {"ann": (3, 4000), "bo": (3, 19), "big": (2, 2147483648)}
    rejects = {r["offset"]: r["reason"] for r in balances.transfer_rejects(records).collect()}
    assert rejects == {7: "missing_amount", 8: "bad_time", 11: "bad_time", 12: "bad_json", 13: "null_value"}


def test_colour_votes_with_retraction(spark):
    # Vote lines made up for the test, including malformed ones.
    values = ["Ann,RED", "bo,green", "ann,blue", "bo,yellow", "nocomma", "cy, red", "di,blue,red", ",black",
              "ed,,red", "flo,", ","]
    records = log(spark, values)
    kept = preferences.kept_votes(records)
    counts = {r["colour"]: r["users"] for r in preferences.colour_counts(kept).collect()}
    assert counts == {"red": 0, "green": 1, "blue": 2, "black": 1}
    changes = [tuple(r) for r in preferences.colour_changes(kept, chunk_offsets=3)
               .orderBy("offset", "seq").select("offset", "seq", "colour", "users").collect()]
    assert changes == [(0, 1, "red", 1), (1, 1, "green", 1), (2, 0, "red", 0), (2, 1, "blue", 1),
                       (6, 1, "blue", 2), (7, 1, "black", 1)]
    rejects = {r["offset"]: r["reason"] for r in preferences.vote_rejects(records).collect()}
    assert rejects == {9: "too_few_fields", 10: "too_few_fields"}


def test_same_colour_again_retracts_then_adds(spark):
    kept = preferences.kept_votes(log(spark, ["a,red", "a,red"]))
    changes = [tuple(r) for r in preferences.colour_changes(kept).orderBy("offset", "seq")
               .select("offset", "seq", "colour", "users").collect()]
    assert changes == [(0, 1, "red", 1), (1, 0, "red", 0), (1, 1, "red", 1)]


def test_customer_order_join_changes(spark):
    t = [T0 + dt.timedelta(seconds=s) for s in range(8)]
    cust_t = "struct<ID:bigint,CUST_NAME:string>"
    ord_t = "struct<ID:bigint,ORDERQUANT:bigint>"
    cust = log(spark, [(1, "Ann"), (2, "Bo"), (1, "Anna"), None, (3, "Cy")], keys=["1", "2", "1", "2", "3"],
               times=[t[0], t[4], t[5], t[6], t[7]], value_type=cust_t)
    orders = log(spark, [(1, 5), (2, 7), (1, 6)], keys=["1", "2", "1"], times=[t[1], t[2], t[3]], value_type=ord_t)
    ch = customers.join_changes(cust, orders, chunk_micros=2_000_000).orderBy(*customers.MERGE_ORDER)
    got = [(r["key"], r["CUST_NAME"], r["ORDERQUANT"], r["is_delete"]) for r in ch.collect()]
    assert got == [("1", "Ann", 5, False), ("1", "Ann", 6, False), ("2", "Bo", 7, False),
                   ("1", "Anna", 6, False), ("2", None, None, True)]
    final = [tuple(r) for r in customers.joined_table(cust, orders).collect()]
    assert final == [("1", 1, "Anna", 6)]


def _file_event(user, count, when, key):
    return (f'{{"USERNAME":"{user}","FILENAME":"AA","FILECOUNT":{count},"ACCENTUATE":"{when}"}}', key)


def test_file_windows(spark):
    rows = [_file_event("DANIEL", 1, "2021-01-29 01:00:00", "1"), _file_event("DAVID", 1, "2021-01-29 01:00:01", "2"),
            _file_event("DANIEL", 1, "2021-01-29 01:00:03", "2"), _file_event("DANIEL", 2, "2021-01-29 01:00:03", "3"),
            _file_event("MATT", 2, "2021-01-29 01:00:04", "4"), _file_event("DANIEL", 2, "2021-01-29 01:00:04", "5")]
    records = log(spark, [v for v, _ in rows], keys=[k for _, k in rows])
    ev = files.user_events(files.parse_file_events(records))
    tumbling = sorted(tuple(r) for r in files.tumbling_counts(ev, "username").collect())
    assert tumbling == [("DANIEL", 1611882000000, 1611882600000, 4), ("DAVID", 1611882000000, 1611882600000, 1),
                        ("MATT", 1611882000000, 1611882600000, 1)]
    hopping = sorted(tuple(r) for r in files.hopping_counts(files.grace_windows(ev)).collect())
    assert [h[1] for h in hopping if h[0] == "DANIEL"] == [1611881980000, 1611881990000, 1611882000000]
    assert {h[3] for h in hopping if h[0] == "DANIEL"} == {4}
    first = [(r["username"], r["filecounts"]) for r in files.first_tumbling_changes(ev, "username")
             .orderBy("offset").collect()]
    assert first == [("DANIEL", 1), ("DAVID", 1), ("DANIEL", 2), ("DANIEL", 3), ("MATT", 1)]


def test_grace_rule_per_partition(spark):
    times = ["2021-01-29 01:00:00", "2021-01-29 01:30:15", "2021-01-29 01:00:05", "2021-01-29 01:00:05",
             "2021-01-29 00:50:00"]
    values = [f'{{"USERNAME":"{u}","ACCENTUATE":"{t}"}}' for u, t in zip("ABCDE", times)]
    ev = files.user_events(files.parse_file_events(log(spark, values)))
    accepted = {r["username"]: r["windows"] for r in files.lateness(ev).collect()}
    assert accepted == {"A": 3, "B": 3, "C": 2, "D": 2, "E": 0}
    # Stream time is kept per partition: the same late record in another partition is on time.
    other = log(spark, values[:1] + values[2:3], partitions=[0, 1], offsets=[0, 0])
    ev2 = files.user_events(files.parse_file_events(other))
    assert {r["username"]: r["windows"] for r in files.lateness(ev2).collect()} == {"A": 3, "C": 3}


def test_file_event_fields_any_case_and_dirty_times(spark):
    # File events made up for the test, with deliberately malformed times and values.
    values = ['{"username":"x","filecount":"2","accentuate":"2021-01-29 01:00:00"}',
              '{"USERNAME":"y","FILECOUNT":1.5,"ACCENTUATE":"2021-01-29T01:00:00"}',
              '{"USERNAME":"z","ACCENTUATE":"2021/01/29 01:00:00"}',
              '{"USERNAME":"w","FILECOUNT":3,"ACCENTUATE":"2021-01-29 01:00:00.5"}',
              '{"UserName":null,"FILECOUNT":4,"ACCENTUATE":"2021-01-29 01:00:09"}', "not json", None]
    typed = files.parse_file_events(log(spark, values)).orderBy("offset").collect()
    assert [(r["offset"], r["username"], r["filecount"]) for r in typed] == [(0, "x", None), (4, None, 4)]
