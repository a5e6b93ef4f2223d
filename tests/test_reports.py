"""Archive, lag report, credentials and subnets on small logs whose results are worked out by hand."""

import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from tributary.plans import archive, credentials, lags, preferences, subnets

from .helpers import assert_same, rows
from .records import T0, log


def test_archive_is_completed_and_never_doubled(spark, scratch):
    times = [T0 + dt.timedelta(hours=9 * k) for k in range(12)]
    records = log(spark, [None, *"abcdefghijk"], keys=[None, *"xxyyzzxxyyz"], times=times)
    twice = records.unionByName(records.where("offset % 3 = 0"))
    path = f"{scratch}/topic"
    archive.archive_topic(twice.where("offset < 5"), path)  # as after a run that broke off
    for _ in range(2):
        archive.archive_topic(twice, path)
        stored = archive.archived(spark, path, records.schema)
        assert_same(rows(stored.drop("day")), rows(records))
        assert stored.where(F.col("day") != F.to_date("timestamp")).count() == 0
    archive.archive_topic(records.limit(0), f"{scratch}/empty")
    report = archive.archive_report(spark, scratch, {"topic": records.schema, "empty": records.schema})
    assert sum(r["records"] for r in report.collect()) == 12


def test_lag_percentiles_for_any_chunk_size(spark):
    lag = [random.Random(7).randint(-50, 400) for _ in range(203)]
    events = spark.createDataFrame([("a", T0, T0 - dt.timedelta(microseconds=x)) for x in lag], "topic string, timestamp timestamp, event_time timestamp")
    ordered = sorted(lag)
    expected = [203, *(ordered[-(-203 * p // 100) - 1] for p in (50, 95, 99)), ordered[-1]]
    for chunk in (1, 64, 1 << 20):
        assert [list(r)[2:] for r in lags.lag_report(events, chunk_micros=chunk).collect()] == [expected]


def test_credentials_under_any_name(spark):
    # Made-up credentials.
    value, other = "Ab3" * 8, "q9-" * 9
    texts = [f'API_KEY = "{value}"', f"my-Token:\t'{value}' and {value}", f"see {value}.", f"secret={other}=x", f"token == {'z8' * 12}",
             f"password={'abc' * 9} key={'1' * 30} name={'y7' * 12}", f"key=token_{'a1' * 9}={'b2' * 12}", f"x{value}", None, "", "key=" * 5000, "a" * 200_000]
    docs = spark.createDataFrame([(t, f"r{k % 2}", "o" if k else None) for k, t in enumerate(texts)], "text string, repository string, owner string")
    found = {r["digest"]: tuple(r)[1:] for r in credentials.credential_owners(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {sha(value): (3, 2, 1), sha(other): (1, 1, 1), sha(f"token_{'a1' * 9}"): (1, 1, 1), sha("b2" * 12): (1, 1, 1)}


def test_subnets_by_last_valid_record(spark):
    def host(inet, netmask, broadcast, active):
        return (inet, netmask, broadcast, 1, active)

    values = [host("10.0.0.5", "255.255.255.0", "10.0.0.255", True), host("10.0.0.6", "255.255.255.0", None, None),
              host("10.0.0.5", "255.0.255.0", "x", False), host("10.0.0.05", "255.255.255.0", "x", True), host("10.0.0.7", "255.255.255.0", "10.0.0.255 ", True),
              host("10.0.0.7", "255.255.255.255", "10.0.0.7", True), host("200.1.1.1", "0.0.0.0", "255.255.255.255", False), None, host("1.2.3.4\n", "255.0.0.0", "x", True)]
    records = log(spark, values, value_type="struct<inet:string,netmask:string,broadcast:string,packetsRecieved:int,activeStatus:boolean>")
    assert_same(rows(subnets.subnets(records)), [("0.0.0.0", 0, 1, 0, 0), ("10.0.0.0", 24, 2, 1, 1), ("10.0.0.7", 32, 1, 1, 0)])


def test_daily_colours_follow_arrival_not_days(spark):
    votes = [(1, "ann", "red", 0, 5), (2, "ann", "blue", 0, 4), (2, "bob", "blue", 0, 6), (4, "ann", "green", 1, 9)]
    table = spark.createDataFrame([(dt.date(2026, 3, d), *rest) for d, *rest in votes], "day date, user string, colour string, partition int, offset bigint")
    found = {(r["day"].day, r["colour"]): r["users"] for r in preferences.daily_colours(table).collect()}
    assert found == {(1, "red"): 1, (2, "red"): 1, (2, "blue"): 1, (4, "red"): 0, (4, "blue"): 1, (4, "green"): 1}
