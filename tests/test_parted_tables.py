"""Stored tables of which a batch reads and writes only some parts."""

import glob
import os

from tributary.operators.tables import PartedTable, key_bucket
from tributary.plans import customers, files
from tributary.streaming import jobs
from tributary.streaming.io import read_log_stream

from .helpers import assert_same, rows
from .records import ENVELOPE, log

DAY = 24 * 3600


def test_a_batch_of_one_key_leaves_other_buckets_alone(spark, scratch):
    table = customers.merged_table(spark, f"{scratch}/t")
    record = "key string, value struct<ID: bigint, CUST_NAME: string>, partition int, offset bigint"
    first = spark.createDataFrame([(str(k), (k, f"name {k}"), 0, k) for k in range(500)], record)
    customers.merge_batch(table, first, 0)
    before = set(table.read().inputFiles())
    for batch_id, value in enumerate([(7, "new"), None], 1):
        customers.merge_batch(table, spark.createDataFrame([("7", value, 0, 500 + batch_id)], record), batch_id)
        assert len(before - set(table.read().inputFiles())) == 1 < len(before) / 20
        assert {r["key"]: r["CUST_NAME"] for r in table.read().collect()}.get("7") == (value and value[1])
    assert table.read().count() == 499


def test_old_versions_go_once_no_recent_list_names_them(spark, scratch):
    table = PartedTable(spark, f"{scratch}/t", "k long")
    for batch_id in range(8):
        part = batch_id % 2
        table.commit(batch_id, spark.range(3).selectExpr(f"id + {batch_id} AS k", f"{part} AS part"), [part], f"note {batch_id}")
        assert len(glob.glob(f"{scratch}/t/v=*/part=*")) <= 2 + table.KEPT_COMMITS and len(glob.glob(f"{scratch}/t/_commits/*")) <= table.KEPT_COMMITS
        if batch_id == 5:
            reader = table.read()  # planned here, read two commits later
    assert sorted(r["k"] for r in reader.collect()) == [4, 5, 5, 6, 6, 7]
    again = PartedTable(spark, f"{scratch}/t", "k long")
    assert (again.last_batch, again.note, again.versions) == (7, "note 7", {(6, 0), (7, 1)})
    # A new run removes nothing that an earlier one wrote.
    for batch_id in range(8, 14):
        again.commit(batch_id, spark.range(1).selectExpr("id AS k", "0 AS part"), [0])
    assert os.path.exists(f"{scratch}/t/v=6/part=0") and rows(again.read([1]).select("k")) == [(7,), (8,), (9,)]


def _staged(spark, scratch, batches):
    """One file for each batch of (key, value, offset), oldest first."""
    os.makedirs(f"{scratch}/in")
    for i, batch in enumerate(batches):
        log(spark, [v for _, v, _ in batch], keys=[k for k, _, _ in batch], offsets=[o for _, _, o in batch]).coalesce(1).write.parquet(f"{scratch}/parts/{i}")
        os.rename(glob.glob(f"{scratch}/parts/{i}/*.parquet")[0], f"{scratch}/in/{i}.parquet")
        os.utime(f"{scratch}/in/{i}.parquet", (1_700_000_000 + i,) * 2)
    return read_log_stream(spark, f"{scratch}/in", ENVELOPE, max_files_per_trigger=1)


def test_windows_past_retention_leave_table_and_disk_in_one_run(spark, scratch):
    """One micro-batch for each of 16 days of made-up events."""
    def event(day, second):
        return ("k", f'{{"USERNAME": "ANN", "ACCENTUATE": "2026-03-{day + 1:02d} 00:00:{second:02d}"}}', day * 100 + second)

    stream = _staged(spark, scratch, [[event(day, second) for second in range(3)] for day in range(16)])
    jobs.run_tumbling_stream(stream, f"{scratch}/out", f"{scratch}/ckpt", retention_ms=files.RETENTION_MS)
    table = jobs.tumbling_table(spark, f"{scratch}/out", files.RETENTION_MS)
    start = 1_772_323_200_000
    assert sorted(r["ws"] for r in table.collect()) == [start + day * DAY * 1000 for day in range(9, 16)]
    first_day = start // (DAY * 1000)
    on_disk = {int(path.rsplit("=", 1)[1]) - first_day for path in glob.glob(f"{scratch}/out/file_tumbling/v=*/part=*")}
    # The last lists but one may still name a day that has just expired.
    assert on_disk <= set(range(9 - PartedTable.KEPT_COMMITS, 16))


def test_join_opens_only_the_buckets_of_its_keys(spark, scratch, monkeypatch):
    opened = []
    read = PartedTable.read
    monkeypatch.setattr(PartedTable, "read", lambda self, parts=None: opened.append(read(self, parts)) or opened[-1])
    record = customers.CUSTOMER_RECORD
    sides = {"c": [(str(k), (k, f"name {k}"), 0, k, None) for k in range(400)], "o": []}
    for upto, (side, key) in enumerate([("o", "7"), ("o", "8")], 400):
        sides[side].append((key, (int(key), upto), 0, upto, None))
    spark.createDataFrame(sides["c"], record).selectExpr("key", "value", "partition", "offset", "timestamp_seconds(offset) AS timestamp").coalesce(1).write.parquet(f"{scratch}/c")
    orders = spark.createDataFrame(sides["o"], customers.ORDER_RECORD).selectExpr("key", "value", "partition", "offset", "timestamp_seconds(offset) AS timestamp")
    streams = lambda: [read_log_stream(spark, f"{scratch}/{name}", df.schema) for name, df in (("c", spark.read.parquet(f"{scratch}/c")), ("o", orders))]
    os.makedirs(f"{scratch}/o")
    jobs.run_join_stream(*streams(), f"{scratch}/out", f"{scratch}/ckpt")
    orders.coalesce(1).write.mode("append").parquet(f"{scratch}/o")
    opened.clear()
    jobs.run_join_stream(*streams(), f"{scratch}/out", f"{scratch}/ckpt")
    assert max(len(df.inputFiles()) for df in opened) <= 2
    everything = PartedTable(spark, f"{scratch}/ckpt/sides", "key string")
    assert len(read(everything).inputFiles()) > 50
    assert_same(rows(jobs.join_table(spark, f"{scratch}/out")), [("7", 7, "name 7", 400), ("8", 8, "name 8", 401)])
    assert spark.range(1).select(key_bucket("id", 64)).first()[0] in range(64)


def test_users_change_colour_over_many_batches(spark, scratch):
    """Made-up votes: a user with many of them, colours left without users, and votes that come twice."""
    votes = ["ann,red", "bob,blue", "ann,green", "ann,blue", "cid,red", "ann,red", "bob,black", "cid,black", "dan,green", "ann,black", "bob,red", "dan,red"]
    batches = [[(None, vote, k)] * (1 + k % 2) for k, vote in enumerate(votes)]
    batches[3] += batches[0]
    jobs.run_preference_stream(_staged(spark, scratch, batches), f"{scratch}/out", f"{scratch}/ckpt", buckets=2)
    assert rows(jobs.preference_table(spark, f"{scratch}/out")) == [("black", 2), ("blue", 0), ("green", 0), ("red", 2)]
