"""Exact round trips and laws: published messages read back, batch merges, taps."""

import os
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tributary.operators.tables import apply_batch, latest_by_key
from tributary.plans import balances, customers, preferences
from tributary.plans.inserts import insert_rows, literal_rows
from tributary.sources.records import arrival_struct

from .helpers import assert_same, rows
from .records import log


def test_transfer_messages_read_back(spark, odd_dir):
    typed = balances.transfer_parse(spark, odd_dir)
    published = balances.transfer_messages(typed)
    back = balances.typed_transfers(published.withColumn("timestamp", F.current_timestamp()))
    assert_same(rows(back), rows(typed))
    sample = published.filter(F.col("value").contains('"time":"')).first()["value"]
    assert sample.startswith('{"name":') and '"amount":' in sample and " " not in sample.replace('" ', '"')


def test_balance_messages_read_back(spark, odd_dir):
    table = balances.account_balance(spark, odd_dir)
    msgs = balances.balance_json_export(spark, odd_dir)
    back = msgs.select("key", F.from_json("value", "count long, balance long, time string").alias("v")).select("key", "v.*")
    assert_same(rows(back), rows(table))
    changes = balances.balance_changelog_export(spark, odd_dir)
    last = changes.groupBy("key").agg(F.max_by("value", F.struct("offset", "partition")).alias("value"))
    assert_same(rows(last), rows(msgs))


def test_customer_merge_any_split_and_repeated_batch(spark, odd_dir, scratch):
    log = customers.read_log(spark, odd_dir, customers.CUSTOMERS).filter(F.col("key").isNotNull())
    top = log.agg(F.max("offset")).first()[0]
    cuts = sorted(random.Random(7).sample(range(1, top), 3))
    bounds = [0, *cuts, top + 1]
    table = customers.merged_table(spark, f"{scratch}/customers")
    for batch_id, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        batch = log.filter((F.col("offset") >= lo) & (F.col("offset") < hi))
        customers.merge_batch(table, batch, batch_id)
        stored, versions = rows(customers.merged_rows(table)), table.versions
        # The same batch again: its id is committed, so it is a no-op; applied by hand it is too.
        customers.merge_batch(table, batch, batch_id)
        assert table.versions == versions and not table.commit(batch_id, table.read().drop("version"))
        latest = latest_by_key(batch, "key", "value", arrival_struct())
        assert_same(rows(apply_batch(customers.merged_rows(table), latest, "key", customers.CUSTOMER_FIELDS)), stored)
    assert_same(rows(customers.merged_rows(customers.merged_table(spark, f"{scratch}/customers"))), rows(customers.latest_customer(spark, odd_dir)))


def test_tap_counts_rows_and_passes_them_on(spark, odd_dir):
    obs = Observation("changes")
    tapped = preferences.tap_color_changes(spark, odd_dir, obs)
    got = rows(tapped)
    assert obs.get["rows"] == len(got)
    assert_same(got, rows(preferences.color_preference_changes(spark, odd_dir)))


def test_each_change_is_acted_on_and_reported(spark, odd_dir, scratch, capsys):
    def note(row):
        with open(f"{scratch}/{row['partition']}-{row['offset']}-{row['seq']}", "w") as file:
            file.write(row["colour"])

    changes = preferences.tap_color_changes(spark, odd_dir, action=note).collect()
    assert len(os.listdir(scratch)) == len(changes) > 0
    preferences.log_change({"colour": "red"})
    assert "colour change {'colour': 'red'}" in capsys.readouterr().err
    assert preferences.run_tap_job(spark, odd_dir, f"{scratch}/out") == len(changes)


def test_inserted_rows_reach_the_storage(spark, scratch):
    log(spark, ["{}", "{}"], offsets=[4, 9], partitions=[0, 1]).write.parquet(f"{scratch}/log")
    insert_rows(spark, f"{scratch}/log", literal_rows(spark, [("7", "ANN", "f", 2, "2026-03-01 00:00:00"), ("7", None, "g", 1, "soon")]))
    stored = spark.read.parquet(f"{scratch}/log").where("partition = 0 AND offset > 4").orderBy("offset").collect()
    assert [(r["key"], r["offset"]) for r in stored] == [("7", 5), ("7", 6)]
    assert stored[0]["value"] == '{"USERNAME":"ANN","FILENAME":"f","FILECOUNT":2,"ACCENTUATE":"2026-03-01 00:00:00"}'
