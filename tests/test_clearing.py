"""Clearing against a plain walk through each account's transfers."""

import random

from pyspark.sql import functions as F

from tributary.operators.floored import floored_sums
from tributary.plans import balances, clearing

from .helpers import assert_same, rows


def plain_walk(transfers, floor=0):
    """(partition, offset, key, amount, cleared, balance) of every transfer."""
    sums, out = {}, []
    for partition, offset, key, amount in sorted(transfers, key=lambda t: (t[1], t[0])):
        before = sums.get(key, floor)
        sums[key] = before + amount if before + amount >= floor else before
        out.append((partition, offset, key, amount, before + amount >= floor, sums[key]))
    return sorted(out, key=repr)


def test_clearing_equals_a_plain_walk_for_any_range(spark):
    rng = random.Random(3)
    made = [(rng.randrange(3), k // 2 * 2 + 1, rng.choice(["hot", "hot", "a", "b"]), rng.randint(-60, 50)) for k in range(1200)]
    made = list({t[:2]: t for t in made}.values())
    df = spark.createDataFrame(made, "partition int, offset long, key string, amount int")
    for size in (1, 7, 100, 10_000):
        assert_same(rows(clearing.cleared_transfers(df, size)), plain_walk(made))
    raised = floored_sums(df, "key", ["offset", "partition"], "amount", F.floor(F.col("offset") / 50), floor=-40)
    assert_same(rows(raised), plain_walk(made, -40))
    assert clearing.cleared_transfers(df.limit(0)).count() == 0


def test_clearing_of_stored_transfers(spark, odd_dir):
    accepted = balances.accepted_transfers(balances.read_transfers(spark, odd_dir)).select("partition", "offset", "key", "amount")
    found = clearing.transfer_clearing(spark, odd_dir)
    assert_same(rows(found), plain_walk(map(tuple, accepted.collect())))
    # Accounts without a declined transfer end as the balance job has them.
    last = found.groupBy("key").agg(F.every("cleared").alias("all"), F.max_by("balance", F.struct("offset", "partition")).alias("balance")).where("all")
    assert set(rows(last.select("key", "balance"))) <= set(rows(balances.account_balance(spark, odd_dir).select("key", "balance")))
