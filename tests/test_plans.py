"""Plan shapes the jobs rely on at scale: one parse per row, hash aggregation for copies,
one shared input shuffle in running aggregates, pruned and filtered scans."""

import contextlib
import io

from pyspark.sql import functions as F

from tributary.operators.scan import Running, running
from tributary.plans import balances, customers, network, preferences
from tributary.sources.records import offset_chunk

from .helpers import assert_same, rows


def _plan(df, executed=False):
    """The physical plan as ``explain`` prints it; after execution, the final adaptive plan only."""
    if executed:
        df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().split("== Initial Plan ==")[0]


def test_value_parsed_once_and_copies_hashed(spark, odd_dir):
    plan = _plan(balances.account_balance(spark, odd_dir))
    assert plan.count("parseJson") == 1
    assert "SortAggregate" not in plan
    assert "PushedFilters: [IsNotNull(key)]" in plan


def test_nested_value_pruned_at_scan(spark, odd_dir):
    plan = _plan(network.netmask_count(spark, odd_dir))
    read = [line for line in plan.split("\n") if "ReadSchema" in line][0]
    assert "netmask" in read and "broadcast" not in read and "packetsRecieved" not in read


def test_running_aggregate_reads_its_input_once(spark, odd_dir):
    kept = preferences.kept_votes(preferences.read_votes(spark, odd_dir))
    r = running(kept, ["user"], ["offset", "partition"], offset_chunk(64),
                [Running("last", F.col("colour"), "old", inclusive=False)])
    plan = _plan(r, executed=True)
    assert "ReusedExchange" in plan
    assert plan.count("FileScan parquet") == 1


def test_bucketed_log_removes_copies_without_a_shuffle(spark, odd_dir):
    from tributary.sources.records import save_bucketed_log

    name = "fund_transfers_bucketed"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    save_bucketed_log(spark.read.parquet(f"{odd_dir}/fund_transfers.parquet"), name, 8)
    df = balances.balance_table(balances.accepted_transfers(spark.table(name)))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1 and "hashpartitioning(key" in plan
    assert_same(rows(df), rows(balances.account_balance(spark, odd_dir)))


def test_first_changes_come_from_a_beginning_of_the_logs(spark, odd_dir):
    logs = [customers.read_log(spark, odd_dir, topic) for topic in (customers.CUSTOMERS, customers.ORDERS)]
    everything = customers.join_changes(*logs).orderBy(*customers.MERGE_ORDER)
    for n in (1, 3, 40, 10**6):
        assert customers.first_join_changes(*logs, n, 1000).collect() == everything.limit(n).collect()
    last = max(log.agg({"timestamp": "max"}).first()[0] for log in logs)
    plan = _plan(customers.first_join_changes(*logs, 3))
    assert "LessThan(timestamp," in plan and f"LessThan(timestamp,{last:%Y-%m-%d}" not in plan
