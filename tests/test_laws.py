"""Laws the tables obey, checked on the odd tables."""

from pyspark.sql import functions as F

from tributary.plans import balances, customers, files, network, preferences

from .helpers import assert_same, rows


def test_last_change_per_key_is_the_table(spark, odd_dir):
    changes = balances.account_balance_changes(spark, odd_dir)
    last = changes.groupBy("key").agg(F.max_by(F.struct("count", "balance", "time"), F.struct("offset", "partition"))
                                      .alias("l")).select("key", "l.*")
    assert_same(rows(last), rows(balances.account_balance(spark, odd_dir)))
    # The merge order is by broker time, so the last change is the one latest in that order.
    merged = customers.join_changes(customers.read_log(spark, odd_dir, customers.CUSTOMERS),
                                    customers.read_log(spark, odd_dir, customers.ORDERS))
    by_merge = merged.groupBy("key").agg(F.max_by(F.struct("ID", "CUST_NAME", "ORDERQUANT", "is_delete"),
                                                  F.struct(*customers.MERGE_ORDER)).alias("l"))
    live = by_merge.filter(~F.col("l.is_delete")).select("key", "l.ID", "l.CUST_NAME", "l.ORDERQUANT")
    assert_same(rows(live), rows(customers.customer_quantity(spark, odd_dir)))


def test_colour_counts_are_non_negative_and_sum_to_users(spark, odd_dir):
    counts = preferences.color_preference_count(spark, odd_dir)
    assert counts.filter("users < 0").count() == 0
    users = preferences.color_vote_parse(spark, odd_dir).select("user").distinct().count()
    assert counts.agg(F.sum("users")).first()[0] == users
    changes = preferences.color_preference_changes(spark, odd_dir)
    assert changes.filter("users < 0").count() == 0


def test_case_does_not_matter(spark, odd_dir, scratch):
    votes = spark.read.parquet(f"{odd_dir}/color_votes.parquet")
    # Upper-case the ASCII letters only: full upper-casing also rewrites letters such as ß into SS.
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    votes.withColumn("value", F.translate("value", lower, upper)).write.parquet(f"{scratch}/color_votes.parquet")
    assert_same(rows(preferences.color_preference_count(spark, scratch)),
                rows(preferences.color_preference_count(spark, odd_dir)))


def test_window_laws(spark, odd_dir):
    ev = files.user_events(files.parse_file_events(files.read_file_events(spark, odd_dir)))
    n = ev.count()
    assert files.tumbling_counts(ev, "username").agg(F.sum("filecounts")).first()[0] == n
    endless = files.hopping_counts(files.grace_windows(ev, grace_ms=10 ** 15))
    assert endless.agg(F.sum("filecounts")).first()[0] == 3 * n
    netmasks = network.netmask_count(spark, odd_dir).agg(F.sum("count")).first()[0]
    live = spark.read.parquet(f"{odd_dir}/net_configs.parquet").filter("value IS NOT NULL AND value.netmask IS NOT NULL") \
        .select("partition", "offset").distinct().count()
    assert netmasks == live


def test_repartitioning_changes_nothing(spark, odd_dir):
    records = balances.read_transfers(spark, odd_dir)
    for shuffled in (records.repartition(7), records.repartition(3, "key")):
        assert_same(rows(balances.balance_changes(balances.accepted_transfers(shuffled), chunk_offsets=37)),
                    rows(balances.account_balance_changes(spark, odd_dir)))
