"""The jobs run continuously: each reads its log as a stream, keeps state under a
checkpoint, writes its updates as a changelog, and can stop and resume at any point.

Every ``run_*`` function processes what the source holds and returns; run it
again with the same checkpoint and output to continue after new input
arrives. The matching ``*_table`` function reads the stored table back.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.instants import instant_text_millis
from ..operators.tables import PartedTable, key_bucket
from ..plans import balances, customers, files, network, preferences, words
from ..sources.records import distinct_records
from .io import ChangelogSink, latest_per_key, read_batches, read_changelog, run_all_to_end

STREAM_TIMES = "partition int, stream_ms long"
WINDOW_COUNTS = "username string, ws long, we long, filecounts long"
DAY_MS = 24 * 3600 * 1000

# Versions that a part of a stored table gathers before they are folded into one.
FOLDED_VERSIONS = 8

# Buckets of the join's stored values. More of them let a micro-batch with few keys read less.
STATE_BUCKETS = 64


def _changelog(updates: DataFrame, out: str, ckpt: str, transform=None, keys: list[str] | None = None):
    """An update-mode query writing a changelog, with its checkpoint. With ``keys`` the log is folded as it grows."""
    return updates.writeStream.outputMode("update").foreachBatch(ChangelogSink(out, transform, keys)), ckpt


def _appended(rows: DataFrame, out: str, ckpt: str):
    """An append-mode query into Parquet files (Spark's exactly-once file sink), with its checkpoint."""
    return rows.writeStream.outputMode("append").format("parquet").option("path", out), ckpt


def _table_query(updates: DataFrame, out: str, ckpt: str, key: str, transform=None) -> None:
    """Keep a table of one row per key, stored as a changelog that is folded as it grows."""
    run_all_to_end([_changelog(updates, out, ckpt, transform, [key])])


# Balances ------------------------------------------------------------------------------------


def run_balance_stream(records: DataFrame, out_dir: str, ckpt_dir: str, keep_updates: bool = True) -> None:
    """Balances kept in state per key; rejects quarantined by a second query running alongside.

    Every micro-batch's updates stay readable, unless ``keep_updates`` is false and only the table is wanted.
    """
    rejects = _appended(balances.transfer_rejects(records),
                        f"{out_dir}/transfer_rejects", f"{ckpt_dir}/rejects")
    updates = balances.accepted_transfers(records).groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col("amount").cast("long")).alias("balance"),
        F.max("time_ms").alias("max_ms"),
    )

    def render(df):
        return df.select("key", "count", "balance", instant_text_millis(F.greatest("max_ms", F.lit(0))).alias("time"))

    run_all_to_end([rejects, _changelog(updates, f"{out_dir}/balance_changes", f"{ckpt_dir}/balances", render,
                                         None if keep_updates else ["key"])])


def balance_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(read_changelog(spark, f"{out_dir}/balance_changes"), ["key"])


def balance_trigger_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The coalesced updates: one row per account changed in each micro-batch."""
    return read_batches(spark, f"{out_dir}/balance_changes").select("batch_id", "key", "count", "balance", "time")


# Words and netmasks ----------------------------------------------------------------------------


def run_word_count_stream(records: DataFrame, out_dir: str, ckpt_dir: str) -> None:
    """Word counts kept in state."""
    tokens = words.tokenize(records)
    _table_query(words.word_counts(tokens), f"{out_dir}/word_count", ckpt_dir, "word")


def word_count_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(read_changelog(spark, f"{out_dir}/word_count"), ["word"])


def run_word_fold_stream(records: DataFrame, out_dir: str, ckpt_dir: str) -> None:
    """The fold of a word's occurrences is fixed by their number; state keeps the count."""
    def render(df):
        return df.select("word", words.fold_text(F.col("word"), F.col("count")).alias("folded"))

    tokens = words.tokenize(records)
    _table_query(words.word_counts(tokens), f"{out_dir}/word_fold", ckpt_dir, "word", render)


def word_fold_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(read_changelog(spark, f"{out_dir}/word_fold"), ["word"])


def run_netmask_stream(records: DataFrame, out_dir: str, ckpt_dir: str) -> None:
    """Records per netmask kept in state."""
    _table_query(network.netmask_counts(records), f"{out_dir}/netmask_count", ckpt_dir, "netmask")


def netmask_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(read_changelog(spark, f"{out_dir}/netmask_count"), ["netmask"])


# Colour preferences ---------------------------------------------------------------------------


def run_preference_stream(records: DataFrame, out_dir: str, ckpt_dir: str, buckets: int = STATE_BUCKETS) -> None:
    """Cleaned votes written keyed by user; latest colour per user kept in buckets; counts with retraction.

    Of a user's votes in a micro-batch only the last can change the counts, and it is found by an aggregate that
    is combined before the shuffle, so a user with many votes is no burden on one task, and copies
    change nothing. The counts themselves are a number for each valid colour, committed with the users.
    """
    s = preferences.split_votes(records)
    kept = s.filter(F.col("kept")).select("partition", "offset", "user", "colour")
    votes = _appended(distinct_records(kept), f"{out_dir}/user_votes", f"{ckpt_dir}/user_votes")
    rejected = s.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
    rejects = _appended(distinct_records(rejected), f"{out_dir}/color_vote_rejects", f"{ckpt_dir}/rejects")
    log = ChangelogSink(f"{out_dir}/color_count", keys=["colour"])
    users = PartedTable(records.sparkSession, f"{ckpt_dir}/users", "user string, vote struct<offset:bigint,partition:int,colour:string>")

    def write(batch: DataFrame, batch_id: int) -> None:
        vote = F.max(F.struct("offset", "partition", "colour")).alias("vote")
        latest = batch.groupBy("user").agg(vote).withColumn("part", key_bucket("user", buckets)).persist()
        touched = [r["part"] for r in latest.select("part").distinct().collect()]
        before = latest_per_key(users.read(touched).drop("part"), ["user"], "version").withColumnRenamed("vote", "old")
        moved = latest.join(before, "user", "left").where("old IS NULL OR vote > old").persist()
        counts = json.loads(users.note or "{}")
        steps = moved.select(F.explode(F.array(F.struct(F.col("old.colour"), F.lit(-1).alias("n")), F.struct(F.col("vote.colour"), F.lit(1).alias("n")))).alias("step"))
        changes = {r["colour"]: r["n"] for r in steps.select("step.*").where("colour IS NOT NULL").groupBy("colour").agg(F.sum("n").alias("n")).collect()}
        # A colour that was voted for in between has a row too.
        named = {r["colour"] for r in batch.select("colour").distinct().collect()}
        changed = {colour: counts.get(colour, 0) + changes.get(colour, 0) for colour in changes.keys() | named - counts.keys()}
        log(batch.sparkSession.createDataFrame(list(changed.items()), "colour string, users long"), batch_id)
        folded = users.crowded(FOLDED_VERSIONS).intersection(touched)
        others = latest_per_key(users.read(folded), ["user"], "version").join(moved.select("user"), "user", "left_anti")
        rows = moved.select("user", "vote", "part").unionByName(others)
        users.commit(batch_id, rows.repartition("part"), folded, json.dumps(counts | changed))
        latest.unpersist()
        moved.unpersist()

    run_all_to_end([votes, rejects, (kept.writeStream.foreachBatch(write), f"{ckpt_dir}/counts")])


def preference_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(read_changelog(spark, f"{out_dir}/color_count"), ["colour"])


# Customer-order join --------------------------------------------------------------------------


def run_join_stream(cust: DataFrame, orders: DataFrame, out_dir: str, ckpt_dir: str, buckets: int = STATE_BUCKETS) -> None:
    """Log every joined row and delete, and keep each side's current value per key.

    A micro-batch's records are put behind the values that earlier ones left,
    and go through the chunked scan of the batch job, so a hot key spreads
    over tasks. The values lie in ``buckets`` by key, and only those with a key of the
    micro-batch are opened. Each log must arrive in order; where both arrive in merge
    order, the log is the same for every split.
    """
    merged = customers.merged_logs(cust, orders)
    log = ChangelogSink(f"{out_dir}/customer_quantity")
    sides = PartedTable(cust.sparkSession, f"{ckpt_dir}/sides", "key string, " + ", ".join(
        f"{name} {merged.schema[name].dataType.simpleString()}" for name in ("c", "o")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("part", key_bucket("key", buckets)).persist()
        touched = [r["part"] for r in batch.select("part").distinct().collect()]
        folded = sides.crowded(FOLDED_VERSIONS).intersection(touched)
        keys = batch.select("key").distinct()
        before = latest_per_key(sides.read(touched).join(keys, "key", "left_semi").drop("part"), ["key"], "version")
        log(customers.changes_after(before, batch.drop("part")), batch_id)
        others = latest_per_key(sides.read(folded).join(keys, "key", "left_anti").drop("part"), ["key"], "version")
        now = customers.sides_after(before, batch.drop("part")).unionByName(others).withColumn("part", key_bucket("key", buckets))
        sides.commit(batch_id, now.repartition("part"), folded)
        batch.unpersist()

    run_all_to_end([(merged.writeStream.foreachBatch(write), f"{ckpt_dir}/records")])


def join_changes_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every joined row and delete, as stored."""
    return read_batches(spark, f"{out_dir}/customer_quantity").select(*customers.CHANGE_COLUMNS)


def join_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table that the stored log describes: each key's last change, deletes applied."""
    order = F.struct("batch_id", *customers.MERGE_ORDER)
    last = F.max_by(F.struct("ID", "CUST_NAME", "ORDERQUANT", "is_delete"), order).alias("last")
    t = read_batches(spark, f"{out_dir}/customer_quantity").groupBy("key").agg(last).select("key", "last.*")
    return t.filter(~F.col("is_delete")).select("key", "ID", "CUST_NAME", "ORDERQUANT")


# File activity windows -----------------------------------------------------------------------------


def _run_window_stream(records: DataFrame, path: str, ckpt_dir: str, size_ms: int, advance_ms: int, grace_ms: int,
                       retention_ms: int | None) -> None:
    """Add each micro-batch's records to the stored windows, late ones left out.

    Stream time within a micro-batch is the batch job's chunked running
    maximum, so one source partition spreads over tasks; what earlier ones
    reached is committed with the counts. The windows lie in a part per day. A micro-batch adds to the days it has
    records for, and drops those past retention, table and files alike.
    """
    spark = records.sparkSession
    events = files.user_events(files.parse_file_events(records, ("username",)))
    table = PartedTable(spark, path, WINDOW_COUNTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        reached = {int(partition): ms for partition, ms in json.loads(table.note or "{}").items()}
        windows = files.grace_windows(batch, grace_ms, size_ms, advance_ms, spark.createDataFrame(list(reached.items()), STREAM_TIMES)).filter("counted")
        added = windows.groupBy("partition", "username", "ws", "we").agg(
            F.count(F.lit(1)).alias("filecounts"), F.max("stream_ms").alias("stream_ms")).persist()
        # The record that sets the time is never late itself, so the counted ones tell it.
        for partition, ms in added.groupBy("partition").agg(F.max("stream_ms")).collect():
            reached[partition] = max(ms, reached.get(partition, ms))
        oldest = _first_kept(reached, retention_ms)
        expired = {part for _, part in table.versions if (part + 1) * DAY_MS <= oldest}
        folded = table.crowded(FOLDED_VERSIONS) - expired
        rows = table.read(folded).select("username", "ws", "we", "filecounts").unionByName(added.select("username", "ws", "we", "filecounts"))
        counts = rows.filter(F.col("ws") >= oldest).groupBy("username", "ws", "we").agg(F.sum("filecounts").alias("filecounts"))
        table.commit(batch_id, counts.withColumn("part", F.floor(F.col("ws") / DAY_MS).cast("int")), folded | expired, json.dumps(reached))
        added.unpersist()

    run_all_to_end([(events.writeStream.foreachBatch(write), f"{ckpt_dir}/records")])


def _first_kept(reached: dict, retention_ms: int | None) -> int:
    """The first start of a window that is kept once the source partitions have ``reached`` these times."""
    return max(reached.values()) - retention_ms + 1 if reached and retention_ms is not None else -(2**62)


def _window_table(spark: SparkSession, path: str, retention_ms: int | None) -> DataFrame:
    table = PartedTable(spark, path, WINDOW_COUNTS)
    kept = table.read().filter(F.col("ws") >= _first_kept(json.loads(table.note or "{}"), retention_ms))
    return kept.groupBy("username", "ws", "we").agg(F.sum("filecounts").alias("filecounts"))


def run_tumbling_stream(records: DataFrame, out_dir: str, ckpt_dir: str, grace_ms: int = 24 * 3600 * 1000,
                        retention_ms: int | None = None) -> None:
    """Ten-minute counts per user with a lateness limit applied per source partition.

    Without ``retention_ms`` every window stays in the table; with it,
    windows starting that long before the latest event time leave it.
    """
    _run_window_stream(records, f"{out_dir}/file_tumbling", ckpt_dir, files.TUMBLE_MS, files.TUMBLE_MS, grace_ms, retention_ms)


def tumbling_table(spark: SparkSession, out_dir: str, retention_ms: int | None = None) -> DataFrame:
    return _window_table(spark, f"{out_dir}/file_tumbling", retention_ms)


def run_hopping_stream(records: DataFrame, out_dir: str, ckpt_dir: str) -> None:
    """Hopping counts with the grace rule and seven days of retention."""
    _run_window_stream(records, f"{out_dir}/file_hopping", ckpt_dir, files.HOP_SIZE_MS, files.HOP_ADVANCE_MS,
                       files.HOP_GRACE_MS, files.RETENTION_MS)


def hopping_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _window_table(spark, f"{out_dir}/file_hopping", files.RETENTION_MS)


# Customer table merge --------------------------------------------------------------------------


def run_customer_merge_stream(records: DataFrame, table_dir: str, ckpt_dir: str) -> None:
    """Merge each micro-batch of the customer log into a stored table as upserts and deletes.

    Only the buckets that hold a key of the micro-batch are rewritten, and a
    replayed micro-batch is a no-op. The latest record per key within a batch is a
    ``max_by``, which exact copies cannot change.
    """
    table = customers.merged_table(records.sparkSession, table_dir)
    run_all_to_end([(records.writeStream.foreachBatch(lambda batch, batch_id: customers.merge_batch(table, batch, batch_id)), ckpt_dir)])


def customer_merge_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return customers.merged_rows(customers.merged_table(spark, table_dir))
