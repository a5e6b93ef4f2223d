"""Continuous jobs as queries: run the stream over a folder of dumps to its end,
in a fresh folder under the checkpoint root, and return the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir, use_utc
from ..sources.records import topic_path
from ..streaming import jobs
from ..streaming.io import topic_stream
from .files import RETENTION_MS


def topic_log_stream(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """Stream one topic's dump out of a folder of dumps, with the dump's own schema."""
    use_utc(spark)
    schema = spark.read.parquet(topic_path(base_dir, topic)).schema
    return topic_stream(spark, base_dir, topic, schema)


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """Output and checkpoint folders for one run, fresh under the checkpoint root."""
    work = new_work_dir(spark, name)
    return f"{work}/out", f"{work}/checkpoint"


def account_balance_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The balance job run as a stream to the end of the log; the stored balance table."""
    out, ckpt = _dirs(spark, "account_balance_stream")
    jobs.run_balance_stream(topic_log_stream(spark, base_dir, "fund_transfers"), out, ckpt, keep_updates=False)
    return jobs.balance_table(spark, out)


def account_balance_trigger_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coalesced balance updates, one row per account changed in each micro-batch."""
    out, ckpt = _dirs(spark, "account_balance_trigger_updates")
    jobs.run_balance_stream(topic_log_stream(spark, base_dir, "fund_transfers"), out, ckpt)
    return jobs.balance_trigger_updates(spark, out)


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts kept in state as lines stream in; the stored word table."""
    out, ckpt = _dirs(spark, "word_count_stream")
    jobs.run_word_count_stream(topic_log_stream(spark, base_dir, "text_lines"), out, ckpt)
    return jobs.word_count_table(spark, out)


def word_fold_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word fold kept up to date as lines stream in; the stored fold table."""
    out, ckpt = _dirs(spark, "word_fold_stream")
    jobs.run_word_fold_stream(topic_log_stream(spark, base_dir, "text_lines"), out, ckpt)
    return jobs.word_fold_table(spark, out)


def netmask_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per netmask kept in state as network records stream in; the stored table."""
    out, ckpt = _dirs(spark, "netmask_count_stream")
    jobs.run_netmask_stream(topic_log_stream(spark, base_dir, "net_configs"), out, ckpt)
    return jobs.netmask_table(spark, out)


def color_preference_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest colour per user in state, counts with retraction; the stored colour table."""
    out, ckpt = _dirs(spark, "color_preference_stream")
    jobs.run_preference_stream(topic_log_stream(spark, base_dir, "color_votes"), out, ckpt)
    return jobs.preference_table(spark, out)


def customer_quantity_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both upsert logs streamed, each side's latest value in state; the stored joined table."""
    out, ckpt = _dirs(spark, "customer_quantity_stream")
    jobs.run_join_stream(topic_log_stream(spark, base_dir, "cust_log"), topic_log_stream(spark, base_dir, "order_log"), out, ckpt)
    return jobs.join_table(spark, out)


def customer_quantity_stream_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every joined row and delete that the continuous join wrote, read back from its stored log."""
    out, ckpt = _dirs(spark, "customer_quantity_stream_changes")
    jobs.run_join_stream(topic_log_stream(spark, base_dir, "cust_log"), topic_log_stream(spark, base_dir, "order_log"), out, ckpt)
    return jobs.join_changes_log(spark, out)


def file_tumbling_retained_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-minute counts per user of the last seven days of event time; the stored table."""
    out, ckpt = _dirs(spark, "file_tumbling_retained_stream")
    jobs.run_tumbling_stream(topic_log_stream(spark, base_dir, "file_events"), out, ckpt, retention_ms=RETENTION_MS)
    return jobs.tumbling_table(spark, out, RETENTION_MS)


def file_tumbling_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-minute counts per user with a 24-hour lateness limit per source partition; the stored table."""
    out, ckpt = _dirs(spark, "file_tumbling_stream")
    jobs.run_tumbling_stream(topic_log_stream(spark, base_dir, "file_events"), out, ckpt)
    return jobs.tumbling_table(spark, out)


def file_hopping_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hopping counts with 30-minute grace and 7-day retention; the stored table."""
    out, ckpt = _dirs(spark, "file_hopping_stream")
    jobs.run_hopping_stream(topic_log_stream(spark, base_dir, "file_events"), out, ckpt)
    return jobs.hopping_table(spark, out)
