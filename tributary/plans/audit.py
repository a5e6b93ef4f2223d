"""Health report of stored topics: what each partition holds, and what is missing from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import use_utc
from ..sources.records import topic_path

TOPICS = ("fund_transfers", "color_votes", "text_lines", "net_configs", "cust_log", "order_log", "file_events", "file_requests")


def audit(records: DataFrame, topic: str) -> DataFrame:
    """Per partition: records, copies, null keys, tombstones, offset range and gaps, time range.

    Copies are first folded into their record by (partition, offset), so they count in ``copies`` alone.
    """
    one = records.select("partition", "offset", "timestamp", F.isnull("key").cast("long").alias("null_key"),
                         F.isnull("value").cast("long").alias("tombstone")).groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("rows"), *[F.max(c).alias(c) for c in ("timestamp", "null_key", "tombstone")])
    n = F.count(F.lit(1))
    return one.groupBy("partition").agg(
        n.alias("records"), (F.sum("rows") - n).alias("copies"), F.sum("null_key").alias("null_keys"), F.sum("tombstone").alias("tombstones"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), (F.max("offset") - F.min("offset") + 1 - n).alias("missing_offsets"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")).select(F.lit(topic).alias("topic"), "*")


def topic_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report over all topics of a folder of dumps."""
    use_utc(spark)
    return reduce(DataFrame.unionByName, [audit(spark.read.parquet(topic_path(base_dir, topic)), topic) for topic in TOPICS])


TOPIC_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{topic}' AS topic, "partition", count(*) AS records, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       count(*) FILTER (no_key) AS null_keys, count(*) FILTER (no_value) AS tombstones, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets, min(t) AS first_time, max(t) AS last_time
FROM (SELECT "partition", "offset", count(*) AS n, bool_or(key IS NULL) AS no_key, bool_or(value IS NULL) AS no_value, min(timestamp) AS t
      FROM {topic} GROUP BY ALL) GROUP BY "partition"
""" for topic in TOPICS)
