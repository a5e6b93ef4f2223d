"""How far events lag behind their arrival, from which to choose the grace period of windowed jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.instants import parse_zoned_datetime
from ..functions.transfers import transfer_facts
from ..operators.scan import Running, running
from ..session import use_utc
from ..sources.records import distinct_records, once_per_record, read_topic
from . import balances, files, requests

PERCENTS = (50, 95, 99)
# Span of lags, in microseconds, that one task orders at a time.
CHUNK_MICROS = 1 << 20
LAG_COLUMNS = ("value", "partition", "offset", "timestamp")


def lag_report(events: DataFrame, percents: tuple[int, ...] = PERCENTS, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Per topic and day of arrival: records, exact percentiles of their lag in microseconds, and the greatest lag.

    ``events`` has topic, timestamp (arrival) and event_time. A percentile is the least lag that at least so
    many percent of the records don't exceed. Records of equal lag are counted first, then a running count
    in chunks of lag tells each one's rank, so a busy day spreads over tasks and is never held in one place.
    """
    lag = F.unix_micros("timestamp") - F.unix_micros("event_time")
    counted = events.groupBy("topic", F.to_date("timestamp").alias("day"), lag.alias("lag")).agg(F.count(F.lit(1)).alias("n"))
    ranked = running(counted, keys=["topic", "day"], order=["lag"], chunk=F.floor(F.col("lag") / chunk_micros),
                     specs=[Running("sum", F.col("n"), "upto")])
    totals = ranked.groupBy("topic", "day").agg(F.max("upto").alias("records"), F.max("lag").alias("max_lag"))
    found = [F.min(F.when(F.col("upto") * 100 >= F.col("records") * p, F.col("lag"))).alias(f"p{p}") for p in percents]
    return ranked.join(totals, ["topic", "day"]).groupBy("topic", "day", "records", "max_lag").agg(*found).select(
        "topic", "day", "records", *[f"p{p}" for p in percents], "max_lag")


def event_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report for the transfers, file events and file requests with a readable time."""
    use_utc(spark)
    transfers = once_per_record(transfer_facts(read_topic(spark, base_dir, balances.TOPIC, LAG_COLUMNS)),
                                ["partition", "offset"], ["code", "time", "timestamp"])
    events = files.parse_file_events(read_topic(spark, base_dir, files.TOPIC, ["key", *LAG_COLUMNS]), (), ("timestamp",))
    asked = read_topic(spark, base_dir, requests.TOPIC, LAG_COLUMNS, schema=requests.REQUEST_RECORD).select(
        "partition", "offset", "timestamp", parse_zoned_datetime(F.col("value.timestamp")).alias("event_time"))
    timed = {balances.TOPIC: transfers.filter("code = 0").withColumnRenamed("time", "event_time"), files.TOPIC: events,
             requests.TOPIC: distinct_records(asked.filter(F.col("event_time").isNotNull()))}
    return lag_report(reduce(DataFrame.unionByName, [
        df.select(F.lit(topic).alias("topic"), "timestamp", "event_time") for topic, df in timed.items()]))


EVENT_LAG_REPORT_SQL = "WITH typed AS (" + " UNION ALL ".join(f"""
SELECT '{topic}' AS topic, r.timestamp::TIMESTAMP AS arrival, t.{time}::TIMESTAMP AS happened
FROM ({sql}) t JOIN (SELECT DISTINCT "partition", "offset", timestamp FROM {topic}) r ON r."partition" = t."partition" AND r."offset" = t."offset"
""" for topic, time, sql in [(balances.TOPIC, '"time"', balances.TRANSFER_PARSE_SQL), (files.TOPIC, "event_time", files.FILE_EVENT_PARSE_SQL),
                             (requests.TOPIC, "event_time", requests.FILE_REQUEST_TIMES_SQL)]) + """)
SELECT topic, CAST(arrival AS DATE) AS day, count(*) AS records, quantile_disc(lag, 0.5) AS p50, quantile_disc(lag, 0.95) AS p95,
       quantile_disc(lag, 0.99) AS p99, max(lag) AS max_lag
FROM (SELECT *, epoch_us(arrival) - epoch_us(happened) AS lag FROM typed) GROUP BY ALL
"""
