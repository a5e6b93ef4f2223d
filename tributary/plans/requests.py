"""The declared file request stream: Avro records with zoned text event time.

Event time is 'yyyy-MM-ddTHH:mm:ss' followed by a zone written Z, +HH, -HH,
+HHmm or -HHmm, converted to UTC; a record whose time does not fully match
is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.instants import floor_millis, parse_zoned_datetime
from ..operators.windows import tumbling_start
from ..session import use_utc
from ..sources.avro import FILE_REQUEST_SCHEMA, read_avro
from ..sources.records import distinct_records, envelope_schema, read_topic

TOPIC = "file_requests"
# Declared record schema of the request topic.
REQUEST_RECORD = envelope_schema("struct<startime: string, filename: string, timestamp: string>")


def typed_requests(records: DataFrame) -> DataFrame:
    live = records.filter(F.col("value").isNotNull())
    typed = live.select(
        "partition", "offset", F.col("value.startime").alias("startime"), F.col("value.filename").alias("filename"),
        parse_zoned_datetime(F.col("value.timestamp")).alias("event_time"),
    ).filter(F.col("event_time").isNotNull())
    return distinct_records(typed)


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Request records stored as Avro files, read with the request schema."""
    return read_avro(spark, path, FILE_REQUEST_SCHEMA)


# Name under which the typed request stream is registered for SQL.
REQUESTS_VIEW = "userfiles"


def file_request_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed file requests with event time parsed from the zoned timestamp; registered as ``userfiles``."""
    use_utc(spark)
    typed = typed_requests(read_topic(spark, base_dir, TOPIC, ["value", "partition", "offset"], schema=REQUEST_RECORD))
    typed.createOrReplaceTempView(REQUESTS_VIEW)
    return typed


FILE_REQUEST_TIMES_SQL = r"""
WITH r AS (SELECT DISTINCT "partition", "offset", value FROM file_requests WHERE value IS NOT NULL),
t AS (SELECT *, value.timestamp AS ts FROM r),
z AS (
  SELECT *, try_strptime(substr(ts, 1, 19), '%Y-%m-%dT%H:%M:%S') AS base, substr(ts, 20) AS zone FROM t
  WHERE regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)')),
o AS (
  SELECT *, CASE WHEN zone = 'Z' THEN 0
                 ELSE (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
                      * (CAST(zone[2:3] AS INTEGER) * 60 + CASE WHEN length(zone) = 5 THEN CAST(zone[4:5] AS INTEGER) ELSE 0 END)
            END AS off_min
  FROM z WHERE base IS NOT NULL)
SELECT "partition", "offset", value.startime AS startime, value.filename AS filename,
       base - to_minutes(off_min) AS event_time
FROM o
"""

WINDOW_MS = 10 * 60 * 1000


def requests_per_window(typed: DataFrame) -> DataFrame:
    """Requests per 10-minute window of event time, bounds in epoch milliseconds."""
    start = tumbling_start(floor_millis(F.col("event_time")), WINDOW_MS)
    counts = typed.select(start.alias("ws")).groupBy("ws").agg(F.count(F.lit(1)).alias("requests"))
    return counts.select("ws", (F.col("ws") + WINDOW_MS).alias("we"), "requests")


def file_requests_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """File requests per 10-minute window of the time they name, whatever zone it is written in."""
    return requests_per_window(file_request_times(spark, base_dir))


FILE_REQUESTS_PER_WINDOW_SQL = f"""
WITH t AS ({FILE_REQUEST_TIMES_SQL}), w AS (SELECT epoch_ms(event_time) // 600000 * 600000 AS ws FROM t)
SELECT ws, ws + 600000 AS we, count(*) AS requests FROM w GROUP BY ws
"""
