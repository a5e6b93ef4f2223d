"""Stretches of file activity per user, separated by idle time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scan import Running, running
from ..sources.records import time_chunk
from .files import FILE_EVENT_PARSE_SQL, parse_file_events, read_file_events

IDLE_SECONDS = 30 * 60
# Event-time span of one chunk of a user's history (six hours, in microseconds).
CHUNK_MICROS = 6 * 3_600_000_000


def sessions(events: DataFrame, idle_seconds: int = IDLE_SECONDS, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Sessions of each username: first and last event time, number of events and of distinct filenames.

    An event ``idle_seconds`` or more after the one before it begins a session. Events of the same
    user, moment and file are counted first, and a user's history is scanned in time chunks, so a busy
    user and a session of any length spread over tasks.
    """
    moments = events.filter(F.col("username").isNotNull()).groupBy("username", "event_time", "filename").agg(F.count(F.lit(1)).alias("n"))
    scan = {"keys": ["username"], "order": ["event_time", "filename"], "chunk": time_chunk(F.col("event_time"), chunk_micros)}
    timed = running(moments, **scan, specs=[Running("last", F.col("event_time"), "before", inclusive=False)])
    idle = F.unix_micros("event_time") - F.unix_micros("before")
    begun = F.when(F.isnull("before") | (idle >= idle_seconds * 1_000_000), F.col("event_time"))
    placed = running(timed.withColumn("begun", begun).drop("before"), **scan, specs=[Running("last", F.col("begun"), "session_start")])
    per_file = placed.groupBy("username", "session_start", "filename").agg(F.max("event_time").alias("last"), F.sum("n").alias("n"))
    return per_file.groupBy("username", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("events"), F.count("filename").alias("files"))


def file_user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """File activity per user as sessions separated by 30 or more idle minutes."""
    return sessions(parse_file_events(read_file_events(spark, base_dir), ("username", "filename")))


FILE_USER_SESSIONS_SQL = f"""
WITH e AS (SELECT username, filename, event_time AS t FROM ({FILE_EVENT_PARSE_SQL}) WHERE username IS NOT NULL),
b AS (SELECT *, coalesce(epoch_ms(t) - epoch_ms(lag(t) OVER (PARTITION BY username ORDER BY t)) >= 1800000, true) AS begins FROM e),
s AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY username ORDER BY t) AS nr FROM b)
SELECT username, min(t) AS session_start, max(t) AS session_end, count(*) AS events, count(DISTINCT filename) AS files
FROM s GROUP BY username, nr
"""
