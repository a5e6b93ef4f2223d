"""File activity per user in event-time windows.

File events are JSON objects whose field names match regardless of case;
event time is the ACCENTUATE text read as 'yyyy-MM-dd HH:mm:ss' in UTC, and a
record whose event time is not exactly that is dropped. Counts are numbers
of records (not sums of FILECOUNT), per user or per row key, in 10-minute
tumbling windows or 30-second windows advancing every 10 seconds.

Late records: stream time is the greatest event time seen so far in the
record's source partition; a record counts in a window only while the
window's end plus the grace period is after its stream time. The stored
hopping table also forgets windows that start seven days or more before the
latest event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json_values as J
from ..functions.instants import parse_space_datetime
from ..operators.scan import Running, running
from ..operators.windows import accepted_by_grace, event_millis, hopping_windows, tumbling_start, with_stream_time
from ..session import use_utc
from ..sources.records import offset_chunk, once_per_record, read_topic

TOPIC = "file_events"
TUMBLE_MS = 10 * 60 * 1000
HOP_SIZE_MS = 30 * 1000
HOP_ADVANCE_MS = 10 * 1000
HOP_GRACE_MS = 30 * 60 * 1000
RETENTION_MS = 7 * 24 * 3600 * 1000
CHANGE_CHUNK_OFFSETS = 1 << 14
FIRST_CHANGES = 5


def read_file_events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, base_dir, TOPIC, ["key", "value", "partition", "offset"])


def parse_file_events(records: DataFrame, text: tuple[str, ...] = ("key", "username", "filename"), more: tuple[str, ...] = ()) -> DataFrame:
    """Typed file events, one per record: the ``text`` columns, filecount, event_time, and ``more`` (numbers or times of the record).

    The value is parsed once into a VARIANT and its entries listed once;
    fields are found in that list regardless of case. Copies collapse in a
    hash aggregate on the record id, and the kept-record tests read
    aggregated columns, so no filter drags the parse into the scan.
    ``has_username`` marks records with a username for the per-user jobs.
    """
    live = records.filter(F.col("value").isNotNull()).withColumn("_v", J.parse(F.col("value")))
    entries = live.withColumns({
        "_e": J.object_entries(F.col("_v")),
        "_obj": J.is_object(F.col("_v")),
    })

    def pick(name):
        return J.entry_any_case(F.col("_e"), name)

    typed = entries.select(
        "partition", "offset", "key", *more,
        J.as_text(pick("USERNAME")).alias("username"),
        J.as_text(pick("FILENAME")).alias("filename"),
        J.integer_or_null(pick("FILECOUNT")).alias("filecount"),
        F.when(F.col("_obj"), parse_space_datetime(J.text_or_null(pick("ACCENTUATE")))).alias("event_time"),
    )
    typed = typed.withColumn("has_username", F.col("username").isNotNull())
    once = once_per_record(typed, ["partition", "offset", *text],
                           ["filecount", "event_time", "has_username", *more])
    return once.filter(F.col("event_time").isNotNull())


def user_events(typed: DataFrame) -> DataFrame:
    """Events with a username, with event time in epoch milliseconds."""
    return typed.filter(F.col("has_username")).select(
        "partition", "offset", "username", "event_time", event_millis(F.col("event_time")).alias("event_ms"))


def tumbling_counts(events: DataFrame, group: str, size_ms: int = TUMBLE_MS) -> DataFrame:
    """Records per group per tumbling window: group, ws, we, filecounts."""
    ws = tumbling_start(F.col("event_ms"), size_ms)
    return (events.filter(F.col(group).isNotNull())
            .groupBy(group, ws.alias("ws"))
            .agg(F.count(F.lit(1)).alias("filecounts"))
            .select(group, "ws", (F.col("ws") + F.lit(size_ms)).alias("we"), "filecounts"))


def tumbling_changes(events: DataFrame, group: str, size_ms: int = TUMBLE_MS,
                     chunk_offsets: int = CHANGE_CHUNK_OFFSETS) -> DataFrame:
    """Per record, its window's count so far in arrival order."""
    e = events.filter(F.col(group).isNotNull()).withColumn("ws", tumbling_start(F.col("event_ms"), size_ms))
    r = running(e, keys=[group, "ws"], order=["offset", "partition"], chunk=offset_chunk(chunk_offsets),
                specs=[Running("count", None, "filecounts")])
    return r.select("partition", "offset", group, "ws", (F.col("ws") + F.lit(size_ms)).alias("we"), "filecounts")


def first_tumbling_changes(events: DataFrame, group: str, n: int = FIRST_CHANGES,
                           size_ms: int = TUMBLE_MS) -> DataFrame:
    """The first ``n`` changes of a tumbling table in arrival order.

    A change's count only depends on earlier records, so the first ``n``
    changes come from the first ``n`` records alone: a top-n over the log,
    then counts among those rows.
    """
    first = events.filter(F.col(group).isNotNull()).orderBy("offset", "partition").limit(n)
    return tumbling_changes(first, group, size_ms)


def grace_windows(user_ev: DataFrame, grace_ms: int = HOP_GRACE_MS, size_ms: int = HOP_SIZE_MS,
                  advance_ms: int = HOP_ADVANCE_MS, reached: DataFrame | None = None) -> DataFrame:
    """Each event with its hopping windows, each marked counted or not under the grace rule.

    ``reached`` (partition, stream_ms) is the stream time that earlier input left, if any.
    """
    timed = with_stream_time(user_ev)
    if reached is not None:
        earlier = reached.withColumnRenamed("stream_ms", "reached_ms")
        timed = timed.join(earlier, "partition", "left").withColumn("stream_ms", F.greatest("stream_ms", "reached_ms"))
    w = F.explode(hopping_windows(F.col("event_ms"), size_ms, advance_ms))
    return timed.select("*", w.alias("w")).select(
        "partition", "offset", "username", "event_time", "event_ms", "stream_ms", "w.ws", "w.we",
        accepted_by_grace(F.col("w.we"), F.col("stream_ms"), grace_ms).alias("counted"),
    )


def hopping_counts(windows: DataFrame) -> DataFrame:
    """Counted records per username and hopping window."""
    return (windows.filter("counted").groupBy("username", "ws", "we")
            .agg(F.count(F.lit(1)).alias("filecounts")).select("username", "ws", "we", "filecounts"))


def lateness(user_ev: DataFrame, grace_ms: int = HOP_GRACE_MS) -> DataFrame:
    """How many of each record's hopping windows accept it under the grace rule."""
    timed = with_stream_time(user_ev)
    wins = hopping_windows(F.col("event_ms"), HOP_SIZE_MS, HOP_ADVANCE_MS)
    accepted = F.size(F.filter(wins, lambda x: accepted_by_grace(x["we"], F.col("stream_ms"), grace_ms)))
    return timed.select("partition", "offset", "username", "event_time", accepted.cast("int").alias("windows"))


def retained(table: DataFrame, retention_ms: int = RETENTION_MS) -> DataFrame:
    """Rows whose window starts after the latest event time minus the retention period.

    The latest event always counts, so the last window starts less than one advance before it. Windows
    start at whole advances and the period is a multiple of them, so that start gives the same rows,
    and the events need not be read again.
    """
    latest = table.select(F.max("ws")).scalar()
    return table.filter(F.col("ws") > latest - F.lit(retention_ms))


def hopping_changes_of(windows: DataFrame, chunk_offsets: int = CHANGE_CHUNK_OFFSETS) -> DataFrame:
    """Per counted (record, window), the window's count so far in arrival order."""
    r = running(windows.filter("counted"), keys=["username", "ws"], order=["offset", "partition"],
                chunk=offset_chunk(chunk_offsets), specs=[Running("count", None, "filecounts")])
    return r.select("partition", "offset", "username", "ws", "we", "filecounts")


# Queries over a folder of topic dumps ---------------------------------------------------------


def _user_events(spark, base_dir):
    return user_events(parse_file_events(read_file_events(spark, base_dir), ("username",)))


def _key_events(spark, base_dir):
    typed = parse_file_events(read_file_events(spark, base_dir), ("key",))
    return typed.select("partition", "offset", "key", event_millis(F.col("event_time")).alias("event_ms"))


# Name under which the typed file activity stream is registered for SQL.
FILES_VIEW = "files"


def file_event_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The declared file activity stream, typed, with event time from text; registered as ``files``."""
    typed = parse_file_events(read_file_events(spark, base_dir)).drop("has_username")
    typed.createOrReplaceTempView(FILES_VIEW)
    return typed


def file_tumbling_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per user per 10-minute tumbling window."""
    return tumbling_counts(_user_events(spark, base_dir), "username")


def file_tumbling_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per row key per 10-minute tumbling window."""
    return tumbling_counts(_key_events(spark, base_dir), "key")


def file_tumbling_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of the per-user tumbling table."""
    return tumbling_changes(_user_events(spark, base_dir), "username")


def file_tumbling_first_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five changes of the per-user tumbling table."""
    return first_tumbling_changes(_user_events(spark, base_dir), "username")


def file_tumbling_key_first_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five changes of the per-key tumbling table."""
    return first_tumbling_changes(_key_events(spark, base_dir), "key")


def file_hopping_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per user per hopping window, late records counted only within grace."""
    return hopping_counts(grace_windows(_user_events(spark, base_dir)))


def file_event_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record, how many of its three hopping windows accept it."""
    return lateness(_user_events(spark, base_dir))


def file_hopping_retained(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hopping table after seven-day retention."""
    return retained(file_hopping_by_user(spark, base_dir))


def file_hopping_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of the per-user hopping table."""
    return hopping_changes_of(grace_windows(_user_events(spark, base_dir)))


def run_windowed_jobs(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Batch entry point: store the windowed tables apart from their input.

    The hopping table is partitioned by window date, so retention drops
    whole date folders and readers prune them.
    """
    ev = _user_events(spark, input_dir)
    tumbling_counts(ev, "username").write.mode("overwrite").parquet(f"{output_dir}/file_tumbling_by_user")
    hop = retained(hopping_counts(grace_windows(ev)))
    (hop.withColumn("window_date", F.to_date(F.timestamp_millis(F.col("ws"))))
        .write.mode("overwrite").partitionBy("window_date").parquet(f"{output_dir}/file_hopping_retained"))


# DuckDB statements that state the same results over the raw topic tables -------------------

_FILE_EVENTS_SQL = r"""
WITH r AS (SELECT DISTINCT "partition", "offset", key, value FROM file_events WHERE value IS NOT NULL),
j AS (SELECT *, try_cast(value AS JSON) AS j FROM r),
k AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) END AS ks FROM j),
n AS (
  SELECT *,
    list_filter(ks, lambda x: lower(x) = 'username')[1] AS k_user,
    list_filter(ks, lambda x: lower(x) = 'filename')[1] AS k_file,
    list_filter(ks, lambda x: lower(x) = 'filecount')[1] AS k_count,
    list_filter(ks, lambda x: lower(x) = 'accentuate')[1] AS k_time
  FROM k),
v AS (
  SELECT "partition", "offset", key,
    json_extract_string(j, '$."' || k_user || '"') AS username,
    json_extract_string(j, '$."' || k_file || '"') AS filename,
    CASE WHEN json_type(j, '$."' || k_count || '"') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract_string(j, '$."' || k_count || '"') AS BIGINT) END AS filecount,
    CASE WHEN json_type(j, '$."' || k_time || '"') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(j, '$."' || k_time || '"'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(json_extract_string(j, '$."' || k_time || '"'), '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM n WHERE k_time IS NOT NULL),
typed AS (SELECT * FROM v WHERE event_time IS NOT NULL),
ue AS (SELECT "partition", "offset", username, event_time, epoch_us(event_time) // 1000 AS ms FROM typed WHERE username IS NOT NULL),
st AS (SELECT *, max(ms) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms FROM ue),
hw AS (
  SELECT st.*, (ms // 10000) * 10000 - k * 10000 AS ws, (ms // 10000) * 10000 - k * 10000 + 30000 AS we
  FROM st, range(0, 3) t(k)),
hc AS (SELECT * FROM hw WHERE we + 1800000 > stream_ms)
"""

FILE_EVENT_PARSE_SQL = _FILE_EVENTS_SQL + 'SELECT "partition", "offset", key, username, filename, filecount, event_time FROM typed'

FILE_TUMBLING_BY_USER_SQL = _FILE_EVENTS_SQL + """
SELECT username, (ms // 600000) * 600000 AS ws, (ms // 600000) * 600000 + 600000 AS we, count(*) AS filecounts
FROM ue GROUP BY ALL
"""

FILE_TUMBLING_BY_KEY_SQL = _FILE_EVENTS_SQL + """
SELECT key, (epoch_us(event_time) // 600000000) * 600000 AS ws, (epoch_us(event_time) // 600000000) * 600000 + 600000 AS we,
       count(*) AS filecounts
FROM typed WHERE key IS NOT NULL GROUP BY ALL
"""

FILE_TUMBLING_CHANGES_SQL = _FILE_EVENTS_SQL + """
SELECT "partition", "offset", username, (ms // 600000) * 600000 AS ws, (ms // 600000) * 600000 + 600000 AS we,
  count(*) OVER (PARTITION BY username, ms // 600000 ORDER BY "offset", "partition"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filecounts
FROM ue
"""

FILE_TUMBLING_FIRST_CHANGES_SQL = _FILE_EVENTS_SQL + """
, c AS (
  SELECT "partition", "offset", username, (ms // 600000) * 600000 AS ws, (ms // 600000) * 600000 + 600000 AS we,
    count(*) OVER (PARTITION BY username, ms // 600000 ORDER BY "offset", "partition"
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filecounts
  FROM ue)
SELECT * FROM c ORDER BY "offset", "partition" LIMIT 5
"""

FILE_TUMBLING_KEY_FIRST_CHANGES_SQL = _FILE_EVENTS_SQL + """
, c AS (
  SELECT "partition", "offset", key, (epoch_us(event_time) // 600000000) * 600000 AS ws,
    (epoch_us(event_time) // 600000000) * 600000 + 600000 AS we,
    count(*) OVER (PARTITION BY key, epoch_us(event_time) // 600000000 ORDER BY "offset", "partition"
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filecounts
  FROM typed WHERE key IS NOT NULL)
SELECT * FROM c ORDER BY "offset", "partition" LIMIT 5
"""

FILE_HOPPING_BY_USER_SQL = _FILE_EVENTS_SQL + "SELECT username, ws, we, count(*) AS filecounts FROM hc GROUP BY ALL"

FILE_EVENT_LATENESS_SQL = _FILE_EVENTS_SQL + """
SELECT "partition", "offset", username, event_time, CAST(count(*) FILTER (WHERE we + 1800000 > stream_ms) AS INTEGER) AS windows
FROM hw GROUP BY ALL
"""

FILE_HOPPING_RETAINED_SQL = _FILE_EVENTS_SQL + """
SELECT username, ws, we, count(*) AS filecounts FROM hc
WHERE ws > (SELECT max(ms) FROM ue) - 604800000 GROUP BY ALL
"""

FILE_HOPPING_CHANGES_SQL = _FILE_EVENTS_SQL + """
SELECT "partition", "offset", username, ws, we,
  count(*) OVER (PARTITION BY username, ws ORDER BY "offset", "partition" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filecounts
FROM hc
"""

FILE_TUMBLING_RETAINED_STREAM_SQL = _FILE_EVENTS_SQL + """
SELECT username, (ms // 600000) * 600000 AS ws, (ms // 600000) * 600000 + 600000 AS we, count(*) AS filecounts
FROM st WHERE (ms // 600000) * 600000 + 600000 + 86400000 > stream_ms
  AND (ms // 600000) * 600000 > (SELECT max(ms) FROM ue) - 604800000 GROUP BY ALL
"""

FILE_TUMBLING_STREAM_SQL = _FILE_EVENTS_SQL + """
SELECT username, (ms // 600000) * 600000 AS ws, (ms // 600000) * 600000 + 600000 AS we, count(*) AS filecounts
FROM st WHERE (ms // 600000) * 600000 + 600000 + 86400000 > stream_ms GROUP BY ALL
"""
