"""Topic logs stored as tables of records.

A record is one row ``key, value, partition, offset, timestamp``. The pair
(partition, offset) names a record; a dump may hold a record more than once as
an exact copy, and such copies count once. Arrival order is offset, then
partition. Row order in storage means nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..streaming.copies import first_arrivals

RECORD_ID = ("partition", "offset")
# Records whose ids are broadcast at most.
BROADCAST_RECORDS = 1_000_000
ENVELOPE = ("key", "value", "partition", "offset", "timestamp")


def topic_path(base_dir: str, topic: str) -> str:
    """Location of one topic's dump inside a folder of dumps."""
    return f"{base_dir.rstrip('/')}/{topic}.parquet"


def envelope_schema(value_type: str) -> str:
    """The record envelope with the given value type (DDL)."""
    return f"key string, value {value_type}, partition int, offset bigint, timestamp timestamp"


def read_topic(spark: SparkSession, base_dir: str, topic: str, columns=None, schema: str | None = None) -> DataFrame:
    """Read a topic dump, keeping only ``columns`` so the scan prunes the rest.

    With ``schema`` the records are decoded under that declared schema
    rather than whatever the files carry.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(topic_path(base_dir, topic))
    if columns:
        df = df.select(*columns)
    return df


def arrival_struct(*extra: str) -> Column:
    """Arrival order as one comparable struct (for ``max_by`` and friends)."""
    return F.struct(F.col("offset"), F.col("partition"), *[F.col(c) for c in extra])


def distinct_records(df: DataFrame, log: tuple[str, ...] = ("partition",)) -> DataFrame:
    """One row per record: drop exact copies of a (partition, offset); ``log`` may tell several topics apart.

    Copies are identical in every column, so any per-row projection of them
    is identical too, and a plain ``distinct`` over a projection that keeps
    the record id removes exactly the copies. That runs as a hash aggregate
    combined map-side (``dropDuplicates`` would keep text columns through a
    sort-based aggregate), and the shuffle is hashed on whole rows, which
    spreads evenly whatever the key skew. Project and filter first: it
    shrinks what is shuffled. On a stream, bitmaps of the offsets seen
    recognise a copy whenever it arrives.
    """
    missing = [c for c in (*log, "offset") if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    return first_arrivals(df, log) if df.isStreaming else df.distinct()


def once_per_record(df: DataFrame, group_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per record, keeping ``group_cols`` and ``value_cols``.

    In batch this is a hash aggregate grouped by the record id and
    ``group_cols`` (text columns go here), taking ``max`` of the fixed-width
    ``value_cols``; copies are identical, so ``max`` is the value. Filters on
    its value columns stay above the aggregate, so expensive per-row parsing
    below it is never copied into a pushed-down filter. On a stream it is
    ``first_arrivals``.
    """
    if df.isStreaming:
        return first_arrivals(df.select(*group_cols, *value_cols))
    return df.groupBy(*group_cols).agg(*[F.max(c).alias(c) for c in value_cols])


def repeated_records(df: DataFrame) -> DataFrame:
    """partition, offset and ``copies`` of the records stored more than once; only ids are shuffled for it.

    Such records are few as a rule. The table is then broadcast, and joined as Spark sees fit otherwise.
    """
    found = df.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return F.broadcast(found) if found.limit(BROADCAST_RECORDS + 1).count() <= BROADCAST_RECORDS else found


def offset_chunk(size: int, offset: str = "offset") -> Column:
    """Bucket of ``size`` consecutive offsets; buckets follow arrival order."""
    return F.floor(F.col(offset) / F.lit(size)).cast("long")


def time_chunk(ts: Column, micros: int) -> Column:
    """Bucket of event or broker time, ``micros`` long; buckets follow time order."""
    return F.floor(F.unix_micros(ts) / F.lit(micros)).cast("long")


def save_bucketed_log(df: DataFrame, table: str, buckets: int) -> None:
    """Store a log as a catalog table bucketed and sorted by record id.

    Every copy of a record lands in the same bucket, so copy removal over
    ``spark.table(table)`` needs no shuffle; pass that table to the jobs'
    DataFrame functions in place of a dump.
    """
    df.write.bucketBy(buckets, *RECORD_ID).sortBy(*RECORD_ID).saveAsTable(table)
