"""Appending literal rows to a keyed JSON log, as an INSERT into a declared stream does.

New records go to partition 0 with offsets counting up from one above that
partition's greatest offset, in the order given; repeated keys are kept, and
each value is the JSON object of the given fields in order without white
space. The insertion time becomes the broker timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_values import compact_json

FILE_EVENT_FIELDS = ("USERNAME", "FILENAME", "FILECOUNT", "ACCENTUATE")
LITERAL_SCHEMA = "key string, USERNAME string, FILENAME string, FILECOUNT bigint, ACCENTUATE string"


def inserted_records(log: DataFrame, literals: DataFrame, fields=FILE_EVENT_FIELDS, partition: int = 0) -> DataFrame:
    """One record per literal row, to follow the records of ``log``.

    ``literals`` holds ``key``, the value fields and ``seq`` (its 0-based
    place in the given list). The next offset is a scalar subquery over the
    log, so nothing passes through the driver.
    """
    next_offset = F.coalesce(
        log.filter(F.col("partition") == partition).select(F.max("offset")).scalar(), F.lit(-1)
    ) + F.lit(1)
    return literals.select(
        "key",
        compact_json(*[(f, F.col(f)) for f in fields]).alias("value"),
        F.lit(partition).alias("partition"),
        (next_offset + F.col("seq")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def literal_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Caller-given literal rows (key, USERNAME, FILENAME, FILECOUNT, ACCENTUATE) with their order."""
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], LITERAL_SCHEMA + ", seq long")


def insert_rows(spark: SparkSession, log_path: str, literals: DataFrame) -> None:
    """Append literal rows to a stream's storage, a folder of Parquet files of the record envelope."""
    inserted_records(spark.read.parquet(log_path), literals).write.mode("append").parquet(log_path)
