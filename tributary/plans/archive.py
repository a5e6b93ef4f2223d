"""Archive of stored topics: each record once, under its topic and the day it arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..operators.tables import read_if_there
from ..session import new_work_dir, use_utc
from ..sources.records import RECORD_ID, topic_path
from .audit import TOPICS


def archived(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The archived records of one topic with their ``day``; ``schema`` is that of the records."""
    return read_if_there(spark, path, StructType([*schema.fields, StructField("day", DateType())]))


def archive_topic(records: DataFrame, path: str) -> None:
    """Append the records that the archive under ``path`` lacks, each once, in a folder per day.

    What is there already is told by record id, so a run that is repeated adds nothing, and one that broke off
    is completed by the next. Only the ids of days that the input has are read for it. One
    exchange by record id serves both the removal of copies and the comparison; files are then sized by
    Spark's rebalancing, which splits a day with many records and joins small ones. One run writes at a time.
    """
    spark = records.sparkSession
    dated = records.withColumn("day", F.to_date("timestamp"))
    days = [r["day"] for r in dated.select("day").distinct().collect()]
    known = archived(spark, path, records.schema).filter(F.col("day").isin(days)).select(*RECORD_ID)
    new = dated.dropDuplicates(list(RECORD_ID)).join(known, list(RECORD_ID), "left_anti").select(*records.columns, "day")
    new.hint("rebalance", "day").write.partitionBy("day").mode("append").parquet(path)


def archive_report(spark: SparkSession, archive_dir: str, schemas: dict[str, StructType]) -> DataFrame:
    """Records and distinct keys per topic and day, counted from the archive as stored."""
    counts = []
    for topic, schema in schemas.items():
        per_key = archived(spark, f"{archive_dir}/{topic}", schema).groupBy("day", "key").agg(F.count(F.lit(1)).alias("n"))
        counts.append(per_key.groupBy("day").agg(F.sum("n").alias("records"), F.count("key").alias("keys")).select(F.lit(topic).alias("topic"), "*"))
    return reduce(DataFrame.unionByName, counts)


def run_archive_job(spark: SparkSession, input_dir: str, archive_dir: str) -> DataFrame:
    """Add a folder of topic dumps to an archive, and report what the archive holds of these topics."""
    use_utc(spark)
    logs = {topic: spark.read.parquet(topic_path(input_dir, topic)) for topic in TOPICS}
    for topic, records in logs.items():
        archive_topic(records, f"{archive_dir}/{topic}")
    return archive_report(spark, archive_dir, {topic: records.schema for topic, records in logs.items()})


def topic_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """All topics archived in a fresh folder under the checkpoint root, and what it then holds."""
    return run_archive_job(spark, base_dir, new_work_dir(spark, "topic_archive"))


TOPIC_ARCHIVE_SQL = " UNION ALL ".join(f"""
SELECT '{topic}' AS topic, CAST(timestamp AS DATE) AS day, count(*) AS records, count(DISTINCT key) AS keys
FROM (SELECT DISTINCT "partition", "offset", timestamp, key FROM {topic}) GROUP BY day
""" for topic in TOPICS)
