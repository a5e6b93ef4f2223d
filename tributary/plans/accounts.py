"""Nested account records from a file drop, flattened.

Each record holds a batch count and a five-field account record; the job
spreads the account fields into columns and copies every value as it is.
Rows have no identity, so exact repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..sources.avro import ACCOUNT_BATCH_SCHEMA, read_avro

ACCOUNT_FIELDS = ("date", "Account", "dateProcessed", "type", "Name")
# Spark form of the nested account schema.
ACCOUNT_BATCH_TYPE = StructType([
    StructField("count", LongType(), False),
    StructField("data", StructType([
        StructField("date", StringType(), False),
        StructField("Account", LongType(), False),
        StructField("dateProcessed", StringType(), False),
        StructField("type", StringType(), False),
        StructField("Name", StringType(), False),
    ]), False),
])


def flatten(batches: DataFrame) -> DataFrame:
    """count plus the account fields, values unchanged."""
    return batches.select(F.col("count").cast("long"), *[F.col(f"data.{f}").alias(f) for f in ACCOUNT_FIELDS])


def read_account_files(spark: SparkSession, path: str) -> DataFrame:
    """Account batches stored as Avro files, decoded with the nested account schema."""
    return read_avro(spark, path, ACCOUNT_BATCH_SCHEMA)


def account_batch_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested account records flattened into count and five account fields."""
    decoded = spark.read.schema(ACCOUNT_BATCH_TYPE).parquet(f"{base_dir.rstrip('/')}/account_batches.parquet")
    return flatten(decoded)


ACCOUNT_BATCH_FLATTEN_SQL = """
SELECT "count", data.date AS date, data.Account AS Account, data.dateProcessed AS dateProcessed,
       data.type AS type, data.Name AS Name
FROM account_batches
"""


def daily_batches(flat: DataFrame) -> DataFrame:
    """Per account and date the number of batches and the sum of their counts.

    A date is written yyyy-MM-dd or MM/dd/yyyy; rows without an account or a real date are left out.
    """
    text = F.col("date")
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    slashed = F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}\z"), F.try_to_timestamp(text, F.lit("MM/dd/yyyy")))
    dated = flat.select("Account", F.coalesce(iso, slashed).cast("date").alias("date"), "count")
    return dated.where("Account IS NOT NULL AND date IS NOT NULL").groupBy("Account", "date").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("count").alias("batch_total"))


def account_batch_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account batches per account and day."""
    return daily_batches(account_batch_flatten(spark, base_dir))


ACCOUNT_BATCH_DAILY_SQL = r"""
WITH d AS (
  SELECT data.Account AS Account, "count",
         CASE WHEN regexp_full_match(data.date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(data.date, '%Y-%m-%d')
              WHEN regexp_full_match(data.date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(data.date, '%m/%d/%Y') END::DATE AS date
  FROM account_batches)
SELECT Account, date, count(*) AS batches, CAST(sum("count") AS BIGINT) AS batch_total
FROM d WHERE Account IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""
