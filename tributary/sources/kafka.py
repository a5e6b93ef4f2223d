"""Topic logs read straight from Kafka, in the same envelope as the stored dumps.

Needs the spark-sql-kafka connector on the classpath (not part of the tests).
Values are cast to text for JSON topics; Avro topics keep the bytes for
``from_avro``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_records(spark: SparkSession, servers: str, topic: str, streaming: bool = True,
                  starting_offsets: str = "earliest", text_values: bool = True, **options) -> DataFrame:
    """``key, value, partition, offset, timestamp`` from a Kafka topic, from the earliest offset by default."""
    reader = spark.readStream if streaming else spark.read
    r = (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
         .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        r = r.option(k, v)
    raw = r.load()
    value = F.col("value").cast("string") if text_values else F.col("value")
    return raw.select(F.col("key").cast("string").alias("key"), value.alias("value"), "partition", "offset", "timestamp")


def to_kafka_messages(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Rows shaped for Kafka's sink: text key and value columns."""
    return df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))
