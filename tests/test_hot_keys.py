"""A key holding most of the log is spread over many tasks and still folded exactly."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.operators.scan import Running, running
from tributary.sources.records import offset_chunk


def test_hot_key_spreads_over_chunks(spark):
    # A made-up log: half the records belong to one account, over 4 source partitions.
    n = 20000
    df = spark.range(n).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string")))
        .alias("key"),
        (F.col("id") % 4).cast("int").alias("partition"),
        (F.col("id") / 4).cast("long").alias("offset"),
        (F.col("id") % 11 - 5).alias("amount"),
    )
    chunk = 256
    r = running(df, ["key"], ["offset", "partition"], offset_chunk(chunk),
                [Running("sum", F.col("amount"), "balance"), Running("count", None, "n")])
    w = Window.partitionBy("key").orderBy("offset", "partition")
    plain = df.select("key", "offset", "partition", F.sum("amount").over(w).alias("balance"),
                      F.count(F.lit(1)).over(w).alias("n"))
    assert r.select("key", "offset", "partition", "balance", "n").exceptAll(plain).count() == 0
    assert plain.exceptAll(r.select("key", "offset", "partition", "balance", "n")).count() == 0
    per_chunk = df.filter("key = 'hot'").groupBy(offset_chunk(chunk).alias("c")).count()
    assert per_chunk.count() == (n // 4) // chunk + 1
    assert per_chunk.agg(F.max("count")).first()[0] <= chunk * 4
