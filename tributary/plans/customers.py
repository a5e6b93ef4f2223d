"""Customer and order tables from their upsert logs, and their join.

Both logs are keyed by the customer row key (exact text). A record upserts
its key; a tombstone (null value) deletes it. The declared tables keep the
latest record per key in arrival order. The join of the two changing tables
merges both logs by broker time (customer records first on ties, then
offset, then partition); a key joins while both sides hold a value, and a
change stream shows each joined row and each delete of a matched key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scan import Running, running
from ..operators.tables import PartedTable, apply_batch, key_bucket, latest_by_key, live_table
from ..session import new_work_dir, use_utc
from ..sources.records import arrival_struct, distinct_records, envelope_schema, read_topic, time_chunk

CUSTOMERS = "cust_log"
ORDERS = "order_log"
CUSTOMER_FIELDS = ["ID", "CUST_NAME"]
ORDER_FIELDS = ["ID", "ORDERQUANT"]
CUSTOMER_SCHEMA = "key string, ID bigint, CUST_NAME string"
# Declared record schemas of the two upsert logs.
CUSTOMER_RECORD = envelope_schema("struct<ID: bigint, CUST_NAME: string>")
ORDER_RECORD = envelope_schema("struct<ID: bigint, ORDERQUANT: bigint>")
# Broker-time span of one chunk of the join's change scan (one hour, in microseconds).
CHANGE_CHUNK_MICROS = 3_600_000_000
MERGE_ORDER = ["timestamp", "source_rank", "offset", "partition"]
# Number of consecutive offset ranges the customer log is merged in.
MERGE_BATCHES = 4
# Buckets of the merged table; a batch rewrites those that hold its keys.
MERGE_BUCKETS = 64


def read_log(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """One of the two logs, decoded under its declared record schema."""
    use_utc(spark)
    schema = CUSTOMER_RECORD if topic == CUSTOMERS else ORDER_RECORD
    return read_topic(spark, base_dir, topic, ["key", "value", "partition", "offset", "timestamp"], schema=schema)


def declared_table(records: DataFrame, fields: list[str]) -> DataFrame:
    """The table a log declares: latest record per key by arrival order, deletes applied."""
    return live_table(latest_by_key(records, "key", "value", arrival_struct()), "key", fields)


def table_changes(records: DataFrame, fields: list[str]) -> DataFrame:
    """Every keyed record as an upsert or delete of its key."""
    keyed = distinct_records(records.filter(F.col("key").isNotNull()))
    return keyed.select(
        "partition", "offset", "key", *[F.col(f"value.{f}").alias(f) for f in fields],
        F.col("value").isNull().alias("is_delete"),
    )


def joined_table(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Current inner join on key; each side's latest record in merge order.

    Both sides are aggregated by key, so the join reuses that partitioning
    and adds no shuffle of its own.
    """
    order = F.struct("timestamp", "offset", "partition")
    c = live_table(latest_by_key(customers, "key", "value", order), "key", CUSTOMER_FIELDS)
    o = live_table(latest_by_key(orders, "key", "value", order), "key", ORDER_FIELDS)
    return c.join(o.select("key", "ORDERQUANT"), on="key", how="inner").select("key", "ID", "CUST_NAME", "ORDERQUANT")


def merged_logs(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Keyed records of both logs, each once; ``c`` or ``o`` holds the value, or that it was deleted."""
    def side(records, source, rank, fields):
        return records.filter(F.col("key").isNotNull()).select(
            F.lit(source).alias("source"), F.lit(rank).alias("source_rank"), "partition", "offset", "timestamp", "key",
            F.col("value").isNull().alias("deleted"), *[F.col(f"value.{f}").alias(f) for f in fields])

    both = side(customers, CUSTOMERS, 0, CUSTOMER_FIELDS).unionByName(side(orders, ORDERS, 1, ORDER_FIELDS), allowMissingColumns=True)
    return distinct_records(both, ("source_rank", "partition")).select(
        "source", "source_rank", "partition", "offset", "timestamp", "key",
        F.when(F.col("source_rank") == 0, F.struct("deleted", *CUSTOMER_FIELDS)).alias("c"),
        F.when(F.col("source_rank") == 1, F.struct("deleted", *ORDER_FIELDS)).alias("o"))


def _changes(merged: DataFrame, order: list[str], chunk: Column) -> DataFrame:
    r = running(
        merged, keys=["key"], order=order, chunk=chunk,
        specs=[
            Running("last", F.col("c"), "c_now"), Running("last", F.col("o"), "o_now"),
            Running("last", F.col("c"), "c_before", inclusive=False),
            Running("last", F.col("o"), "o_before", inclusive=False),
        ],
    )

    def live(s):
        return F.col(s).isNotNull() & ~F.col(f"{s}.deleted")

    both_now = live("c_now") & live("o_now")
    both_before = live("c_before") & live("o_before")
    out = r.filter((both_now | both_before) & F.col("source").isNotNull())
    return out.select(
        *MERGE_ORDER[:2], "source", "partition", "offset", "key",
        F.when(both_now, F.col("c_now.ID")).alias("ID"),
        F.when(both_now, F.col("c_now.CUST_NAME")).alias("CUST_NAME"),
        F.when(both_now, F.col("o_now.ORDERQUANT")).alias("ORDERQUANT"),
        (~both_now).alias("is_delete"),
    )


def join_changes(customers: DataFrame, orders: DataFrame, chunk_micros: int = CHANGE_CHUNK_MICROS) -> DataFrame:
    """Change stream of the join, with the merge-order columns kept for sorting."""
    return _changes(merged_logs(customers, orders), MERGE_ORDER, time_chunk(F.col("timestamp"), chunk_micros))


def first_join_changes(customers: DataFrame, orders: DataFrame, n: int, micros: int = CHANGE_CHUNK_MICROS) -> DataFrame:
    """The first ``n`` changes of the join in merge order, from as short a beginning of both logs as has them.

    Changes only depend on earlier records. The first ``micros`` of broker time are tried, then ever
    longer beginnings; the time filter reaches the scan.
    """
    times = customers.select("timestamp").unionByName(orders.select("timestamp"))
    first, last = times.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    upto = (first or 0) + micros
    while True:
        begun = [side.filter(F.col("timestamp") < F.timestamp_micros(F.lit(upto))) for side in (customers, orders)]
        changes = join_changes(*begun)
        if last is None or upto > last or changes.limit(n).count() == n:
            return changes.orderBy(*MERGE_ORDER).limit(n)
        micros *= 4
        upto += micros


def _behind(before: DataFrame, merged: DataFrame) -> DataFrame:
    """Earlier values (key, c, o) put in front of newer records; ``fresh`` marks those."""
    return merged.withColumn("fresh", F.lit(1)).unionByName(before.withColumn("fresh", F.lit(0)), allowMissingColumns=True)


def changes_after(before: DataFrame, merged: DataFrame, chunk_micros: int = CHANGE_CHUNK_MICROS) -> DataFrame:
    """Changes that records of ``merged`` make, where ``before`` holds each key's values so far."""
    chunk = F.when(F.col("fresh") == 1, time_chunk(F.col("timestamp"), chunk_micros)).otherwise(F.lit(-(2**62)))
    return _changes(_behind(before, merged), ["fresh", *MERGE_ORDER], chunk)


def sides_after(before: DataFrame, merged: DataFrame) -> DataFrame:
    """Both sides' values per key of ``merged`` once its records are applied: key, c, o."""
    order = F.struct("fresh", *MERGE_ORDER)
    last = [F.max_by(side, F.when(F.col(side).isNotNull(), order)).alias(side) for side in ("c", "o")]
    return _behind(before, merged).groupBy("key").agg(*last)


CHANGE_COLUMNS = ["source", "partition", "offset", "key", "ID", "CUST_NAME", "ORDERQUANT", "is_delete"]


def merged_table(spark: SparkSession, path: str) -> PartedTable:
    """The stored customer table that batches are merged into, in buckets by key."""
    return PartedTable(spark, path, CUSTOMER_SCHEMA)


def merged_rows(table: PartedTable) -> DataFrame:
    return table.read().drop("part", "version")


def merge_batch(table: PartedTable, batch: DataFrame, batch_id: int, buckets: int = MERGE_BUCKETS) -> None:
    """Upsert or delete each key of ``batch`` by its latest record; buckets without such a key stay as they are."""
    latest = latest_by_key(batch, "key", "value", arrival_struct()).persist()
    touched = [r[0] for r in latest.select(key_bucket("key", buckets)).distinct().collect()]
    rows = apply_batch(table.read(touched).drop("part", "version"), latest, "key", CUSTOMER_FIELDS)
    table.commit(batch_id, rows.withColumn("part", key_bucket("key", buckets)).repartition("part"), touched)
    latest.unpersist()


def merge_in_batches(log: DataFrame, table: PartedTable, batches: int = MERGE_BATCHES) -> DataFrame:
    """Apply a customer log to a stored table in ``batches`` consecutive offset ranges.

    The offset filter reaches the Parquet scan, so a batch reads only its range.
    Batches already committed are skipped, so a rerun after a failure resumes.
    """
    keyed = log.filter(F.col("key").isNotNull())
    top = keyed.agg(F.max("offset").alias("m")).first()["m"]
    if top is None:
        return merged_rows(table)
    bounds = [(top + 1) * i // batches for i in range(batches + 1)]
    for batch_id, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        merge_batch(table, keyed.filter((F.col("offset") >= lo) & (F.col("offset") < hi)), batch_id)
    return merged_rows(table)


# Queries over a folder of topic dumps ---------------------------------------------------------


# Names under which the declared tables are registered for SQL.
CUSTOMER_VIEW = "customer"
ORDERS_VIEW = "orders"


def latest_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The declared customer table: current ID and name per row key; registered as ``customer``."""
    table = declared_table(read_log(spark, base_dir, CUSTOMERS), CUSTOMER_FIELDS)
    table.createOrReplaceTempView(CUSTOMER_VIEW)
    return table


def latest_order_quant(spark: SparkSession, base_dir: str) -> DataFrame:
    """The declared order table: current ID and order quantity per row key; registered as ``orders``."""
    table = declared_table(read_log(spark, base_dir, ORDERS), ORDER_FIELDS)
    table.createOrReplaceTempView(ORDERS_VIEW)
    return table


def customer_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current inner join of the customer and order tables on row key."""
    return joined_table(read_log(spark, base_dir, CUSTOMERS), read_log(spark, base_dir, ORDERS))


def customer_quantity_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change stream of the customer-order join, deletes included."""
    ch = join_changes(read_log(spark, base_dir, CUSTOMERS), read_log(spark, base_dir, ORDERS))
    return ch.select(*CHANGE_COLUMNS)


def customer_quantity_first_changes(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` changes of the join in merge order (a top-n, not a sample)."""
    return first_join_changes(read_log(spark, base_dir, CUSTOMERS), read_log(spark, base_dir, ORDERS), n).select(*CHANGE_COLUMNS)


def customer_table_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change stream of the customer table: each record as an upsert or a delete."""
    return table_changes(read_log(spark, base_dir, CUSTOMERS), CUSTOMER_FIELDS)


def customer_table_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer log merged batch by batch into a fresh stored table."""
    table = merged_table(spark, new_work_dir(spark, "customer_table_merge"))
    return merge_in_batches(read_log(spark, base_dir, CUSTOMERS), table)


def run_join_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Batch entry point: store the joined customer-quantity table under its name.

    The stored table is also registered as a view named ``customer_quantity``.
    """
    joined = joined_table(read_log(spark, input_dir, CUSTOMERS), read_log(spark, input_dir, ORDERS))
    joined.write.mode("overwrite").parquet(f"{output_dir}/customer_quantity")
    spark.read.parquet(f"{output_dir}/customer_quantity").createOrReplaceTempView("customer_quantity")


# DuckDB statements that state the same results over the raw topic tables -------------------

LATEST_CUSTOMER_SQL = """
WITH l AS (SELECT key, arg_max(value, ("offset", "partition")) AS v, max(("offset", "partition")) AS m
           FROM cust_log WHERE key IS NOT NULL GROUP BY key),
d AS (SELECT DISTINCT c.key, c.value FROM cust_log c JOIN l ON c.key = l.key AND ("offset", "partition") = l.m)
SELECT key, value.ID AS ID, value.CUST_NAME AS CUST_NAME FROM d WHERE value IS NOT NULL
"""

LATEST_ORDER_QUANT_SQL = """
WITH l AS (SELECT key, max(("offset", "partition")) AS m FROM order_log WHERE key IS NOT NULL GROUP BY key),
d AS (SELECT DISTINCT c.key, c.value FROM order_log c JOIN l ON c.key = l.key AND ("offset", "partition") = l.m)
SELECT key, value.ID AS ID, value.ORDERQUANT AS ORDERQUANT FROM d WHERE value IS NOT NULL
"""

CUSTOMER_TABLE_CHANGES_SQL = """
SELECT DISTINCT "partition", "offset", key, value.ID AS ID, value.CUST_NAME AS CUST_NAME, value IS NULL AS is_delete
FROM cust_log WHERE key IS NOT NULL
"""

CUSTOMER_TABLE_MERGE_SQL = LATEST_CUSTOMER_SQL

_MERGED_SQL = """
WITH m AS (
  SELECT DISTINCT 'cust_log' AS source, 0 AS rnk, "partition", "offset", "timestamp", key,
         value IS NULL AS c_del, value.ID AS ID, value.CUST_NAME AS CUST_NAME,
         NULL::BOOLEAN AS o_del, NULL::BIGINT AS ORDERQUANT
  FROM cust_log WHERE key IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'order_log', 1, "partition", "offset", "timestamp", key, NULL, NULL, NULL,
         value IS NULL, value.ORDERQUANT
  FROM order_log WHERE key IS NOT NULL),
s AS (
  SELECT *,
    last_value(CASE WHEN rnk = 0 THEN {'d': c_del, 'id': ID, 'n': CUST_NAME} END IGNORE NULLS) OVER w AS c_now,
    last_value(CASE WHEN rnk = 1 THEN {'d': o_del, 'q': ORDERQUANT} END IGNORE NULLS) OVER w AS o_now,
    last_value(CASE WHEN rnk = 0 THEN {'d': c_del, 'id': ID, 'n': CUST_NAME} END IGNORE NULLS) OVER wb AS c_before,
    last_value(CASE WHEN rnk = 1 THEN {'d': o_del, 'q': ORDERQUANT} END IGNORE NULLS) OVER wb AS o_before
  FROM m
  WINDOW w AS (PARTITION BY key ORDER BY "timestamp", rnk, "offset", "partition"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wb AS (PARTITION BY key ORDER BY "timestamp", rnk, "offset", "partition"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
f AS (
  SELECT *, (c_now IS NOT NULL AND NOT c_now.d AND o_now IS NOT NULL AND NOT o_now.d) AS both_now,
            (c_before IS NOT NULL AND NOT c_before.d AND o_before IS NOT NULL AND NOT o_before.d) AS both_before
  FROM s)
"""

CUSTOMER_QUANTITY_CHANGES_SQL = _MERGED_SQL + """
SELECT source, "partition", "offset", key,
  CASE WHEN both_now THEN c_now.id END AS ID, CASE WHEN both_now THEN c_now.n END AS CUST_NAME,
  CASE WHEN both_now THEN o_now.q END AS ORDERQUANT, NOT both_now AS is_delete
FROM f WHERE both_now OR both_before
"""

CUSTOMER_QUANTITY_FIRST_CHANGES_SQL = _MERGED_SQL + """
SELECT source, "partition", "offset", key,
  CASE WHEN both_now THEN c_now.id END AS ID, CASE WHEN both_now THEN c_now.n END AS CUST_NAME,
  CASE WHEN both_now THEN o_now.q END AS ORDERQUANT, NOT both_now AS is_delete
FROM f WHERE both_now OR both_before
ORDER BY "timestamp", rnk, "offset", "partition" LIMIT 3
"""

CUSTOMER_QUANTITY_SQL = _MERGED_SQL + """
, last_row AS (SELECT key, arg_max(both_now, ("timestamp", rnk, "offset", "partition")) AS alive,
                      arg_max(c_now, ("timestamp", rnk, "offset", "partition")) AS c,
                      arg_max(o_now, ("timestamp", rnk, "offset", "partition")) AS o
               FROM f GROUP BY key)
SELECT key, c.id AS ID, c.n AS CUST_NAME, o.q AS ORDERQUANT FROM last_row WHERE alive
"""
