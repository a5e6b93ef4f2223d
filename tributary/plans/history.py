"""Customers over time, and what the other sources know about them.

The customer log gives each customer's name from one moment to the next. From it come the full
history of the table, the owner an account batch had when it was processed, and an overview of which
sources know a customer. Records with equal broker time count as one change, the last of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.instants import parse_iso_instant_z
from ..operators.scan import Running, running
from ..session import use_utc
from ..sources.records import time_chunk
from .accounts import account_batch_flatten
from .customers import CHANGE_CHUNK_MICROS, CUSTOMERS, latest_customer, latest_order_quant, read_log


def customer_states(log: DataFrame) -> DataFrame:
    """What the log says of each key from each broker time on: key, timestamp, state (deleted, ID, CUST_NAME)."""
    state = F.struct(F.isnull("value").alias("deleted"), "value.ID", "value.CUST_NAME")
    return log.filter(F.col("key").isNotNull()).groupBy("key", "timestamp").agg(
        F.max_by(state, F.struct("offset", "partition")).alias("state"))


def versions(log: DataFrame, chunk_micros: int = CHANGE_CHUNK_MICROS) -> DataFrame:
    """Every version of each customer, from ``valid_from`` until just before ``valid_to`` (null: still current).

    One scan forward finds the records that change anything, one backward over those finds each one's
    successor. Both are cut into time chunks, so a customer with many changes spreads over tasks.
    """
    seen = running(customer_states(log), keys=["key"], order=["timestamp"], chunk=time_chunk(F.col("timestamp"), chunk_micros),
                   specs=[Running("last", F.col("state"), "before", inclusive=False)])
    turns = seen.filter(~F.col("state").eqNullSafe(F.col("before"))).drop("before").withColumn(
        "backward", -F.unix_micros("timestamp"))
    ended = running(turns, keys=["key"], order=["backward"], chunk=F.floor(F.col("backward") / chunk_micros),
                    specs=[Running("last", F.col("timestamp"), "valid_to", inclusive=False)])
    return ended.filter(~F.col("state.deleted")).select(
        "key", F.col("timestamp").alias("valid_from"), "valid_to", "state.ID", "state.CUST_NAME")


def batch_owners(batches: DataFrame, log: DataFrame, chunk_micros: int = CHANGE_CHUNK_MICROS) -> DataFrame:
    """Each account batch with the name its customer had when it was processed; ``known`` is false if there was none.

    Batches are lined up with the log's changes by time and take the latest state before them. That is
    linear in both, where a join on time ranges would pair each batch of a customer with all its versions.
    """
    out = ["count", "Account", "dateProcessed", "type"]
    asked = batches.select(*out, F.col("Account").cast("string").alias("key"),
                           parse_iso_instant_z(F.col("dateProcessed")).alias("timestamp"), F.lit(1).alias("asked"))
    placed = F.col("key").isNotNull() & F.col("timestamp").isNotNull()
    line = customer_states(log).withColumn("asked", F.lit(0)).unionByName(asked.filter(placed), allowMissingColumns=True)
    held = running(line, keys=["key"], order=["timestamp", "asked"], chunk=time_chunk(F.col("timestamp"), chunk_micros),
                   specs=[Running("last", F.col("state"), "held")]).filter("asked = 1")
    found = held.select(*out, "held.CUST_NAME", F.coalesce(~F.col("held.deleted"), F.lit(False)).alias("known"))
    return found.unionByName(asked.filter(~placed).select(
        *out, F.lit(None).cast("string").alias("CUST_NAME"), F.lit(False).alias("known")))


def overview(customers: DataFrame, orders: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per key that any source knows; ``customers`` and ``orders`` hold one row per key."""
    per_account = batches.filter(F.col("Account").isNotNull()).groupBy(F.col("Account").cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("batches"), F.sum("count").alias("batch_total"))
    known = customers.select("key", "CUST_NAME", F.lit(True).alias("in_customers")).unionByName(
        orders.select("key", "ORDERQUANT", F.lit(True).alias("in_orders")), allowMissingColumns=True).unionByName(
        per_account, allowMissingColumns=True)

    def one(name, default=None):
        value = F.max(name)
        return (value if default is None else F.coalesce(value, F.lit(default))).alias(name)

    return known.groupBy("key").agg(one("in_customers", False), one("in_orders", False), one("CUST_NAME"),
                                    one("ORDERQUANT"), one("batches", 0), one("batch_total", 0))


# Queries over a folder of topic dumps ---------------------------------------------------------


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each customer with the time span in which it was current."""
    return versions(read_log(spark, base_dir, CUSTOMERS))


def account_batch_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account batch with its customer's name at the moment it was processed."""
    use_utc(spark)
    return batch_owners(account_batch_flatten(spark, base_dir), read_log(spark, base_dir, CUSTOMERS))


def customer_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the customer table, the order table and the account batches know each customer."""
    return overview(latest_customer(spark, base_dir), latest_order_quant(spark, base_dir), account_batch_flatten(spark, base_dir))


# DuckDB statements that state the same results over the raw topic tables -------------------

CUSTOMER_HISTORY_SQL = """
WITH s AS (
  SELECT key, "timestamp" AS t, arg_max({'d': value IS NULL, 'i': value.ID, 'n': value.CUST_NAME}, ("offset", "partition")) AS s
  FROM cust_log WHERE key IS NOT NULL GROUP BY key, "timestamp"),
p AS (SELECT *, lag(s) OVER (PARTITION BY key ORDER BY t) AS p FROM s),
n AS (SELECT *, lead(t) OVER (PARTITION BY key ORDER BY t) AS until FROM p WHERE s IS DISTINCT FROM p)
SELECT key, t AS valid_from, until AS valid_to, s.i AS ID, s.n AS CUST_NAME FROM n WHERE NOT s.d
"""

ACCOUNT_BATCH_OWNER_SQL = rf"""
WITH h AS ({CUSTOMER_HISTORY_SQL}),
b AS (
  SELECT "count", data.Account AS Account, data.dateProcessed AS dateProcessed, data.type AS type,
         CASE WHEN regexp_full_match(data.dateProcessed, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{1,9}})?Z')
              THEN TRY_CAST(data.dateProcessed AS TIMESTAMPTZ) END AS m
  FROM account_batches)
SELECT b."count", b.Account, b.dateProcessed, b.type, h.CUST_NAME, h.key IS NOT NULL AS known
FROM b LEFT JOIN h ON h.key = CAST(b.Account AS VARCHAR) AND h.valid_from <= b.m AND (h.valid_to IS NULL OR b.m < h.valid_to)
"""

CUSTOMER_OVERVIEW_SQL = """
WITH l AS (SELECT key, arg_max({'v': value}, ("offset", "partition")) AS r FROM cust_log WHERE key IS NOT NULL GROUP BY key),
m AS (SELECT key, arg_max({'v': value}, ("offset", "partition")) AS r FROM order_log WHERE key IS NOT NULL GROUP BY key),
c AS (SELECT key, r.v.CUST_NAME AS CUST_NAME FROM l WHERE r.v IS NOT NULL),
o AS (SELECT key, r.v.ORDERQUANT AS ORDERQUANT FROM m WHERE r.v IS NOT NULL),
b AS (SELECT CAST(data.Account AS VARCHAR) AS key, count(*) AS n, CAST(sum("count") AS BIGINT) AS total
      FROM account_batches WHERE data.Account IS NOT NULL GROUP BY 1),
k AS (SELECT key FROM c UNION SELECT key FROM o UNION SELECT key FROM b)
SELECT k.key, c.key IS NOT NULL AS in_customers, o.key IS NOT NULL AS in_orders, c.CUST_NAME, o.ORDERQUANT,
       coalesce(b.n, 0) AS batches, coalesce(b.total, 0) AS batch_total
FROM k LEFT JOIN c ON c.key = k.key LEFT JOIN o ON o.key = k.key LEFT JOIN b ON b.key = k.key
"""
