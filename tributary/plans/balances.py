"""Account balances from a log of fund transfers.

The balance job folds each account's accepted transfers, keyed by the record
key (not the JSON name), into a transfer count, a 64-bit balance and the
latest transfer time. Records that cannot be folded go to a quarantine table
with a reason instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.instants import instant_text_micros, instant_text_millis
from ..functions.transfers import balance_json, reason_text, transfer_facts, transfer_json
from ..operators.scan import Running, running
from ..session import use_utc
from ..sources.records import offset_chunk, once_per_record, read_topic

TOPIC = "fund_transfers"
# Offsets per chunk when emitting every change; bounds one task's share of a hot account.
CHANGE_CHUNK_OFFSETS = 1 << 14


def read_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, base_dir, TOPIC, ["key", "value", "partition", "offset"])


def accepted_transfers(records: DataFrame, keyed_only: bool = True) -> DataFrame:
    """Accepted transfers, one per record: partition, offset, key, amount, time_ms.

    Copies of a record collapse in a hash aggregate on the record id (combined
    map-side); the accept test reads the aggregated code, so it stays above
    the aggregate and the value is parsed once per row.
    """
    d = records.filter(F.col("key").isNotNull()) if keyed_only else records
    once = once_per_record(transfer_facts(d), ["partition", "offset", "key"], ["code", "amount", "time_ms"])
    return once.filter(F.col("code") == 0).drop("code")


def _time_text(max_ms: Column) -> Column:
    return instant_text_millis(F.greatest(max_ms, F.lit(0)))


def balance_table(accepted: DataFrame) -> DataFrame:
    """Per key: count, balance and latest time of its accepted transfers.

    A single hash aggregate: partial sums are combined map-side, so a hot
    account costs one row per map task in the shuffle.
    """
    agg = accepted.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col("amount").cast("long")).alias("balance"),
        F.max("time_ms").alias("max_ms"),
    )
    return agg.select("key", "count", "balance", _time_text(F.col("max_ms")).alias("time"))


def daily_statements(accepted: DataFrame) -> DataFrame:
    """Per key and UTC day of the transfers' own time: opening and closing balance, money in and out.

    Transfers are summed per day first, so the window over a key holds one row per day.
    """
    amount = F.col("amount").cast("long")
    days = accepted.groupBy("key", F.timestamp_millis("time_ms").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum(F.greatest(amount, F.lit(0))).alias("money_in"),
        F.sum(F.least(amount, F.lit(0))).alias("money_out"),
    )
    change = F.col("money_in") + F.col("money_out")
    closing = F.sum(change).over(Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("closing", closing).select(
        "key", "day", "transfers", (F.col("closing") - change).alias("opening"), "money_in", "money_out", "closing")


def balance_changes(accepted: DataFrame, chunk_offsets: int = CHANGE_CHUNK_OFFSETS) -> DataFrame:
    """After each accepted transfer, its key's count, balance and time so far."""
    r = running(
        accepted.withColumn("amount", F.col("amount").cast("long")),
        keys=["key"],
        order=["offset", "partition"],
        chunk=offset_chunk(chunk_offsets),
        specs=[
            Running("count", None, "count"),
            Running("sum", F.col("amount"), "balance"),
            Running("max", F.col("time_ms"), "max_ms"),
        ],
    )
    return r.select(
        "partition", "offset", "key", "count", "balance", _time_text(F.col("max_ms")).alias("time")
    )


def transfer_rejects(records: DataFrame) -> DataFrame:
    """Keyed records the balance job cannot fold, value unchanged, with the first reason.

    Accepted records are dropped before copies are removed, so only rejects are shuffled. They go as
    empty arrays, since a filter would be moved below the parse and repeat it.
    """
    facts = transfer_facts(records.filter(F.col("key").isNotNull()))
    reject = F.struct("partition", "offset", "key", "value", "code")
    rejects = facts.select(F.inline(F.filter(F.array(reject), lambda r: r["code"] > 0)))
    once = once_per_record(rejects, ["partition", "offset", "key", "value"], ["code"])
    return once.select("partition", "offset", "key", "value", reason_text(F.col("code")).alias("reason"))


def typed_transfers(records: DataFrame) -> DataFrame:
    """Accepted transfers typed: partition, offset, key (nulls kept), name, amount, time."""
    once = once_per_record(transfer_facts(records), ["partition", "offset", "key", "name"], ["code", "amount", "time"])
    return once.filter(F.col("code") == 0).select("partition", "offset", "key", "name", "amount", "time")


def transfer_messages(typed: DataFrame) -> DataFrame:
    """Typed transfers as keyed JSON messages in the transfer topic's format."""
    return typed.select(
        "partition", "offset", "key",
        transfer_json(F.col("name"), F.col("amount"), instant_text_micros(F.col("time"))).alias("value"),
    )


def balance_messages(table: DataFrame) -> DataFrame:
    """Balance rows (or changes) as keyed JSON messages {count, balance, time}."""
    keep = [c for c in ("partition", "offset") if c in table.columns]
    return table.select(*keep, "key", balance_json(F.col("count"), F.col("balance"), F.col("time")).alias("value"))


# Queries over a folder of topic dumps ---------------------------------------------------------


def account_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current transfer count, balance and latest transfer time per account key."""
    return balance_table(accepted_transfers(read_transfers(spark, base_dir)))


def account_balance_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of the balance table, one row per accepted transfer."""
    return balance_changes(accepted_transfers(read_transfers(spark, base_dir)))


def account_statement_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily statement of each account."""
    return daily_statements(accepted_transfers(read_transfers(spark, base_dir)))


def transfer_rejects_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of transfer records with the reason they were refused."""
    return transfer_rejects(read_transfers(spark, base_dir))


def transfer_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed transfers: name, lenient amount and transfer time per accepted record."""
    return typed_transfers(read_transfers(spark, base_dir))


def balance_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The balance table as keyed JSON messages."""
    return balance_messages(account_balance(spark, base_dir))


def transfer_json_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed transfers republished as keyed JSON messages."""
    return transfer_messages(transfer_parse(spark, base_dir))


def balance_changelog_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every balance change as a keyed JSON message (the job's output topic)."""
    return balance_messages(account_balance_changes(spark, base_dir))


def run_balance_export(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Batch entry point: write the balance table and its change stream as keyed JSON messages."""
    records = read_transfers(spark, input_dir)
    accepted = accepted_transfers(records)
    balance_messages(balance_table(accepted)).write.mode("overwrite").parquet(f"{output_dir}/balances")
    balance_messages(balance_changes(accepted)).write.mode("overwrite").parquet(f"{output_dir}/balance_changes")


def run_transfer_publish(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Batch entry point: write typed transfers back as keyed JSON messages in the topic's format."""
    transfer_messages(typed_transfers(read_transfers(spark, input_dir))) \
        .write.mode("overwrite").parquet(f"{output_dir}/transfer_messages")


def run_balance_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Batch entry point: write the balance table and the quarantine of rejects."""
    records = read_transfers(spark, input_dir)
    transfer_rejects(records).write.mode("overwrite").parquet(f"{output_dir}/transfer_rejects")
    balance_table(accepted_transfers(records)).write.mode("overwrite").parquet(f"{output_dir}/account_balance")


# DuckDB statements that state the same results over the raw topic tables -------------------

_TRANSFERS_TYPED_SQL = r"""
WITH r AS (SELECT DISTINCT "partition", "offset", key, value FROM fund_transfers),
j AS (SELECT *, try_cast(value AS JSON) AS j FROM r),
f AS (
  SELECT *, json_type(j) AS jt, json_type(j, '$.amount') AS amt_type, j->>'$.amount' AS atext,
         CASE WHEN json_type(j, '$.time') = 'VARCHAR' THEN j->>'$.time' END AS ttext
  FROM j),
t AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN jt IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         WHEN NOT json_exists(j, '$.amount') THEN 'missing_amount'
         WHEN ttext IS NULL
           OR NOT regexp_full_match(ttext, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
           OR try_strptime(substr(ttext, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_time'
    END AS reason,
    coalesce(CASE
      WHEN amt_type = 'BOOLEAN' THEN CASE WHEN atext = 'true' THEN 1 ELSE 0 END
      WHEN amt_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast(trunc(try_cast(atext AS DOUBLE)) AS INTEGER)
      WHEN amt_type = 'VARCHAR' THEN try_cast(trunc(try_cast(trim(atext) AS DOUBLE)) AS INTEGER)
    END, 0) AS amount
  FROM f),
typed AS (
  SELECT "partition", "offset", key, reason, amount,
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
    CASE WHEN reason IS NULL THEN
      epoch_us(try_strptime(substr(ttext, 1, 19), '%Y-%m-%dT%H:%M:%S'))
      + CAST(substr(rpad(coalesce(regexp_extract(ttext, '\.(\d{1,9})Z$', 1), ''), 6, '0'), 1, 6) AS BIGINT)
    END AS time_us
  FROM t)
"""

TRANSFER_PARSE_SQL = _TRANSFERS_TYPED_SQL + r"""
SELECT "partition", "offset", key, name, amount, make_timestamp(time_us) AS "time"
FROM typed WHERE reason IS NULL
"""

ACCOUNT_BALANCE_SQL = _TRANSFERS_TYPED_SQL + r"""
, agg AS (
  SELECT key, count(*) AS "count", sum(CAST(amount AS BIGINT)) AS balance,
         greatest(max(CAST(floor(time_us / 1000.0) AS BIGINT)), 0) AS ms
  FROM typed WHERE reason IS NULL AND key IS NOT NULL GROUP BY key)
SELECT key, "count", CAST(balance AS BIGINT) AS balance,
  strftime(epoch_ms(ms), '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN ms % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(ms % 1000 AS VARCHAR), 3, '0') END || 'Z' AS "time"
FROM agg
"""

ACCOUNT_BALANCE_CHANGES_SQL = _TRANSFERS_TYPED_SQL + r"""
, run AS (
  SELECT "partition", "offset", key,
    count(*) OVER w AS "count",
    sum(CAST(amount AS BIGINT)) OVER w AS balance,
    greatest(max(CAST(floor(time_us / 1000.0) AS BIGINT)) OVER w, 0) AS ms
  FROM typed WHERE reason IS NULL AND key IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY "offset", "partition" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT "partition", "offset", key, "count", CAST(balance AS BIGINT) AS balance,
  strftime(epoch_ms(ms), '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN ms % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(ms % 1000 AS VARCHAR), 3, '0') END || 'Z' AS "time"
FROM run
"""

TRANSFER_REJECTS_SQL = _TRANSFERS_TYPED_SQL.replace(
    "SELECT \"partition\", \"offset\", key, reason, amount,", "SELECT \"partition\", \"offset\", key, value, reason, amount,"
) + r"""
SELECT "partition", "offset", key, value, reason FROM typed WHERE reason IS NOT NULL AND key IS NOT NULL
"""

BALANCE_JSON_EXPORT_SQL = """
SELECT key, to_json({'count': "count", 'balance': balance, 'time': "time"}) AS value
FROM (""" + ACCOUNT_BALANCE_SQL + ") b"

BALANCE_CHANGELOG_EXPORT_SQL = """
SELECT "partition", "offset", key, to_json({'count': "count", 'balance': balance, 'time': "time"}) AS value
FROM (""" + ACCOUNT_BALANCE_CHANGES_SQL + ") c"

TRANSFER_JSON_PUBLISH_SQL = """
SELECT "partition", "offset", key,
  to_json({'name': name, 'amount': amount,
           'time': strftime("time", '%Y-%m-%dT%H:%M:%S')
                   || CASE WHEN epoch_us("time") % 1000000 = 0 THEN ''
                           WHEN epoch_us("time") % 1000 = 0
                             THEN '.' || lpad(CAST((epoch_us("time") % 1000000) // 1000 AS VARCHAR), 3, '0')
                           ELSE '.' || lpad(CAST(epoch_us("time") % 1000000 AS VARCHAR), 6, '0') END || 'Z'}) AS value
FROM (""" + TRANSFER_PARSE_SQL + ") t"

ACCOUNT_STATEMENT_DAILY_SQL = f"""
WITH d AS (
  SELECT key, CAST("time" AS DATE) AS day, count(*) AS transfers,
         CAST(sum(greatest(amount, 0)) AS BIGINT) AS money_in, CAST(sum(least(amount, 0)) AS BIGINT) AS money_out
  FROM ({TRANSFER_PARSE_SQL}) WHERE key IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, CAST(sum(money_in + money_out) OVER (PARTITION BY key ORDER BY day) AS BIGINT) AS closing FROM d)
SELECT key, day, transfers, closing - money_in - money_out AS opening, money_in, money_out, closing FROM c
"""
