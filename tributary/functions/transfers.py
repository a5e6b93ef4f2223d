"""Transfer messages: JSON objects {name, amount, time} keyed by account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import json_values as J
from .instants import floor_millis, iso_base, iso_instant_from

# Reasons a transfer cannot be folded, in the order they are tested; code 0 is accepted.
REJECT_REASONS = ("null_value", "bad_json", "missing_amount", "bad_time")


def reason_text(code: Column) -> Column:
    """Reject reason for a code (null for 0, accepted)."""
    return F.get(F.array(*[F.lit(r) for r in REJECT_REASONS]), code - 1)


def transfer_facts(records: DataFrame, value: str = "value") -> DataFrame:
    """Add name, amount, time (microseconds), time_ms and a reject code (0 when accepted).

    Each value is parsed once into a VARIANT column and its fields are read
    from that column; later steps filter on the aggregated code, so the
    parse is never copied into a pushed-down filter.
    """
    parsed = records.withColumn("_v", J.parse(F.col(value)))
    v = F.col("_v")
    fields = parsed.withColumns({
        "_amount": J.field(v, "amount"),
        "_time_text": J.text_or_null(J.field(v, "time")),
        "_is_object": J.is_object(v),
        "name": J.text_or_null(J.field(v, "name")),
    })
    timed = fields.withColumn("_base", iso_base(F.col("_time_text")))
    timed = timed.withColumn("time", iso_instant_from(F.col("_time_text"), F.col("_base")))
    time_ok = F.col("time").isNotNull()
    out = timed.withColumns({
        "amount": J.lenient_int(F.col("_amount")),
        "code": (F.when(F.col(value).isNull(), F.lit(1))
                 .when(~F.col("_is_object"), F.lit(2))
                 .when(F.col("_amount").isNull(), F.lit(3))
                 .when(~F.coalesce(time_ok, F.lit(False)), F.lit(4))
                 .otherwise(F.lit(0))),
    })
    out = out.withColumn("time_ms", floor_millis(F.col("time")))
    return out.drop("_v", "_amount", "_time_text", "_is_object", "_base")


def transfer_json(name: Column, amount: Column, time_text: Column) -> Column:
    """Value text of a transfer message, fields in order, no white space."""
    return J.compact_json(("name", name), ("amount", amount), ("time", time_text))


def balance_json(count: Column, balance: Column, time_text: Column) -> Column:
    """Value text of a balance message, fields in order, no white space."""
    return J.compact_json(("count", count), ("balance", balance), ("time", time_text))
