"""Running aggregates per key in a total order, safe against hot keys.

Emitting every change of a table (a key's updated count after each record)
is a running aggregate per key. A plain window partitioned by the key puts a
hot key, which may hold a third of all records, into one task. Here each
key's history is cut into chunks of its order (offset or time ranges):

1. per (key, chunk), the running value inside the chunk (a window over rows
   hashed and sorted on key and chunk);
2. per (key, chunk), the chunk's total, read off its last row;
3. per key, the running total of earlier chunks (one row per chunk, small),
   joined back onto the rows and combined with the in-chunk value.

The only full-data shuffle is step 1's, hashed on (key, chunk), so a hot key
spreads over as many tasks as it has chunks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    kind: 'count' (rows), 'sum', 'max' or 'last' (latest non-null value).
    expr: the column aggregated (ignored for 'count').
    name: output column.
    inclusive: up to and including the current row, else strictly before it.
    """

    kind: str
    expr: Column | None
    name: str
    inclusive: bool = True


def _carry(spec: Running, c: Column, w) -> Column:
    if spec.kind in ("count", "sum"):
        return F.sum(c).over(w)
    if spec.kind == "max":
        return F.max(c).over(w)
    return F.last(c, ignorenulls=True).over(w)


def _in_chunk(spec: Running, frame) -> Column:
    if spec.kind == "count":
        return F.count(F.lit(1)).over(frame)
    if spec.kind == "sum":
        return F.sum(spec.expr).over(frame)
    if spec.kind == "max":
        return F.max(spec.expr).over(frame)
    return F.last(spec.expr, ignorenulls=True).over(frame)


def _combine(spec: Running, carry: Column, here: Column) -> Column:
    if spec.kind in ("count", "sum"):
        return F.coalesce(carry, F.lit(0)) + F.coalesce(here, F.lit(0))
    if spec.kind == "max":
        return F.greatest(carry, here)
    return F.coalesce(here, carry)


def running(df: DataFrame, keys: list[str], order: list[str], chunk: Column,
            specs: list[Running]) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order`` (a total order per key).

    ``chunk`` must be non-decreasing along ``order`` within a key (for example
    an offset range when the order starts with offset). Rows with a null key
    are left out (callers drop them first).
    """
    order_struct = F.struct(*[F.col(c) for c in order])
    # The join below implies non-null keys; stating it here keeps both of its
    # sides on the same input plan, so that input and its shuffle are computed
    # once and reused, and the join needs no shuffle of the rows.
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in keys])
    d = df.filter(present).withColumn(_CHUNK, chunk).filter(F.col(_CHUNK).isNotNull())

    w = Window.partitionBy(*keys, _CHUNK).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    cols = {}
    for s in specs:
        cols[f"_upto_{s.name}"] = _in_chunk(s, upto)
        if not s.inclusive:
            cols[f"_here_{s.name}"] = _in_chunk(s, prior)
    rows = d.withColumns(cols)

    # Chunk totals are the inclusive values on each chunk's last row. The rows
    # are already clustered and sorted by (key, chunk), so this aggregate adds
    # no shuffle, and the input is read once for both sides of the join below.
    totals = rows.groupBy(*keys, _CHUNK).agg(
        F.max_by(F.struct(*[F.col(f"_upto_{s.name}").alias(s.name) for s in specs]), order_struct).alias("_t"))
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    # A key's first chunk has nothing to carry in, and most keys have no other.
    carry = totals.select(
        *keys, _CHUNK, F.count(F.lit(1)).over(before).alias("_earlier"),
        *[_carry(s, F.col(f"_t.{s.name}"), before).alias(f"_carry_{s.name}") for s in specs],
    ).filter("_earlier > 0").drop("_earlier")

    out = rows.join(carry, on=[*keys, _CHUNK], how="left")
    return out.select(
        *df.columns,
        *[_combine(s, F.col(f"_carry_{s.name}"),
                   F.col(f"_upto_{s.name}" if s.inclusive else f"_here_{s.name}")).alias(s.name) for s in specs],
    )
