"""Running sums that never fall below a floor, for keys of any number of records.

A value that would take its key's sum below the floor is declined whole, so what happens to a record
depends on all earlier ones. Yet a range of records as a whole is a simple function of the sum before it:
between certain bounds it adds a fixed amount. These functions are worked out for all ranges of a key's records at the
same time, applied one after another to find the sum at the start of each range, and then all ranges
are walked through, again at the same time. A key that holds a large share of the records so
spreads over as many tasks as it has ranges.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

# Sums from ``lows[i]`` up to the next one change by ``shifts[i]``.
RANGE_EFFECT = "lows array<bigint>, shifts array<bigint>"


class RangeEffect:
    """What a range of values does to the sum (counted from the floor) before it."""

    def __init__(self) -> None:
        self.lows, self.shifts, self.added = [0], [0], 0

    def add(self, value: int) -> None:
        if value >= 0:
            self.added += value
            return
        lows, shifts = [], []
        for low, high, shift in zip(self.lows, [*self.lows[1:], None], self.shifts, strict=True):
            enough = -value - self.added - shift  # from this sum on the value is covered
            parts = [(low, shift)] if low < enough else []
            if high is None or enough < high:
                parts.append((max(low, enough), shift + value))
            for start, change in parts:
                if not shifts or shifts[-1] != change:
                    lows.append(start)
                    shifts.append(change)
        self.lows, self.shifts = lows, shifts

    def row(self) -> tuple[list[int], list[int]]:
        return self.lows, [shift + self.added for shift in self.shifts]


def sum_after(total: int, lows: list[int], shifts: list[int]) -> int:
    return total + shifts[bisect_right(lows, total) - 1]


def floored_sums(df: DataFrame, key: str, order: list[str], amount: str, chunk: Column, floor: int = 0) -> DataFrame:
    """``df`` with ``cleared``, whether the row's amount was added to its key's sum, and ``balance``, the sum after it.

    Sums start at ``floor``. ``order`` must be total per key, and ``chunk`` must not fall along it; it
    only sets which rows are handled together. Rows without a key or amount are left out.
    """
    ship_package(df.sparkSession)
    rows = df.where(F.col(key).isNotNull() & F.col(amount).isNotNull()).withColumn("_chunk", chunk).repartition(key, "_chunk")
    names = df.columns

    def effects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, effect = None, RangeEffect()

        def out(found):
            keys, chunks, both = zip(*found, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(chunks, pa.int64()), *(pa.array(x, pa.list_(pa.int64())) for x in zip(*both, strict=True))],
                                              ["key", "chunk", "lows", "shifts"])

        for batch in batches:
            done = []
            for name, part, value in zip(*(batch[k].to_pylist() for k in range(3)), strict=True):
                if (name, part) != current:
                    if current:
                        done.append((*current, effect.row()))
                    current, effect = (name, part), RangeEffect()
                effect.add(value)
            if done:
                yield out(done)
        if current:
            yield out([(*current, effect.row())])

    def starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, ranges in zip(batch["key"].to_pylist(), batch["ranges"].to_pylist(), strict=True):
                total = 0
                for r in ranges:
                    found.append((name, r["chunk"], total))
                    total = sum_after(total, r["lows"], r["shifts"])
            columns = list(zip(*found, strict=True)) or [[]] * 3
            types = [batch.schema.field("key").type, pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["key", "chunk", "start"])

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, 0
        for batch in batches:
            cleared, balance = [], []
            for *place, start, value in zip(*(batch[name].to_pylist() for name in (key, "_chunk", "_start", amount)), strict=True):
                if place != current:
                    current, total = place, start
                cleared.append(total + value >= 0)
                total += value * cleared[-1]
                balance.append(total + floor)
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), pa.array(cleared, pa.bool_()), pa.array(balance, pa.int64())], [*names, "cleared", "balance"])

    kind = df.schema[key].dataType.simpleString()
    ordered = rows.sortWithinPartitions(key, "_chunk", *order)
    ranges = ordered.select(key, "_chunk", amount).mapInArrow(effects, f"key {kind}, chunk bigint, {RANGE_EFFECT}")
    by_key = ranges.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("chunk", "lows", "shifts"))).alias("ranges"))
    begun = by_key.mapInArrow(starts, f"key {kind}, chunk bigint, start bigint").select(
        F.col("key").alias(key), F.col("chunk").alias("_chunk"), F.col("start").alias("_start"))
    placed = rows.join(begun, [key, "_chunk"]).sortWithinPartitions(key, "_chunk", *order)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return placed.mapInArrow(walk, f"{schema}, cleared boolean, balance bigint")
