"""Removal of redelivered records from streams, exact however late a copy arrives.

State is one bitmap for each source partition and range of offsets, with a bit for each record
seen. It grows by a bit a record rather than by a row, and the ranges spread over tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import ship_package

# Offsets that one bitmap covers (2 KB).
RANGE_OFFSETS = 1 << 14
SEEN_STATE = "seen binary"


def first_arrivals_function(size: int):
    """State function that passes on the rows whose offset has no bit yet, and sets their bits."""
    def apply(key, pdfs, state):
        seen = np.frombuffer(state.get[0], np.uint8).copy() if state.exists else np.zeros(size // 8, np.uint8)
        out = []
        for pdf in pdfs:
            at = pdf["offset"].to_numpy(dtype="int64") % size
            byte, bit = at >> 3, (1 << (at & 7)).astype(np.uint8)
            new = (seen[byte] & bit == 0) & ~pdf["offset"].duplicated().to_numpy()
            np.bitwise_or.at(seen, byte[new], bit[new])
            out.append(pdf[new].drop(columns="_range"))
        state.update((seen.tobytes(),))
        yield from out

    return apply


def first_arrivals(df: DataFrame, log: tuple[str, ...] = ("partition",), size: int = RANGE_OFFSETS) -> DataFrame:
    """The rows of a stream without repeated records, each named by ``log`` and ``offset``.

    Other columns must be plain values. They pass through Python as text, which keeps nulls and
    64-bit numbers exact.
    """
    ship_package(df.sparkSession)
    ids = (*log, "offset")
    as_text = [F.col(f.name) if f.name in ids or isinstance(f.dataType, StringType) else F.col(f.name).cast("string").alias(f.name)
               for f in df.schema]
    packed = df.select(*as_text)
    ranged = packed.withColumn("_range", F.floor(F.col("offset") / F.lit(size)))
    kept = ranged.groupBy(*log, "_range").applyInPandasWithState(
        first_arrivals_function(size), packed.schema, SEEN_STATE, "append", "NoTimeout")
    return kept.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema])
