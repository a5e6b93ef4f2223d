"""Event-time windows on epoch milliseconds, and the grace rule for late records.

Windows are aligned to the epoch and half-open, [start, end). Bounds are
computed arithmetically from the event time, which keeps the expressions
inside generated code and yields exactly the windows that hold a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.instants import floor_millis
from .scan import Running, running


def tumbling_start(ms: Column, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` holding ``ms``."""
    return F.floor(ms / F.lit(size_ms)).cast("long") * F.lit(size_ms)


def hopping_windows(ms: Column, size_ms: int, advance_ms: int) -> Column:
    """Array of (ws, we) for every hopping window that holds ``ms``, earliest first."""
    if size_ms % advance_ms:
        raise ValueError("window size must be a multiple of the advance")
    n = size_ms // advance_ms
    last_start = tumbling_start(ms, advance_ms)
    return F.array(*[
        F.struct((last_start - F.lit((n - 1 - k) * advance_ms)).alias("ws"),
                 (last_start - F.lit((n - 1 - k) * advance_ms) + F.lit(size_ms)).alias("we"))
        for k in range(n)
    ])


def with_stream_time(events: DataFrame, event_ms: str = "event_ms", chunk_offsets: int = 1 << 14) -> DataFrame:
    """Add ``stream_ms``: the greatest event time in the record's source partition so far.

    Stream time advances per partition in offset order, so this is a running
    maximum per partition, computed chunk-wise so that one large partition
    is not scanned by a single task.
    """
    return running(
        events, keys=["partition"], order=["offset"],
        chunk=F.floor(F.col("offset") / F.lit(chunk_offsets)).cast("long"),
        specs=[Running("max", F.col(event_ms), "stream_ms")],
    )


def accepted_by_grace(we: Column, stream_ms: Column, grace_ms: int) -> Column:
    """A record counts in a window only while the window's end plus grace is after stream time."""
    return (we + F.lit(grace_ms)) > stream_ms


def event_millis(ts: Column) -> Column:
    return floor_millis(ts)
