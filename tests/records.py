"""Build small topic logs in tests."""

from __future__ import annotations

import datetime as dt

ENVELOPE = "key string, value string, partition int, offset bigint, timestamp timestamp"
T0 = dt.datetime(2021, 1, 29, 1, 0, 0)


def log(spark, values, keys=None, partitions=None, offsets=None, times=None, value_type="string"):
    """A log of records in arrival order: offsets 0.. in partition 0 unless given."""
    n = len(values)
    keys = keys if keys is not None else [None] * n
    partitions = partitions if partitions is not None else [0] * n
    offsets = offsets if offsets is not None else list(range(n))
    times = times if times is not None else [T0 + dt.timedelta(seconds=i) for i in range(n)]
    schema = ENVELOPE.replace("value string", f"value {value_type}")
    return spark.createDataFrame(list(zip(keys, values, partitions, offsets, times)), schema)
