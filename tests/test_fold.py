"""The generic ordered fold equals a brute-force walk, in batch and as a stream."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from tributary.operators.fold import ordered_fold, stream_fold
from tributary.streaming.io import read_log_stream, run_to_end


def seed():
    return "aggregated"


def prepend_offset(key, value, acc):
    return f"{value}:{acc}"


ROWS = [("b", 3, 0, "x"), ("a", 1, 0, "p"), ("a", 1, 1, "q"), ("b", 0, 1, "y"), ("a", 0, 0, "o"),
        ("c", 9, 2, None), ("a", 5, 2, "r")]


def brute(changes=False):
    out, acc = [], {}
    for k, o, p, v in sorted(ROWS, key=lambda r: (r[0], r[1], r[2])):
        a, n = acc.get(k, (seed(), 0))
        acc[k] = (prepend_offset(k, v, a), n + 1)
        out.append((k, acc[k][0], acc[k][1], o, p))
    return sorted(out) if changes else sorted((k, a, n) for k, (a, n) in acc.items())


def test_batch_fold(spark):
    df = spark.createDataFrame(ROWS, "key string, offset long, partition int, v string")
    got = sorted(tuple(r) for r in ordered_fold(df, "key", ["offset", "partition"], "v", seed, prepend_offset).collect())
    assert got == brute()
    ch = ordered_fold(df, "key", ["offset", "partition"], "v", seed, prepend_offset, changes=True)
    assert sorted(tuple(r) for r in ch.collect()) == brute(changes=True)


def test_stream_fold_over_batches(spark, scratch):
    inbox = f"{scratch}/in"
    os.makedirs(inbox)
    ordered = sorted(ROWS, key=lambda r: (r[1], r[2]))
    for i, part in enumerate([ordered[:3], ordered[3:] + ordered[:1]]):  # the second file repeats a record
        pq.write_table(pa.table({"key": [r[0] for r in part], "offset": pa.array([r[1] for r in part], pa.int64()),
                                 "partition": pa.array([r[2] for r in part], pa.int32()),
                                 "v": [r[3] for r in part]}), f"{inbox}/part-{i}.parquet")
        # The file source takes new files oldest first; give them distinct modification times.
        os.utime(f"{inbox}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    schema = "key string, offset long, partition int, v string"
    stream = read_log_stream(spark, inbox, schema, max_files_per_trigger=1)
    folded = stream_fold(stream, "key", ["offset", "partition"], "v", seed, prepend_offset)
    run_to_end(folded.writeStream.outputMode("update").format("memory").queryName("folds"), f"{scratch}/ckpt")
    last = {}
    for r in spark.sql("SELECT * FROM folds").collect():
        if r["n"] >= last.get(r["key"], ("", -1))[1]:
            last[r["key"]] = (r["acc"], r["n"])
    assert sorted((k, a, n) for k, (a, n) in last.items()) == brute()
