"""The chunked running aggregate equals a brute-force walk, whatever the chunk size."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators.scan import Running, running
from tributary.sources.records import offset_chunk

row = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), st.integers(0, 2),
                st.one_of(st.none(), st.integers(-5, 5)))


def brute(rows):
    out = {}
    df = pd.DataFrame(rows, columns=["k", "offset", "partition", "v"]).sort_values(["k", "offset", "partition"])
    for k, g in df.groupby("k"):
        n, s, m, last = 0, 0, None, None
        for r in g.itertuples():
            prev_last = last
            n += 1
            if r.v == r.v and r.v is not None:
                s += int(r.v)
                m = int(r.v) if m is None else max(m, int(r.v))
                last = int(r.v)
            out[(r.offset, r.partition)] = (n, s, m, last, prev_last)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40, unique_by=lambda r: (r[1], r[2])), st.sampled_from([1, 3, 8, 1000]))
def test_running_matches_brute_force(spark, rows, chunk):
    df = spark.createDataFrame(rows, "k string, offset long, partition int, v long")
    r = running(df, ["k"], ["offset", "partition"], offset_chunk(chunk), [
        Running("count", None, "n"), Running("sum", F.col("v"), "s"), Running("max", F.col("v"), "m"),
        Running("last", F.col("v"), "last"), Running("last", F.col("v"), "prev", inclusive=False),
    ])
    got = {(x["offset"], x["partition"]): (x["n"], x["s"], x["m"], x["last"], x["prev"]) for x in r.collect()}
    assert got == brute(rows)
