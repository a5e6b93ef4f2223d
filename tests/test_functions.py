"""Column functions on hand-written edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from tributary.functions import json_values as J
from tributary.functions.instants import (
    instant_text_micros, instant_text_millis, parse_iso_instant_z, parse_space_datetime, parse_zoned_datetime,
)
from tributary.functions.text import split_drop_trailing


def _one(spark, values, fn, t="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {t}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_iso_instants(spark):
    got = _one(spark, ["2021-01-29T01:00:05.123999Z", "2021-01-29T01:00:01.5Z", "2021-01-29T01:00:00.123456789Z",
                       "2021-01-29T01:00:00", "2021-02-30T01:00:00Z", "2021-01-29 01:00:00Z", None], parse_iso_instant_z)
    assert got == [dt.datetime(2021, 1, 29, 1, 0, 5, 123999), dt.datetime(2021, 1, 29, 1, 0, 1, 500000),
                   dt.datetime(2021, 1, 29, 1, 0, 0, 123456), None, None, None, None]


def test_zoned_and_space_datetimes(spark):
    got = _one(spark, ["2021-01-29T01:00:00Z", "2021-01-29T02:00:00+01", "2021-01-29T06:30:00+0530",
                       "2021-01-28T17:00:00-08", "2021-01-29T06:30:00+05:30", "2021-01-29T01:00:00.125Z",
                       "2021-01-29T01:00:00", "yesterday"], parse_zoned_datetime)
    assert got[:4] == [dt.datetime(2021, 1, 29, 1, 0)] * 4
    assert got[4:] == [None] * 4
    got = _one(spark, ["2021-01-29 01:00:00", "2021-01-29T01:00:00", "2021/01/29 01:00:00", "2021-01-29 01:00",
                       "2021-01-29 01:00:00.5"], parse_space_datetime)
    assert got == [dt.datetime(2021, 1, 29, 1, 0)] + [None] * 4


def test_instant_text(spark):
    assert _one(spark, [0, 1500, 1611882005123], instant_text_millis, "long") == [
        "1970-01-01T00:00:00Z", "1970-01-01T00:00:01.500Z", "2021-01-29T01:00:05.123Z"]
    ts = [dt.datetime(2021, 1, 29, 1, 0), dt.datetime(2021, 1, 29, 1, 0, 0, 5000), dt.datetime(2021, 1, 29, 1, 0, 0, 5)]
    assert _one(spark, ts, instant_text_micros, "timestamp") == [
        "2021-01-29T01:00:00Z", "2021-01-29T01:00:00.005Z", "2021-01-29T01:00:00.000005Z"]


def test_split_drop_trailing(spark):
    got = _one(spark, ["of  it ", "", "  ", " a", "a b  "], lambda c: split_drop_trailing(c, " "))
    assert got == [["of", "", "it"], [""], [], ["", "a"], ["a", "b"]]
    got = _one(spark, ["flo,", ",", ",,", "x,,blue", "a,b,,"], lambda c: split_drop_trailing(c, ","))
    assert got == [["flo"], [], [], ["x", "", "blue"], ["a", "b"]]


def test_lenient_int(spark):
    # Amount fields made up for the test, including odd encodings.
    values = ['{"a":12.9}', '{"a":"42"}', '{"a":true}', '{"a":false}', '{"a":null}', '{"a":"abc"}', '{"a":-0.9}',
              '{"a":{"x":1}}', '{"a":" 7 "}', '{"a":2147483647}']
    got = _one(spark, values, lambda c: J.lenient_int(J.field(J.parse(c), "a")))
    assert got == [12, 42, 1, 0, 0, 0, 0, 0, 7, 2147483647]
