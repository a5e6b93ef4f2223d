"""Inputs and stored states that once went wrong: dumps of many files, damaged commits, text after JSON."""

import pytest
from pyspark.sql import functions as F

from tributary.functions import instants, json_values, text
from tributary.operators.fold import ordered_fold
from tributary.operators.tables import PartedTable
from tributary.plans import network, streams

from .helpers import assert_same, rows


def test_streams_read_dumps_of_many_files(spark, odd_dir, scratch):
    records = spark.read.parquet(f"{odd_dir}/net_configs.parquet")
    records.repartition(5).write.parquet(f"{scratch}/net_configs.parquet")
    expected = rows(network.netmask_count(spark, odd_dir))
    assert_same(rows(streams.netmask_count_stream(spark, scratch)), expected)
    assert_same(rows(streams.netmask_count_stream(spark, odd_dir)), expected)


def test_damaged_commits_are_an_error(spark, scratch):
    table = PartedTable(spark, f"{scratch}/t", "k long")
    assert table.last_batch is None and table.commit(1, spark.range(3).selectExpr("id AS k", "int(id) AS part"))
    with open(f"{scratch}/t/_commits/batch_id=1/part-damaged.parquet", "wb") as file:  # deliberately not a Parquet file
        file.write(b"PAR1 damaged")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        PartedTable(spark, f"{scratch}/t", "k long")


@pytest.mark.parametrize(("value", "valid"), [
    ('{"a": 1}', True), ('{"a": {"b": "}"}} ', True), ('{"a": 1} junk', False), ('{"a": 1}{}', False), ('{"a": 1},{"b": 2}', False),
    ('{"a": 1}]', False), ('{"a": 1}} x', False), ('{"a": 1},"w": 2', False), ('{"a": 1', False)])
def test_text_after_an_object_is_rejected(spark, value, valid):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(json_values.is_object(json_values.parse(F.col("v")))).first()[0] is valid


def test_lenient_integers(spark):
    texts = ['"7d"', '"7"', '" 12.9 "', '"NaN"', "3.7", "true", "null", '"-1e2"', "[1]"]
    df = spark.createDataFrame([(f'{{"a": {t}}}',) for t in texts], "v string")
    found = df.select(json_values.lenient_int(json_values.field(json_values.parse(F.col("v")), "a"))).collect()
    assert [r[0] for r in found] == [0, 7, 12, 0, 3, 1, 0, -100, 0]


def test_far_dates_and_line_separators(spark):
    row = spark.range(1).select(
        instants.floor_millis(F.lit("9999-12-31 23:59:59.999999").cast("timestamp")), instants.floor_millis(F.lit("1969-12-31 23:59:59.9995").cast("timestamp")),
        text.json_string_literal(F.lit("a b\u0085"))).first()
    assert row[0] == 253402300799999 and row[1] == -1 and row[2].startswith('"a') and row[2].endswith('"')


def test_folds_leave_out_records_without_a_key(spark):
    df = spark.createDataFrame([(None, 1, "x"), ("k", 2, "y")], "key string, at int, v string")
    assert [tuple(r) for r in ordered_fold(df, "key", ["at"], "v", lambda: "seed", lambda k, v, acc: f"{v}:{acc}").collect()] == [("k", "y:seed", 1)]
