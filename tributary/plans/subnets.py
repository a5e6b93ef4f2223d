"""Inventory of a network by subnet, from what its hosts last reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.records import arrival_struct
from .network import read_net

NUMBER = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"^{NUMBER}(\.{NUMBER}){{3}}\z"
ALL_ONES = 0xFFFFFFFF


def address_bits(text: Column) -> Column:
    """The 32 bits of an address such as 10.0.7.1; null unless it is written exactly so."""
    part = F.split(text, r"\.")
    bits = sum(F.get(part, k).cast("long") * 256 ** (3 - k) for k in range(4))
    return F.when(text.rlike(ADDRESS), bits)


def address_text(bits: Column) -> Column:
    return F.concat_ws(".", *[F.shiftright(bits, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)])


def subnets(records: DataFrame) -> DataFrame:
    """Per subnet: hosts, active ones, and ones whose broadcast address is not the subnet's highest.

    A host is an address and counts as its last record with a valid address and netmask says. That is a
    ``max_by``, combined before the shuffle and unmoved by copies, so a chatty host is no burden.
    """
    valid = records.select("partition", "offset", F.col("value.inet").alias("inet"), F.col("value.broadcast").alias("broadcast"),
                           F.col("value.activeStatus").alias("active"), address_bits(F.col("value.inet")).alias("bits"),
                           address_bits(F.col("value.netmask")).alias("mask"))
    free = F.lit(ALL_ONES) - F.col("mask")  # the host part; ones alone if the mask is ones followed by zeros
    valid = valid.filter(F.col("bits").isNotNull() & (free.bitwiseAND(free + 1) == 0))
    last = F.max_by(F.struct("bits", "mask", "broadcast", "active"), arrival_struct())
    hosts = valid.groupBy("inet").agg(last.alias("host")).select("host.*")
    network = F.col("bits").bitwiseAND(F.col("mask"))
    right = F.col("broadcast").eqNullSafe(address_text(network + free))
    return hosts.groupBy(network.alias("network"), F.bit_count("mask").alias("prefix")).agg(
        F.count(F.lit(1)).alias("hosts"), F.count_if("active").alias("active"), F.count_if(~right).alias("wrong_broadcast")).withColumn(
        "network", address_text(F.col("network")))


def subnet_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known hosts, active hosts and hosts with a wrong broadcast address in each subnet."""
    return subnets(read_net(spark, base_dir, ("value", "partition", "offset")))


SUBNET_INVENTORY_SQL = r"""
WITH r AS (
  SELECT DISTINCT "partition", "offset", value.inet AS inet, value.netmask AS netmask, value.broadcast AS broadcast, value.activeStatus AS active
  FROM net_configs
  WHERE regexp_full_match(value.inet, '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.|$)){4}') AND value.inet NOT LIKE '%.'
    AND regexp_full_match(value.netmask, '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.|$)){4}') AND value.netmask NOT LIKE '%.'),
b AS (
  SELECT *, list_reduce([CAST(x AS BIGINT) FOR x IN string_split(inet, '.')], lambda a, x: a * 256 + x) AS host,
         format('{:032b}', list_reduce([CAST(x AS BIGINT) FOR x IN string_split(netmask, '.')], lambda a, x: a * 256 + x)) AS mask
  FROM r),
h AS (
  SELECT DISTINCT ON (inet) *, length(replace(mask, '0', '')) AS prefix FROM b
  WHERE mask NOT LIKE '%01%' ORDER BY inet, "offset" DESC, "partition" DESC),
s AS (SELECT *, host >> (32 - prefix) << (32 - prefix) AS low FROM h),
t AS (
  SELECT *, concat_ws('.', low >> 24, (low >> 16) & 255, (low >> 8) & 255, low & 255) AS network, low + (1::BIGINT << (32 - prefix)) - 1 AS high FROM s)
SELECT network, CAST(prefix AS INTEGER) AS prefix, count(*) AS hosts, count(*) FILTER (active) AS active,
       count(*) FILTER (broadcast IS DISTINCT FROM concat_ws('.', high >> 24, (high >> 16) & 255, (high >> 8) & 255, high & 255)) AS wrong_broadcast
FROM t GROUP BY ALL
"""
