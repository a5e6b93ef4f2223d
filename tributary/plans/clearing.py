"""Clearing of transfers, so that no account is overdrawn.

Each account starts with nothing. Its transfers are taken in arrival order; one that takes out more than
the balance covers is declined whole, and later ones build on the balance as it then stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.floored import floored_sums
from ..sources.records import offset_chunk
from .balances import CHANGE_CHUNK_OFFSETS, accepted_transfers, read_transfers


def cleared_transfers(transfers: DataFrame, chunk_offsets: int = CHANGE_CHUNK_OFFSETS) -> DataFrame:
    """Each transfer (partition, offset, key, amount) with whether it cleared, and its account's balance after it."""
    return floored_sums(transfers.select("partition", "offset", "key", "amount"), "key", ["offset", "partition"], "amount", offset_chunk(chunk_offsets))


def transfer_clearing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All accepted transfers with an account, cleared or declined."""
    return cleared_transfers(accepted_transfers(read_transfers(spark, base_dir)))
