"""Observe rows while passing them on unchanged."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import ship_package


def tap(df: DataFrame, observation: Observation, action: Callable | None = None) -> DataFrame:
    """Count the rows into ``observation`` and run ``action(row)`` once per row.

    The count is an observed metric, filled in when the result is computed.
    The per-row action runs on executors in Arrow batches and the batches are
    passed on as they came, so the rows are not altered.
    """
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if action is None:
        return observed
    ship_package(df.sparkSession)

    def passthrough(batches):
        for batch in batches:
            for row in batch.to_pylist():
                action(row)
            yield batch

    return observed.mapInArrow(passthrough, df.schema)
