"""Order-dependent folds with caller-supplied functions.

Most folds the jobs need are associative (counts, sums, maxima, latest
values) and run as built-in aggregates or chunked running aggregates. A fold
whose step is arbitrary (``acc2 = step(key, value, acc)``) must visit a key's
records one after another in arrival order; these operators do that with
only the accumulator held per key:

- batch: rows are hash-partitioned by key and sorted within partitions by
  key and order, then streamed through ``mapInPandas`` in Arrow batches, so
  a key's records are never gathered into one list;
- stream: ``applyInPandasWithState`` keeps the accumulator per key under the
  checkpoint and skips records at or before the last applied position.

A key's fold is inherently sequential, so one task carries each key; prefer
the built-in forms whenever the step is associative.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

FOLD_OUT = "key string, acc string, n long"
FOLD_STATE = "acc string, n long, last_order string"


def ordered_fold(df: DataFrame, key: str, order: list[str], value: str,
                 init: Callable[[], str], step: Callable[[str, object, str], str],
                 changes: bool = False) -> DataFrame:
    """Fold each key's values in ``order``; the final accumulator per key, or every change.

    ``init`` gives the seed; ``step(key, value, acc)`` the next accumulator
    (text). Records without a key are left out. Output: key, acc, n (values folded so far); with ``changes`` one
    row per input row (plus its order columns), else one row per key.
    """
    ship_package(df.sparkSession)
    cols = [key, *order, value]
    sorted_rows = df.select(*cols).where(F.col(key).isNotNull()).repartition(F.col(key)).sortWithinPartitions(key, *order)
    names = ["key", "acc", "n", *(order if changes else [])]
    schema = FOLD_OUT if not changes else ", ".join(
        [FOLD_OUT] + [f"{f.name} {f.dataType.simpleString()}" for f in df.select(*order).schema.fields])

    def run(batches):
        current, acc, n = None, None, 0
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                k = getattr(row, key)
                if k != current:
                    if current is not None and not changes:
                        out.append((current, acc, n))
                    current, acc, n = k, init(), 0
                acc = step(k, getattr(row, value), acc)
                n += 1
                if changes:
                    out.append((k, acc, n, *[getattr(row, c) for c in order]))
            if out:
                yield pd.DataFrame(out, columns=names)
        if current is not None and not changes:
            yield pd.DataFrame([(current, acc, n)], columns=["key", "acc", "n"])

    return sorted_rows.mapInPandas(run, schema)


def stream_fold_function(init: Callable[[], str], step: Callable[[str, object, str], str], order: list[str],
                         value: str):
    """State function for ``applyInPandasWithState`` applying the fold to each key's new records."""

    def apply(key, pdfs, state):
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(order)
        acc, n, last = state.get if state.exists else (init(), 0, None)
        last_pos = json.loads(last) if last is not None else None
        for row in pdf.to_dict("records"):
            pos = [row[c] for c in order]
            if last_pos is not None and pos <= last_pos:
                continue
            acc = step(key[0], row[value], acc)
            n += 1
            last_pos = pos
        state.update((acc, n, json.dumps(last_pos)))
        yield pd.DataFrame([(key[0], acc, n)], columns=["key", "acc", "n"])

    return apply


def stream_fold(df: DataFrame, key: str, order: list[str], value: str,
                init: Callable[[], str], step: Callable[[str, object, str], str]) -> DataFrame:
    """Streaming fold per key: emits the key's accumulator after each micro-batch that touches it.

    Records without a key are left out.
    """
    ship_package(df.sparkSession)
    fn = stream_fold_function(init, step, order, value)
    return df.select(key, *order, value).where(F.col(key).isNotNull()).groupBy(key).applyInPandasWithState(
        fn, FOLD_OUT, FOLD_STATE, "update", "NoTimeout")
