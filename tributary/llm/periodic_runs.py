"""Stretches of a text in which the same few words repeat over and over.

Such runs are found by catching squares. For each power of two L, a text's words fall into blocks
of L. As soon as a block is complete, a catcher waits for its words to come again: every word that is
appended completes a suffix of L words, which is compared with the block that began L to 2L - 1 words
before it. A suffix that equals the block tells a period. If the words around them repeat with it, the squares of that
period merge into one run, which then grows as far as the period holds.

The comparisons of all appended words are made at once for each L, on hashes of the words' prefix sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import map_batches, read_table

# A run has this many words at least, and repeats its period as often. The search needs four repeats or more.
LEAST_WORDS = 6
LEAST_REPEATS = 4

# An odd number whose powers weigh the words of a hash.
BASE = 0x9E3779B97F4A7C15

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def period_bounds(words: np.ndarray, inside: int, period: int) -> tuple[int, int]:
    """Start and end of the stretch around the position ``inside`` in which words ``period`` apart are equal."""
    start, end, step = inside, inside, period
    while start:
        unequal = np.flatnonzero(words[max(0, start - step):start] != words[max(0, start - step) + period:start + period])
        start = max(0, start - step) + (unequal[-1] + 1 if len(unequal) else 0)
        if len(unequal):
            break
        step *= 2
    step = period
    while end < len(words) - period:
        last = min(end + step, len(words) - period)
        unequal = np.flatnonzero(words[end:last] != words[end + period:last + period])
        end = end + unequal[0] if len(unequal) else last
        if len(unequal):
            break
        step *= 2
    return int(start), int(end) + period


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in ``words`` (numbers, equal for equal words), in order."""
    n, found = len(words), []
    power = np.full(n + 1, BASE, np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), (words.astype(np.uint64) * power[:n]).cumsum(dtype=np.uint64)])

    def repeats(at, period, length):
        """Whether the ``length`` words from ``at`` on come again ``period`` words later."""
        return (sums[at + length] - sums[at]) * power[period - 1] == sums[at + period + length] - sums[at + period]

    size = 1
    while n >= max(LEAST_WORDS, LEAST_REPEATS * size):
        hashes = sums[size:] - sums[:-size]
        suffix = np.arange(size, len(hashes))
        block = (suffix // size - 1) * size
        caught = hashes[block] * power[suffix - block - 1] == hashes[suffix]
        if caught.any():
            block, period = block[caught], (suffix - block)[caught]
            # A long enough run holds three periods from its first whole block on.
            whole = block + 3 * period <= n
            block, period = block[whole], period[whole]
            holds = repeats(block, period, 2 * period)
            block, period = block[holds], period[holds]
            # The first block of a run stands for all others.
            before = np.maximum(block - size, 0)
            first = (block == 0) | ~repeats(before, period, block - before)
            block, period = block[first], period[first]
            if found and len(block):
                # Where a shorter period holds, this one is a multiple of it.
                starts, lengths, _ = np.array(sorted(found)).T
                ends = np.maximum.accumulate(starts + lengths)
                around = np.searchsorted(starts, block, "right") - 1
                inside = (around >= 0) & (ends[around] >= block + 3 * period)
                block, period = block[~inside], period[~inside]
            runs = {(*period_bounds(words, at, every), every) for at, every in zip(block.tolist(), period.tolist(), strict=True)}
            found += [(start, end - start, every) for start, end, every in runs if end - start >= max(LEAST_WORDS, LEAST_REPEATS * every)]
        size *= 2
    return sorted((start, length, period) for start, length, period in found)


def text_runs(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words without the repeats, which are the words of a run after its first period."""
    words = (text or "").encode().split()
    number = {word: k for k, word in enumerate(dict.fromkeys(words), 1)}
    runs = find_runs(np.fromiter(map(number.get, words), np.int64, len(words)))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[k] for k in np.flatnonzero(kept).tolist()]
    return runs, b" ".join(words).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length, period, in words) and collapsed, the text without repeats, of every row.

    Words are split at ASCII white space and joined by single spaces. A null or empty text has no
    words. Each row is judged by itself, whatever its doc_id.
    """
    def run_batches(batches):
        for batch in batches:
            found = [text_runs(text) for text in batch["text"].to_pylist()]
            runs = pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in runs] for runs, _ in found], pa.list_(RUN))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], runs, pa.array([text for _, text in found], pa.string())], ["doc_id", "runs", "collapsed"])

    return map_batches(docs.select("doc_id", "text"), run_batches,
                       "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its longest run, and digests of all runs and of the text without repeats."""
    # Of equally long runs the first, then the one with the shortest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = collapse_runs(docs).select("doc_id", "runs", "collapsed", longest.alias("longest"))
    length, period = F.col("longest.length"), -F.col("longest.col3")
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.col2")).alias("start"), length.alias("length"),
                        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The report over a folder's documents."""
    return run_report(read_table(spark, folder, "documents"))
