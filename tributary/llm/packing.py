"""Packing of tokenised documents into as few training sequences of a fixed length as possible.

Only the histogram of piece lengths decides how sequences are filled, so the work of the solver
does not grow with the corpus. A configuration is a multiset of lengths that fits one sequence.
The configuration linear program (cover every piece, use the fewest sequences) is solved by
multiplicative weights: lengths that lag behind gain weight, and a knapsack dynamic program finds
the configuration worth most under these weights. Counts are rounded down to whole sequences and
what is left is packed best-fit. Pieces then find their place by their rank within their length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.byte_bpe import encode, encoding
from tributary.llm.common import map_batches, read_table, stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

# Pieces of one length ranked in one task.
RANKED_PIECES = 50_000

# A length's weight, at first higher for longer pieces, which are harder to place, is multiplied by up to
# exp(WEIGHT_STEP) as the share of its pieces that wait grows from 0 to 1.
WEIGHT_STEP = 0.1

Configuration = tuple[tuple[int, int], ...]  # (length, how many of it), longest first


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length and ids_crc32, and on request the ids as packed little-endian
    unsigned 32-bit integers. Only longer documents are cut; their first piece takes the remainder.
    A null or empty text is the end id alone. Repeated rows give repeated pieces.
    """
    def cut_batches(batches):
        coder = encoding(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.append(encode(text or "", coder), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for k, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    packed = ids[start:end].tobytes()
                    rows.append((doc_id, k, start, end - start, zlib.crc32(packed), packed if with_ids else None))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            n = 5 + with_ids
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:n], types[:n], strict=True)], names[:n])

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return map_batches(docs.select("doc_id", "text"), cut_batches, schema)


def full_configurations(lengths: np.ndarray, worth: np.ndarray, capacity: int) -> Iterator[dict[int, int]]:
    """Knapsack by dynamic programming: positions in ``lengths`` (ascending), and how many of each, worth most together.

    The best configuration comes first. The same table tells the best one with any given piece in it; of those,
    the ones that fill a sequence as well follow, from the most worth down.
    """
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        n = np.searchsorted(lengths, room, "right")
        values = best[room - lengths[:n]] + worth[:n]
        k = int(values.argmax())
        best[room], taken[room] = values[k], k
    filled = 0
    for first in np.argsort(-(best[capacity - lengths] + worth), kind="stable").tolist():
        chosen, room = Counter([first]), capacity - int(lengths[first])
        while room >= lengths[0] and (k := int(taken[room])) >= 0:
            chosen[k] += 1
            room -= int(lengths[k])
        if capacity - room >= filled:
            filled = filled or capacity - room
            yield dict(chosen)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Configuration, int]]:
    """Best-fit decreasing on a histogram; sequences filled alike are handled together."""
    open_by_room: dict[int, Counter[Configuration]] = {capacity: Counter()}
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            room = min((r for r, found in open_by_room.items() if r >= length and found), default=capacity)
            here = open_by_room[room]
            filled, copies = next(iter(here.items())) if here else ((), n)
            each = min(room // length, n)
            copies = min(copies, n // each)
            if here:
                here[filled] -= copies
                here += Counter()
            open_by_room.setdefault(room - each * length, Counter())[(*filled, (length, each))] += copies
            n -= copies * each
    return [(filled, copies) for found in open_by_room.values() for filled, copies in found.items()]


def configurations(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[Configuration, int]]:
    """Configurations, and how many sequences use each, that hold exactly the pieces of a histogram."""
    lengths = np.array(sorted(counts), np.int64)
    total = np.array([counts[x] for x in lengths.tolist()], np.float64)
    waiting, used = total.copy(), Counter()
    # Each round's best configuration uses up a length, so there are no more rounds than lengths.
    while (some := np.flatnonzero(waiting >= 1)).size:
        worth = lengths[some] * np.exp(WEIGHT_STEP * (waiting[some] / total[some] + lengths[some] / capacity))
        for k, found in enumerate(full_configurations(lengths[some], worth, capacity)):
            chosen = {some[j]: n for j, n in found.items()}
            if k == 0 and sum(int(lengths[j]) * n for j, n in chosen.items()) < capacity * (1 - WEIGHT_STEP):
                waiting[:] = 0  # what is left can't fill sequences
                break
            copies = min(waiting[j] / n for j, n in chosen.items())
            if k and copies < 1:
                continue
            for j, n in chosen.items():
                waiting[j] -= n * copies
            used[tuple(sorted(((int(lengths[j]), n) for j, n in chosen.items()), reverse=True))] += copies
    left, plan = Counter(counts), Counter()
    for filled, copies in used.items():
        whole = min(int(copies), *(left[length] // n for length, n in filled))
        plan[filled] += whole
        left.subtract({length: n * whole for length, n in filled})
    for filled, copies in best_fit(+left, capacity):
        plan[filled] += copies
    return [(filled, copies) for filled, copies in plan.items() if copies]


def places(plan: list[tuple[Configuration, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, in the order of their ranks from 0.

    One row per configuration and length: length, first rank, rank after the last, pieces in one
    sequence, first sequence, place of the first piece in a sequence.
    """
    rows, next_rank, sequence = [], Counter(), 0
    for filled, copies in plan:
        offset = 0
        for length, n in filled:
            rows.append((length, next_rank[length], next_rank[length] + n * copies, n, sequence, offset))
            next_rank[length] += n * copies
            offset += n * length
        sequence += copies
    return rows


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id, and offset, the token's place in that sequence where the piece starts.

    ``pieces`` is a stored table with doc_id, piece and length (1 to ``capacity``). No piece is cut
    or dropped; sequences are gapless from 0. Only the histogram, of at most ``capacity`` rows,
    reaches the Spark driver, and what is broadcast back has a bound set by ``capacity`` alone.
    """
    spark = pieces.sparkSession
    blocks = pieces.count() // RANKED_PIECES + 1
    dealt = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    sizes = dealt.groupBy("length", "_block").agg(F.count("*").alias("_size"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_size").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(sizes, ["length", "_block"])
    slots = spark.createDataFrame(places(configurations(counts, capacity)), "length bigint, _from bigint, _to bigint, "
                                  "_each bigint, _sequence bigint, _offset bigint")
    rank = F.col("_before") + F.col("_rank")
    place = rank - F.col("_from")
    return ranked.join(F.broadcast(slots), "length").where((rank >= F.col("_from")) & (rank < F.col("_to"))).select(
        *pieces.columns, (F.col("_sequence") + F.floor(place / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + place % F.col("_each") * F.col("length")).alias("offset"))


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's token pieces with their places in as few sequences as possible."""
    return pack(stored(token_pieces(docs, vocabulary, capacity), "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 2048 tokens over all documents, a row per piece."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(read_table(spark, folder, "documents"), vocabulary)
