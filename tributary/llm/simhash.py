"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint is embedded as its bit counts in short segments. Each differing bit changes one
count by one, so the Manhattan distance of two embeddings is a lower bound of the Hamming distance.
Points within a distance r are found on grids: with the axes in g groups, two such points agree
exactly on g - r groups at least, so they share a cell of one of the grids over g - r groups.
Pairs in a cell that pass the lower bound are verified on the fingerprints themselves.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tributary.llm.common import broadcast_if_small, join_groups, map_batches, numbered, read_table, scratch, stored, word_blocks
from tributary.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# A segment is a pair of bits. This has the lower bit of each pair set.
LOWER_BITS = 0x5555555555555555

# Groups of axes beyond the distance: more make cells smaller, and put each fingerprint in more of them.
SPARE_GROUPS = 3

# Fingerprints of a cell compared in one task; a larger cell is dealt out as pairs of such blocks.
CELL_BLOCK = 1_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    Words are split at ASCII white space and A-Z lower-cased. Repeated shingles count each time. A
    text of fewer words is one shingle; one without words has fingerprint 0.
    """
    data = text.encode().lower()
    count, n = np.zeros(64, np.int64), 0
    for words in word_blocks(data, shingle_words - 1):
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
        hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(hashes)
    if not n:
        words = data.split()
        return xxh64_intdigest(b" ".join(words), HASH_SEED) if words else 0
    return int(np.packbits(2 * count > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint of each whole text, as a signed 64-bit integer; null counts as empty."""
    def hash_batches(batches):
        for batch in batches:
            found = np.array([fingerprint(text or "", shingle_words) for text in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return map_batches(docs.select("doc_id", "text"), hash_batches, "doc_id bigint, fingerprint bigint")


def bit_counts(found):
    """Embedding of fingerprints: the bit count of each pair of bits, written as that many ones from the lower bit up.

    In this form the Manhattan distance of two embeddings is the number of bits in which they differ.
    """
    lower, upper = found & LOWER_BITS, (found >> 1) & LOWER_BITS
    return (lower | upper) | ((lower & upper) << 1)


def grid_masks(max_bits: int) -> list[int]:
    """For each grid the bits of the embedding, all axes of its groups, that name a point's cell."""
    groups = max_bits + SPARE_GROUPS
    axes = [sum(3 << 2 * axis for axis in range(k, 32, groups)) for k in range(groups)]
    return [sum(chosen) for chosen in combinations(axes, SPARE_GROUPS)]


def linked_in_cell(found: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``max_bits`` would: each to the least of its group."""
    points = bit_counts(found)
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= max_bits
    a, b = np.nonzero(near)
    close = np.bitwise_count(found[a] ^ found[b]) <= max_bits
    a, b = a[close], b[close]
    label = np.arange(len(found))
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        if (new == label).all():
            break
        label = new[new]
    far = label != np.arange(len(found))
    return found[far], found[label[far]]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) among a table of distinct fingerprints whose components are those of all pairs within ``max_bits``."""
    def cell_batches(batches):
        masks = np.array(grid_masks(max_bits), np.uint64)
        for batch in batches:
            found = batch["fingerprint"].to_numpy().view(np.uint64)
            cells = (bit_counts(found)[:, None] & masks).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(found.view(np.int64), len(masks))), pa.array(np.tile(np.arange(len(masks), dtype=np.int32), len(found))), pa.array(cells)],
                ["fingerprint", "grid", "cell"])

    def link_batches(batches):
        for batch in batches:
            pairs = [linked_in_cell(np.array(found, np.int64).view(np.uint64), max_bits) for found in batch["members"].to_pylist()]
            ends = [np.concatenate([p[k] for p in pairs] or [np.zeros(0, np.uint64)]).view(np.int64) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

    cells = map_batches(distinct.select("fingerprint"), cell_batches, "fingerprint bigint, grid int, cell bigint")
    sizes = cells.groupBy("grid", "cell").count().where(F.col("count") > CELL_BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / CELL_BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (cells.join(sizes, ["grid", "cell"], "left").withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    task = ["grid", "cell", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")]
    members = dealt.groupBy(*task).agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return map_batches(members.select("members"), link_batches, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over links, a row per input row.

    Documents are linked if their fingerprints differ in ``max_bits`` bits at most. Texts without
    words share fingerprint 0 and are linked like any other. A null doc_id names no component unless
    all its members are null.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "distinct-fingerprints")
    components = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = stored(placed.join(named, "component").select("fingerprint", "n", "component_id"), "near-groups")
    return join_groups(found, groups, "fingerprint", "n").select("doc_id", "fingerprint", "component_id")


def distinct_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The row with the smallest doc_id of each component, with all its columns; one without a doc_id if all are."""
    rows, row = numbered(docs)
    with scratch(docs.sparkSession):
        found = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words, max_bits)
        ids = rows.select(F.col(row).alias("row"), "doc_id")
        placed = stored(found.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row"), "placed-rows")
        first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row"))
        kept = placed.groupBy("component_id").agg(first.alias("first")).select("first.row")
        copies = stored(placed.join(kept, "row", "left_anti").select(F.col("row").alias(row)), "copies", lasting=True)
    return rows.join(broadcast_if_small(copies), row, "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its component of near-duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
