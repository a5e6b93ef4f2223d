"""Documents whose sets of word shingles overlap in most of their members, joined by signature trees.

A document's signature is a bitmap of its shingles and their number. In a tree over signatures each
node holds the bits that its documents have between them and the range of their sizes, which bound
how many shingles documents below two nodes can share. Walking two trees at once drops a pair of
nodes, with all pairs below it, as soon as that bound is too low.

Trees are built only over documents that may be linked. Two similar sets share one of their first
shingles in any fixed order, here with shingles of widespread passages last. Documents that share
such a shingle go through a tree of signatures; those left connected form an island, and a second
tree checks the pairs of each island on the whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from tributary.llm.common import broadcast_if_small, join_groups, map_batches, numbered, read_table, stored, word_blocks
from tributary.llm.components import connected_components

SHINGLE_WORDS = 5

# Two sets are linked if they share this many percent of their union.
LINKED_PERCENT = 80

# Odd multipliers that mix the hashes of a shingle's words.
MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

# Bits of a bitmap for each shingle, rounded up to a power of two, and the fewest bits.
SHINGLE_BITS = 2
LEAST_BITS = 1024

# Shingles are counted in this many slots. A slot is common if some task finds in it COMMON times the mean and COMMON shingles at least.
SLOTS = 1 << 22
COMMON = 8

# Nodes below a node, and pairs of nodes that are compared at once.
FANOUT = 8
COMPARED_PAIRS = 1 << 14

# Documents that share a first shingle and go through one tree; of a larger group each is taken to be near its first one.
GROUP_DOCUMENTS = 2048

# Shingles of an island's documents in one task; a larger island is dealt out as pairs of such blocks.
BLOCK_SHINGLES = 1 << 20


def shingle_set(text: str | None) -> np.ndarray:
    """Hashes of a text's distinct shingles, ascending. Fewer words make one shingle, no words none."""
    data, found = (text or "").encode().lower(), []
    for words in word_blocks(data, SHINGLE_WORDS - 1):
        if len(words) >= SHINGLE_WORDS:
            found.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))
    if not found:
        words = data.split()
        return np.array([xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    mixed = []
    for hashes in found:
        total = np.zeros(len(hashes) - SHINGLE_WORDS + 1, np.uint64)
        for k in range(SHINGLE_WORDS):
            total = (total ^ total >> np.uint64(29)) * MIX[0] + hashes[k:k + len(total)]
        total = (total ^ total >> np.uint64(32)) * MIX[1]
        mixed.append((total ^ total >> np.uint64(29)) * MIX[2])
    return np.unique(np.concatenate(mixed))


def slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def common_slots(docs: DataFrame) -> np.ndarray:
    """Which slots hold shingles of widespread passages: SLOTS flags, whatever the size of the corpus.

    They only set the order of shingles, any of which gives the same links.
    """
    def count_batches(batches):
        counts = np.zeros(SLOTS, np.int32)
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts[slots(shingle_set(text))] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts >= COMMON * max(1, counts.mean())))], ["slot"])

    flags = np.zeros(SLOTS, bool)
    flags[[r["slot"] for r in map_batches(docs.select("text"), count_batches, "slot bigint").distinct().collect()]] = True
    return flags


def first_shingles(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """As many shingles as a linked set can lack, and one more, in the order that all sets follow."""
    last = common[slots(shingles)]
    needed = -(-LINKED_PERCENT * len(shingles) // 100)
    return np.concatenate([shingles[~last], shingles[last]])[:len(shingles) - needed + 1]


def shingle_bitmap(shingles: np.ndarray) -> np.ndarray:
    width = max(LEAST_BITS, 1 << (SHINGLE_BITS * len(shingles)).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(shingles % np.uint64(width)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


def signatures(docs: DataFrame, row: str, common: np.ndarray) -> DataFrame:
    """row, doc_id, n_shingles, digest of the set, its first shingles and its bitmap, for each text with words."""
    flags = docs.sparkSession.sparkContext.broadcast(np.packbits(common))

    def sign_batches(batches):
        common = np.unpackbits(flags.value).astype(bool)
        for batch in batches:
            sets = [shingle_set(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch[row], batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([first_shingles(s, common).view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array([shingle_bitmap(s).tobytes() for s in sets], pa.binary())],
                ["row", "doc_id", "n_shingles", "digest", "first_shingles", "bitmap"])

    return map_batches(docs.select(row, "doc_id", "text"), sign_batches,
                       "row bigint, doc_id bigint, n_shingles bigint, digest binary, first_shingles array<bigint>, bitmap binary")


def possible_pairs(bitmaps: list[np.ndarray], sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of signatures whose sets can be linked, from a walk over their tree against itself."""
    order = np.argsort(sizes, kind="stable")
    spare = sizes - np.array([np.bitwise_count(bitmap).sum(dtype=np.int64) for bitmap in bitmaps])
    width = max(map(len, bitmaps))
    # A shorter bitmap is repeated, which sets a bit wherever a shingle of its set can have one.
    times = width // np.array([len(bitmap) for bitmap in bitmaps])
    wide = np.array([np.tile(bitmaps[k], times[k]) for k in order])
    # Of each node: bits, how often they repeat at least, least and greatest size, and by how many at most a set has more shingles than bits.
    levels = [(wide, times[order], sizes[order], sizes[order], spare[order])]
    while len(levels[-1][0]) > 1:
        starts = np.arange(0, len(levels[-1][0]), FANOUT)
        levels.append(tuple(combine.reduceat(values, starts) for combine, values in
                            zip((np.bitwise_or, np.minimum, np.minimum, np.maximum, np.maximum), levels[-1], strict=True)))
    pending = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while pending:
        level, a, b = pending.pop()
        if len(a) > COMPARED_PAIRS:
            pending += [(level, a[COMPARED_PAIRS:], b[COMPARED_PAIRS:]), (level, a[:COMPARED_PAIRS], b[:COMPARED_PAIRS])]
            continue
        bits, times, least, greatest, spare = levels[level]
        shared = np.bitwise_count(bits[a] & bits[b]).sum(1, dtype=np.int64) // np.minimum(times[a], times[b]) + np.minimum(spare[a], spare[b])
        shared = np.minimum(shared, np.minimum(greatest[a], greatest[b]))
        near = (100 + LINKED_PERCENT) * shared >= LINKED_PERCENT * (least[a] + least[b])
        if level == 0:
            near &= a < b
            yield order[a[near]], order[b[near]]
        elif (near := near | (a == b)).any():
            below = np.arange(FANOUT)
            a, b = (x.ravel() for x in np.broadcast_arrays((a[near, None] * FANOUT + below)[:, :, None], (b[near, None] * FANOUT + below)[:, None, :]))
            there = (a <= b) & (b < len(levels[level - 1][0]))
            pending.append((level - 1, a[there], b[there]))


def spanning_links(bitmaps: list[np.ndarray], sizes: np.ndarray, linked: Callable[[int, int], bool] = lambda a, b: True) -> list[tuple[int, int]]:
    """Links that connect what all possible pairs for which ``linked`` holds would connect."""
    label = np.arange(len(sizes))
    links = []
    for a, b in possible_pairs(bitmaps, sizes):
        apart = label[a] != label[b]
        for one, two in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
            if label[one] != label[two] and linked(one, two):
                links.append((one, two))
                label[label == label[two]] = label[one]
    return links


def link_groups(members: DataFrame, whole_sets: bool) -> DataFrame:
    """Links (a, b: rows) within each row's ``members`` (row, n_shingles, bitmap, and shingles if ``whole_sets``)."""
    def link_batches(batches):
        for batch in batches:
            links = []
            for group in batch["members"]:
                rows, sizes = (group.values.field(name).to_numpy() for name in ("row", "n_shingles"))
                bitmaps = [np.frombuffer(bitmap, np.uint64) for bitmap in group.values.field("bitmap").to_pylist()]
                if whole_sets:
                    sets = [np.frombuffer(x, np.uint64) for x in group.values.field("shingles").to_pylist()]

                    def linked(a, b, sets=sets, sizes=sizes):
                        shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                        return (100 + LINKED_PERCENT) * shared >= LINKED_PERCENT * (sizes[a] + sizes[b])

                    found = spanning_links(bitmaps, sizes, linked)
                else:
                    found = spanning_links(bitmaps, sizes)
                links += [(rows[a], rows[b]) for a, b in found]
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return map_batches(members.select("members"), link_batches, "a bigint, b bigint")


def possible_links(texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all rows of ``texts`` which can be linked by what their signatures tell."""
    shared = texts.select("row", "n_shingles", F.explode("first_shingles").alias("shingle"))
    frequent = broadcast_if_small(stored(shared.groupBy("shingle").count().where(F.col("count") > GROUP_DOCUMENTS).select("shingle"), "frequent-shingles"))
    often = stored(shared.join(frequent, "shingle"), "rows-of-frequent-shingles")
    first = broadcast_if_small(stored(often.groupBy("shingle").agg(F.min("row").alias("first")), "first-rows"))
    stars = often.join(first, "shingle").where("row <> first").select(F.col("first").alias("a"), F.col("row").alias("b"))
    found = F.sort_array(F.collect_list(F.struct("n_shingles", "row")))
    groups = shared.join(frequent, "shingle", "left_anti").repartition("shingle").groupBy("shingle").agg(found.alias("found")).where(F.size("found") > 1)

    def near_size(member, at):
        """Whether the next smaller or larger set of the group is near enough in size."""
        before, after = F.get("found", at - 1)["n_shingles"], F.get("found", at + 1)["n_shingles"]
        size = member["n_shingles"]
        return F.coalesce(100 * before >= LINKED_PERCENT * size, F.lit(False)) | F.coalesce(100 * size >= LINKED_PERCENT * after, F.lit(False))

    # Near copies share most of their first shingles, which then have the same rows.
    groups = groups.select(F.transform(F.filter("found", near_size), lambda member: member["row"]).alias("rows")).where(F.size("rows") > 1).distinct()
    signed = groups.select(F.xxhash64("rows").alias("group"), F.explode("rows").alias("row")).join(texts.select("row", "n_shingles", "bitmap"), "row")
    return link_groups(signed.groupBy("group").agg(F.collect_list(F.struct("row", "n_shingles", "bitmap")).alias("members")), False).unionByName(stars)


def links_of_islands(docs: DataFrame, row: str, islands: DataFrame) -> DataFrame:
    """Links (a, b) among the rows of each island (row, island, n_shingles, bitmap), checked on their whole sets."""
    def set_batches(batches):
        for batch in batches:
            sets = pa.array([shingle_set(text).tobytes() for text in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).columns, sets], ["row", "island", "n_shingles", "bitmap", "one", "two", "shingles"])

    sizes = islands.groupBy("island").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    dealt = stored(islands.join(sizes, "island").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                   .select("row", "island", "n_shingles", "bitmap", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")), "dealt-islands")
    texts = docs.select(F.col(row).alias("row"), "text").join(broadcast_if_small(dealt, "1 + length(bitmap) / 16"), "row")
    sets = map_batches(texts.select("row", "island", "n_shingles", "bitmap", "one", "two", "text"), set_batches,
                       "row bigint, island bigint, n_shingles bigint, bitmap binary, one int, two int, shingles binary")
    members = sets.groupBy("island", "one", "two").agg(F.collect_list(F.struct("row", "n_shingles", "bitmap", "shingles")).alias("members"))
    return link_groups(members.where(F.size("members") > 1), True)


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links, a row per input row.

    Documents are linked if their sets of shingles share LINKED_PERCENT of their union. A null text,
    or one without words, has an empty set and is linked with nothing. Texts with equal sets are
    one node, however many there are. Rows may repeat, and a null doc_id names no component unless all
    its members are null.
    """
    rows, row = numbered(docs)
    signed = stored(signatures(rows, row, common_slots(docs)), "signatures")
    first = F.min(F.struct("row", "n_shingles", "first_shingles", "bitmap")).alias("first")
    texts = stored(signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("n"), first)
                   .select("digest", "least_id", "n", "first.*"), "distinct-sets")
    islands = connected_components(possible_links(texts)).withColumnRenamed("component", "island").withColumnRenamed("node", "row")
    signed_islands = stored(islands.join(texts.select("row", "n_shingles", "bitmap"), "row"), "islands")
    components = connected_components(links_of_islands(rows, row, signed_islands)).withColumnRenamed("node", "row")
    placed = texts.select("digest", "n", "row", "least_id").join(components, "row", "left").withColumn("component", F.coalesce("component", "row"))
    named = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = stored(placed.join(named, "component").select("digest", "n", "component_id"), "similar-sets")
    linked = join_groups(signed.where("n_shingles > 0").select("doc_id", "n_shingles", "digest"), groups, "digest", "n")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.select("doc_id", "n_shingles", "component_id").unionByName(alone)


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its distinct shingles and its component of similar documents."""
    return similar_documents(read_table(spark, folder, "documents"))
