"""Removal of passages that repeat across documents, found with FM-indexes of parts of the corpus.

A window is a run of a fixed number of words; each word covered by a window that also starts
earlier in the corpus goes. Every window is named by its anchor, the short run of words in it with
the least hash, so equal windows have equal anchors. Only stretches whose anchor occurs more than
once can hold a repeat; these are dealt out by anchor into shards. Each shard builds an FM-index of
its distinct stretches, streams them through a backward search, and reports where matches reach a
whole window that starts earlier.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tributary.llm.common import join_groups, map_batches, read_table, stored, word_blocks
from tributary.llm.fm_index import SegmentIndex
from tributary.session import ship_package

WINDOW_WORDS = 20

# Words of an anchor; a power of two.
ANCHOR_WORDS = 4

# Stretches of one shard, about. An anchor with more is dealt out by whole windows.
SHARD_STRETCHES = 10_000

STRETCH = "struct<start:bigint,windows:int,anchor:bigint,split:boolean>"


def anchored_stretches(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each stretch of windows with the same anchor."""
    hashes, width = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), 1
    if len(words) < window:
        return hashes[:0].view(np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
    while width < ANCHOR_WORDS:
        hashes = (hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) ^ (hashes[width:] >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[width:]
        width *= 2
    least = np.lib.stride_tricks.sliding_window_view(hashes, window - ANCHOR_WORDS + 1).argmin(1)
    anchor = least + np.arange(len(least))
    starts = np.flatnonzero(np.diff(anchor, prepend=-1))
    return hashes[anchor[starts]].view(np.int64), starts, np.diff(starts, append=len(least)).astype(np.int32)


def shared_stretches(docs: DataFrame, window: int) -> DataFrame:
    """For each document the stretches whose anchor occurs more than once in the corpus."""
    def anchor_batches(batches):
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                before = 0
                for words in word_blocks((text or "").encode(), window - 1):
                    anchors, starts, windows = anchored_stretches(words, window)
                    yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(starts), pa.int64()), pa.array(anchors), pa.array(starts + before), pa.array(windows)],
                                                     ["doc_id", "anchor", "start", "windows"])
                    before += max(0, len(words) - window + 1)

    found = stored(map_batches(docs.select("doc_id", "text"), anchor_batches,
                               "doc_id bigint, anchor bigint, start bigint, windows int"), "anchors")
    repeated = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "repeated-anchors")
    shared = join_groups(found, repeated, "anchor", "n").withColumn("split", F.col("n") > SHARD_STRETCHES)
    return stored(shared.groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows", "anchor", "split")).alias("stretches")), "shared-stretches")


def units(stretches: list[dict]) -> list[tuple[int, int, int | None]]:
    """First window, number of windows and anchor of what is dealt out; of split stretches each window, without an anchor."""
    return [unit for s in stretches for unit in (
        [(s["start"] + k, 1, None) for k in range(s["windows"])] if s["split"] else [(s["start"], s["windows"], s["anchor"])])]


def earlier_ranges(shard: pd.DataFrame, window: int) -> pd.DataFrame:
    """For each stretch (words, doc_id, start) of a shard, the ranges of words in windows that start earlier in it too."""
    split = [text.split(b" ") for text in shard["words"]]
    sizes = np.array([len(words) + 1 for words in split])
    last = np.cumsum(sizes) - 1
    first = last - sizes + 1
    codes, _ = pd.factorize(np.array([word for words in split for word in (*words, b"")], object))
    # The empty word, which closes each stretch, becomes 0, and the others follow.
    closing = codes[last[0]]
    symbols = np.where(codes == closing, 0, codes + (codes < closing)).astype(np.int64)
    index = SegmentIndex(symbols, window)
    doc, place = np.repeat(shard["doc_id"].to_numpy(), sizes), np.repeat(shard["start"].to_numpy() - first, sizes) + np.arange(len(symbols))
    by_start = np.lexsort((place, doc))
    order = np.empty(len(symbols), np.int64)
    order[by_start] = np.cumsum((np.diff(doc[by_start], prepend=-1) != 0) | (np.diff(place[by_start], prepend=-1) != 0))
    earliest = np.minimum.reduceat(order[index.suffixes], index.group_start[:-1])
    group = index.window_groups(symbols, first, last)
    repeats = (group >= 0) & (earliest[group] < order)
    ranges = [[] for _ in split]
    for at in np.flatnonzero(repeats):
        k = int(np.searchsorted(last, at))
        here, begin = ranges[k], int(place[at])
        if here and begin <= here[-1][1]:
            here[-1][1] = begin + window
        else:
            here.append([begin, begin + window])
    return pd.DataFrame({"doc_id": shard["doc_id"], "start": shard["start"], "ranges": ranges})


def repeated_ranges(docs: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """doc_id and, for each of its stretches that is the first of its wording, start and the ranges of repeated words."""
    def cut_batches(batches):
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch[name].to_pylist() for name in ("doc_id", "text", "stretches")), strict=True):
                words = (text or "").encode().split()
                for start, windows, anchor in units(found):
                    chosen = b" ".join(words[start:start + windows + window - 1])
                    rows.append((xxh64_intdigest(chosen) >> 1 if anchor is None else anchor, chosen, doc_id, start))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int64(), pa.int64()), strict=True)],
                                             ["key", "words", "doc_id", "start"])

    dealt = map_batches(docs.join(stretches, "doc_id"), cut_batches, "key bigint, words binary, doc_id bigint, start bigint")
    # Of stretches with the same wording, which may be a large part of the corpus, only the first is indexed.
    firsts = dealt.groupBy("key", "words").agg(F.min(F.struct("doc_id", "start")).alias("first")).select("key", "words", "first.*")
    shards = stretches.agg(F.sum(F.size("stretches"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("key"), F.lit(shards // SHARD_STRETCHES + 1)).alias("shard")
    ship_package(docs.sparkSession)
    found = firsts.groupBy(shard).applyInPandas(lambda rows: earlier_ranges(rows, window), "doc_id bigint, start bigint, ranges array<array<bigint>>")
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "ranges")).alias("firsts"))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, ``removed`` (ranges of word numbers, the end exclusive) and ``kept``, the other words joined by spaces.

    Words are split at ASCII white space. A word goes if it is in a window whose words also start
    earlier: in a document with a smaller doc_id, or before in its own. Windows are judged on the
    texts as given. A null text has no words. Rows that repeat a doc_id are the same document and
    not earlier than each other; a document without a doc_id takes no part and keeps all words.
    """
    # Both joins take the same rows, so the texts are shuffled once.
    named, unnamed = (docs.select("doc_id", "text").where(f"doc_id IS {x}") for x in ("NOT NULL", "NULL"))
    stretches = shared_stretches(named, window)
    ranges = repeated_ranges(named, stretches, window)

    def keep_batches(batches):
        for batch in batches:
            n, removed, kept = [], [], []
            for text, found, firsts in zip(*(batch[name].to_pylist() for name in ("text", "stretches", "firsts")), strict=True):
                words = (text or "").encode().split()
                gone = np.zeros(len(words) + 1, bool)
                first = {x["start"]: x["ranges"] for x in firsts or []}
                for start, windows, _ in units(found or []):
                    for begin, end in first.get(start, [[start, start + windows + window - 1]]):
                        gone[begin:min(end, len(words))] = True
                edges = np.flatnonzero(np.diff(gone, prepend=False))
                n.append(len(words))
                removed.append(edges.reshape(-1, 2).tolist())
                kept.append(b" ".join([word for word, out in zip(words, gone.tolist(), strict=False) if not out] if len(edges) else words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "removed", "kept"])

    joined = named.join(stretches, "doc_id", "left").join(ranges, "doc_id", "left")
    return map_batches(joined.unionByName(unnamed, allowMissingColumns=True), keep_batches, "doc_id bigint, n_words bigint, removed array<array<bigint>>, kept string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the words that stay."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x[1] - x[0])
    return found.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
