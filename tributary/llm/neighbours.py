"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their coordinates lose as little as possible, and the
signs make a binary code. Codes are split into substrings, each with its own index. By the
pigeonhole principle two codes within a Hamming radius r agree in some of m substrings up to
r // m bits, so probing each index within that radius finds every code within r. Those are then
ranked by the cosine of the original vectors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import read_table, stored
from tributary.session import ship_package

# Bits of a code at most, and of a substring.
CODE_BITS = 64
SUBSTRING_BITS = 16

# The rotation and the radius are learned from at most so many vectors, those whose ids hash lowest.
FITTED_VECTORS = 4_096
ROTATION_STEPS = 30

# The radius holds this share of the true neighbours within the sample, which lie further off than those in the whole.
SAMPLED_RECALL = 0.98

# A length of which the sample has fewer vectors gets no codes; its vectors are all compared.
LEAST_FITTED = 2 * CODE_BITS

# Vectors and queries that meet in one task.
INDEX_BLOCK, QUERY_BLOCK = 10_000, 2_000


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


@dataclass(frozen=True)
class BinaryCoder:
    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Codes of rows, as substrings of SUBSTRING_BITS."""
        bits = (units(vectors) - self.mean) @ self.rotation > 0
        padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING_BITS)))
        return np.packbits(padded, axis=1, bitorder="little").view("<u2")


def fit(sample: np.ndarray, k: int) -> BinaryCoder:
    """Principal axes, rotated step by step towards the corners of the cube; the radius from neighbours within the sample."""
    points = units(sample)
    mean = points.mean(0)
    _, _, axes = np.linalg.svd(points - mean, full_matrices=False)
    axes = axes[:CODE_BITS].T
    projected = (points - mean) @ axes
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(ROTATION_STEPS):
        left, _, right = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = left @ right
    coder = BinaryCoder(mean, axes @ rotation, 0)
    codes, some = coder.codes(sample), points[:512]
    likeness = some @ points.T
    np.fill_diagonal(likeness, -np.inf)
    nearest = np.argsort(-likeness, axis=1)[:, :min(k, len(points) - 1)]
    distance = np.bitwise_count(codes[:len(some), None] ^ codes[nearest]).sum(2, dtype=int)
    return BinaryCoder(mean, axes @ rotation, int(np.quantile(distance, SAMPLED_RECALL)) if distance.size else 0)


class SubstringIndex:
    """Codes by the value of each of their substrings, so that a search opens only the values it probes."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        values = np.arange(1 << SUBSTRING_BITS, dtype=codes.dtype)
        self.flips = values[np.bitwise_count(values) <= radius // codes.shape[1]]
        self.rows = [np.argsort(part, kind="stable") for part in codes.T]
        self.held = [np.bincount(part, minlength=len(values)) for part in codes.T]
        self.first = [np.cumsum(held) - held for held in self.held]

    def within_radius(self, query: np.ndarray) -> np.ndarray:
        """Rows of all codes within the radius of a query's code, in order."""
        found = np.zeros(len(self.codes), bool)
        for value, rows, first, held in zip(query, self.rows, self.first, self.held, strict=True):
            probes = value ^ self.flips
            probes = probes[held[probes] > 0]
            n = held[probes]
            found[rows[np.repeat(first[probes] - np.cumsum(n) + n, n) + np.arange(n.sum())]] = True
        some = np.flatnonzero(found)
        return some[hamming(query, self.codes[some]) <= self.radius]


def hamming(code: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return sum(np.bitwise_count(a ^ b) for a, b in zip(code, codes.T, strict=True))


def nearest_in_block(queries: pd.DataFrame, block: pd.DataFrame, coder: BinaryCoder | None, k: int) -> pd.DataFrame:
    """The k best of a block for each query among codes within the radius, which grows where it holds fewer than k.

    Cosines are computed for those alone. Without a coder, the k best of all.
    """
    asked, vectors = (np.stack(x["vector"].to_numpy()).astype(float) for x in (queries, block))
    if coder:
        asked_codes, codes = coder.codes(asked), coder.codes(vectors)
        index = SubstringIndex(codes, coder.radius)
    ids, rows = block["vec_id"].to_numpy(), []
    asked, vectors = units(asked), units(vectors)
    for q, query_id in enumerate(queries["vec_id"]):
        some = index.within_radius(asked_codes[q]) if coder else np.arange(len(ids))
        some = some[ids[some] != query_id]
        if coder and len(some) < k:
            others = np.flatnonzero(ids != query_id)
            some = others[np.argsort(hamming(asked_codes[q], codes[others]), kind="stable")[:k]]
        score = np.einsum("ij,j->i", vectors[some], asked[q])
        best = np.lexsort((ids[some], -score))[:k]
        rows += [(query_id, int(ids[some[b]]), float(score[b])) for b in best]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Callable[[Column], Column], k: int = 5) -> DataFrame:
    """query_id, rank from 1, vec_id and score (cosine) of the k nearest other vectors of each query.

    ``vectors`` has vec_id and embedding; ``is_query`` says by vec_id which rows ask. Ties go to the
    smaller vec_id. Null ids, and vectors that are null, empty, zero or hold a null or non-finite
    component, take no part. Vectors are compared with those of their own length. A query with fewer
    than k others gets them all. A repeated row is another candidate, not for its own id.
    """
    spark = vectors.sparkSession
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & whole & F.exists("vector", lambda x: x != 0))
    valid = stored(valid, "vectors")
    sample = [r["vector"] for r in valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_VECTORS).collect()]
    lengths = Counter(map(len, sample))
    coders = {length: fit(np.array([x for x in sample if len(x) == length]), k) for length, n in lengths.items() if n >= LEAST_FITTED}
    valid = valid.withColumn("length", F.size("vector"))
    queries = valid.where(is_query(F.col("vec_id")))
    blocks, parts = valid.count() // INDEX_BLOCK + 1, queries.count() // QUERY_BLOCK + 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(other, every)

    ship_package(spark)
    asked = dealt(queries, "part", parts, "block", blocks).groupBy("length", "block", "part")
    index = dealt(valid, "block", blocks, "part", parts).groupBy("length", "block", "part")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(left.drop_duplicates("vec_id"), right, coders.get(int(left["length"].iloc[0])), k)

    found = asked.cogroup(index).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one, among all others."""
    return nearest(read_table(spark, folder, "embeddings"), lambda vec_id: vec_id % 50 == 0)


# The exact answer by comparing every query with every vector; for measuring recall on small tables.
EXACT_NEIGHBOURS_SQL = """
WITH v AS (SELECT vec_id, embedding::DOUBLE[] AS e FROM embeddings),
s AS (SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.e, c.e) AS score
      FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM s QUALIFY rank <= 5
"""
