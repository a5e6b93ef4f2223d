"""Quality classifier: ordinal regression on graded ratings of hashed text features.

A cumulative-link model has one score per text, from weights that all grades share, and ordered
thresholds between the grades: P(grade > k) = sigmoid(score - threshold k). It gives the expected
grade, and the tail probability of a grade or better, which selects documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tributary.llm.common import map_batches, read_table

# Grades of a rated document: unusable text, usable text with toxic content, good text.
GRADES = 3
GOOD = 2

# The model is fitted on at most so many rated documents, those whose ids hash lowest.
FITTED_DOCUMENTS = 6_000

# Features that fewer of them share are left out.
LEAST_DOCUMENTS = 10

# Gradient steps over all of them, step size, and the pull towards zero, which removes the weights of
# common words: a long text would otherwise add up so many that one telling word is lost.
STEPS, STEP, SHRINKAGE = 200, 0.1, 5e-4

# A document is kept if it is good with at least this probability.
KEEP_PROBABILITY = 0.5

# Lengths of the beginnings of words that stand for all their forms.
STEM_BYTES = (4, 6)

CHUNK_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")
WORD = re.compile(rb"[a-z\x80-\xff]+")
MARKS = re.compile(rb"[!-/:-@\[-`{-~]{2,}|(?<!\S)[!-/:-@\[-`{-~](?!\S)")


def features(text: str) -> list[int]:
    """Hashes of a text's features: its words, their stems, and in steps its shares of shouted, marked and repeated words.

    A word counts once, so that a telling word weighs the same in a text of any length. Long texts
    are read in chunks.
    """
    data, at = text.encode(), 0
    words: set[bytes] = set()
    n = shouted = marked = repeated = 0
    while at < len(data):
        space = SPACE.search(data, at + CHUNK_BYTES)
        end = space.start() if space else len(data)
        chunk = data[at:end]
        tokens = chunk.split()
        words.update(WORD.findall(chunk.lower()))
        n += len(tokens)
        shouted += sum(map(bytes.isupper, tokens))
        marked += len(MARKS.findall(chunk))
        repeated += sum(map(bytes.__eq__, tokens[1:], tokens))
        at = end
    shares = {"shouted": shouted, "marked": marked, "repeated": repeated}
    steps = [f"{name} {step}".encode() for name, count in shares.items() for step in range(round(10 * min(1, 2 * count / max(n, 1))))]
    stems = {b"%s*" % word[:n] for word in words for n in STEM_BYTES if len(word) > n}
    return [*map(xxh32_intdigest, words), *map(xxh32_intdigest, stems), *map(xxh32_intdigest, steps)]


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature hash, and ascending thresholds between the grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def tails(self, text: str) -> np.ndarray:
        """P(grade > k) for each k below the highest grade."""
        score = sum(map(self.weights.get, self.weights.keys() & set(features(text))))
        return 1 / (1 + np.exp(self.thresholds - score))

    def is_good(self, text: str) -> bool:
        return bool(self.tails(text)[GOOD - 1] >= KEEP_PROBABILITY)


def fit(found: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Maximum likelihood with shrinkage, by Adam steps on all rows. Without rows every text gets the highest grade."""
    if not found:
        return OrdinalModel({}, np.full(GRADES - 1, -np.inf))
    slots, column, count = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(found)), [len(x) for x in found])
    often = count[column] >= LEAST_DOCUMENTS
    row, column = row[often], column[often]
    weights, thresholds = np.zeros(len(slots)), np.linspace(-2, 0, GRADES - 1)
    moments = [np.zeros((2, len(x))) for x in (weights, thresholds)]
    for step in range(1, STEPS + 1):
        score = np.bincount(row, weights[column], len(found))
        tail = np.column_stack([np.ones(len(found)), 1 / (1 + np.exp(thresholds - score[:, None])), np.zeros(len(found))])
        at_least, above = tail[np.arange(len(found)), grades], tail[np.arange(len(found)), grades + 1]
        chance = np.maximum(at_least - above, 1e-9)
        slope = np.zeros(GRADES + 1)
        np.add.at(slope, grades, at_least * (1 - at_least) / chance)
        np.add.at(slope, grades + 1, -above * (1 - above) / chance)
        downhill = [np.bincount(column, (at_least + above - 1)[row], len(slots)) / len(found), slope[1:-1] / len(found)]
        for values, gradient, (mean, square) in zip((weights, thresholds), downhill, moments, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            values -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        pull = STEP * SHRINKAGE / (np.sqrt(moments[0][1] / (1 - 0.99**step)) + 1e-8)
        weights -= np.clip(weights, -pull, pull)
        thresholds.sort()
    return OrdinalModel({int(s): float(w) for s, w, n in zip(slots, weights, count, strict=True) if w and n >= LEAST_DOCUMENTS}, thresholds)


def fit_on(docs: DataFrame, ratings: DataFrame, documents: int = FITTED_DOCUMENTS) -> OrdinalModel:
    """Fit on a sample of the documents with a rating (doc_id, grade) of at most ``documents`` rows; null ratings don't count."""
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(documents)

    def feature_batches(batches):
        for batch in batches:
            found = [np.array(features(text or ""), np.uint32).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(found, pa.binary())], ["grade", "features"])

    joined = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").select(F.col("grade").cast("int").alias("grade"), "text")
    rows = map_batches(joined, feature_batches, "grade int, features binary").collect()
    return fit([np.frombuffer(r["features"], np.uint32) for r in rows], np.array([r["grade"] for r in rows], int))


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """doc_id, expected_grade, p_good and kept of every row; a null text counts as empty."""
    def grade_batches(batches):
        for batch in batches:
            tails = np.array([model.tails(text or "") for text in batch["text"].to_pylist()]).reshape(-1, GRADES - 1)
            good = tails[:, GOOD - 1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(tails.sum(1)), pa.array(good), pa.array(good >= KEEP_PROBABILITY)],
                                             ["doc_id", "expected_grade", "p_good", "kept"])

    return map_batches(docs.select("doc_id", "text"), grade_batches, "doc_id bigint, expected_grade double, p_good double, kept boolean")


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from the flags ``quality`` and ``toxic``; null if they leave the grade open."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), GOOD)
    return labels.select("doc_id", grade.alias("grade"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with all their columns; each row is judged by its own text."""
    model = fit_on(docs, ratings(labels))

    def keep_batches(batches):
        for batch in batches:
            yield batch.filter(pa.array([model.is_good(text or "") for text in batch["text"].to_pylist()], pa.bool_()))

    return map_batches(docs, keep_batches, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to train on."""
    docs = read_table(spark, folder, "documents")
    return grade_documents(docs, fit_on(docs, ratings(read_table(spark, folder, "labels"))))
