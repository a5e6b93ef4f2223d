"""Language identification that labels spans of mixed-language text.

The letters' script narrows the languages that a word can be in. A character model scores each
word under each language, and the Viterbi algorithm chooses the sequence of languages with the
best total, less a penalty for every switch.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import map_batches, read_table

# First and last code point of the main scripts; letters elsewhere count as one more script.
SCRIPTS = {
    "Latin": (0x0041, 0x024F), "Greek": (0x0370, 0x03FF), "Cyrillic": (0x0400, 0x052F), "Armenian": (0x0530, 0x058F),
    "Hebrew": (0x0590, 0x05FF), "Arabic": (0x0600, 0x077F), "Devanagari": (0x0900, 0x097F), "Bengali": (0x0980, 0x09FF),
    "Tamil": (0x0B80, 0x0BFF), "Telugu": (0x0C00, 0x0C7F), "Thai": (0x0E00, 0x0E7F), "Georgian": (0x10A0, 0x10FF),
    "Ethiopic": (0x1200, 0x137F), "Khmer": (0x1780, 0x17FF), "Kana": (0x3040, 0x30FF), "Han": (0x4E00, 0x9FFF), "Hangul": (0xAC00, 0xD7AF),
}

# Slots of the hashed runs of three characters.
SLOTS = 1 << 16

# The model is fitted on at most so many documents, those whose ids hash lowest.
FITTED_DOCUMENTS = 6_000

# A language uses a script that has at least this share of its letters.
SCRIPT_SHARE = 0.01

# What a switch of language costs, in natural log units of probability.
SWITCH_PENALTY = 15.0
UNLIKELY = -1e4
UNKNOWN = "und"

CHUNK_CHARS = 1 << 20


@functools.cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its lower-case form, 0 unless it is a letter, and its script's number."""
    lower = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            small = chr(c).lower()
            lower[c] = ord(small) if len(small) == 1 else c
    script = np.full(0x110000, len(SCRIPTS), np.uint8)
    for k, (first, last) in enumerate(SCRIPTS.values()):
        script[first:last + 1] = k
    return lower, script


def letter_runs(text: str):
    """For each chunk of a text: slots of all letters, their scripts, and where its words start and end.

    Positions of slots and words count letters; ``at`` has the letters' places in the text. A chunk
    ends with the text or, if there is one near, a character that is not a letter.
    """
    lower, script = character_tables()
    begin = 0
    while begin < len(text):
        end = min(len(text), begin + CHUNK_CHARS)
        while end < len(text) and end < begin + 2 * CHUNK_CHARS and text[end - 1].isalpha():
            end += 1
        points = np.frombuffer(text[begin:end].encode("utf-32-le", "surrogatepass"), "<u4")
        letters = np.concatenate([[0], lower[points], [0]]).astype(np.uint64)
        at = np.flatnonzero(letters)
        if len(at):
            mixed = (letters[at - 1] * np.uint64(0x9E3779B1) + letters[at] * np.uint64(0x85EBCA77) + letters[at + 1] * np.uint64(0xC2B2AE3D))
            slots = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
            starts = np.flatnonzero(np.diff(at, prepend=-1) > 1)
            yield slots, script[points[at - 1]], starts, at - 1 + begin
        begin = end


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_odds: np.ndarray  # slot, language
    uses: np.ndarray  # script, language: whether the language is written in it

    def spans(self, text: str) -> list[tuple[int, int, str, int]]:
        """Start, end, language and number of letters of each span in one language."""
        scores, first, last, letters = [], [], [], []
        for slots, script, starts, at in letter_runs(text):
            ends = np.append(starts[1:], len(slots))
            word = np.add.reduceat(self.log_odds[slots], starts, axis=0)
            allowed = self.uses[script[starts]]
            scores.append(np.where(allowed | ~allowed.any(1, keepdims=True), word, UNLIKELY))
            first.append(at[starts])
            last.append(at[ends - 1] + 1)
            letters.append(ends - starts)
        if not scores or not self.languages:
            return []
        path = best_path(np.concatenate(scores), SWITCH_PENALTY)
        starts = np.flatnonzero(np.diff(path, prepend=-1))
        counts = np.add.reduceat(np.concatenate(letters), starts)
        first, last = np.concatenate(first)[starts], np.concatenate(last)[np.append(starts[1:], len(path)) - 1]
        return [(int(a), int(b), self.languages[k], int(n)) for a, b, k, n in zip(first, last, path[starts], counts, strict=True)]


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi: a state for each row of ``scores`` with the largest sum, less ``penalty`` per change of state."""
    steady = int(scores.sum(0).argmax())
    ahead = np.cumsum(scores - scores[:, [steady]], axis=0)
    # No stretch gains half a penalty by leaving the best single state, so no path with changes can beat it.
    if (ahead - np.minimum(np.minimum.accumulate(ahead, axis=0) - (scores - scores[:, [steady]]), 0)).max() <= penalty / 2:
        return np.full(len(scores), steady)
    total, came = scores[0].tolist(), []
    for row in scores[1:].tolist():
        best = max(range(len(total)), key=total.__getitem__)
        switched = total[best] - penalty
        came.append([k if x >= switched else best for k, x in enumerate(total)])
        total = [max(x, switched) + y for x, y in zip(total, row, strict=True)]
    path = [max(range(len(total)), key=total.__getitem__)]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def fit(docs: DataFrame, documents: int = FITTED_DOCUMENTS) -> LanguageModel:
    """Learn from documents with a language (doc_id, text, lang), a sample of at most ``documents`` rows."""
    chosen = docs.select("doc_id", "lang").where("doc_id IS NOT NULL AND lang IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")

    def count_batches(batches):
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for slots, script, _, _ in letter_runs(text or ""):
                    found, n = np.unique(np.concatenate([slots, SLOTS + script.astype(np.int64)]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found), pa.array(n)], ["lang", "slot", "n"])

    counts = map_batches(texts, count_batches, "lang string, slot bigint, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((SLOTS + len(SCRIPTS) + 1, len(languages)))
    table[counts["slot"].to_numpy(int), np.searchsorted(languages, counts["lang"].to_numpy(str)) if languages else []] = counts["n"]
    letters, scripts = table[:SLOTS] + 0.5, table[SLOTS:]
    log = np.log(letters / letters.sum(0)) if languages else letters
    return LanguageModel(languages, (log - log.mean(1, keepdims=True) if languages else log).astype(np.float32),
                         scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and ``spans`` (start, end, lang; code points, end exclusive) of every whole text.

    ``lang_pred`` has the most letters, of equals the first in the alphabet, and ``score`` is its
    share of all letters. A text without letters, or a model without languages, gives ``und``, 0
    and no spans. Each row is judged by itself.
    """
    def label_batches(batches):
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
        for batch in batches:
            predicted, score, spans = [], [], []
            for text in batch["text"].to_pylist():
                found = model.spans(text or "")
                letters: dict[str, int] = {}
                for _, _, lang, n in found:
                    letters[lang] = letters.get(lang, 0) + n
                best = min(letters, key=lambda x: (-letters[x], x), default=UNKNOWN)
                predicted.append(best)
                score.append(letters[best] / sum(letters.values()) if letters else 0.0)
                spans.append([{"start": start, "end": end, "lang": lang} for start, end, lang, _ in found])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(predicted, pa.string()), pa.array(score, pa.float64()), pa.array(spans, span)],
                                             ["doc_id", "lang_pred", "score", "spans"])

    return map_batches(docs.select("doc_id", "text"), label_batches,
                       "doc_id bigint, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")


def held_out(doc_id):
    """Whether a document is kept from fitting: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, fit(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
