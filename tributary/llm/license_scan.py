"""Licence scan: which known notices a text contains, how much of them and where.

Every text is reduced to winnowed fingerprints: of each few successive hashes of short runs of
letters and digits, the least. Any long enough run that a text shares with a template shares a
fingerprint. An inverted index of the templates' fingerprints names candidates and where they would
start; there, a banded alignment of words finds the matched part. Notices of sibling licences differ
in a word or two, so those words must agree whatever else does.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import map_batches, read_table
from tributary.llm.license_templates import TELLING, TEMPLATES

# Characters of a hashed run, and successive hashes of which the least is kept. Both are powers of two.
GRAM, WINDOW = 8, 8

# Words by which an alignment may drift, and the share of a template's words that a match needs.
BAND, LEAST_COVERAGE = 12, 0.8

CHUNK_BYTES = 1 << 20
WORD = re.compile(r"\w+")
VERSION = re.compile(r"v?([0-9]+)")

# For each byte its lower-case form, or 0 if it is not part of a word.
FOLDED = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 0 for b in range(256)], np.uint64)


def winnow(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a text and the byte where each begins."""
    folded = FOLDED[np.frombuffer(data, np.uint8)]
    place = np.flatnonzero(folded)
    hashes, width = folded[place], 1
    while width < GRAM:
        hashes = (hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) ^ (hashes[width:] >> np.uint64(7))) * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[width:]
        width *= 2
    least, width = hashes, 1
    while width < WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    starts = np.flatnonzero(np.diff(least, prepend=np.uint64(0)))
    if not len(starts):
        return least[:0], place[:0]
    at = starts + (hashes[starts[:, None] + np.arange(WINDOW)] == least[starts, None]).argmax(1)
    return least[starts], place[at]


def words_of(text: str) -> list[tuple[str, int, int]]:
    return [(m[0].lower(), *m.span()) for m in WORD.finditer(text)]


def telling(words: list[str]) -> set[str]:
    """Those of the words that tell sibling licences apart, and the numbers, also if written like v3."""
    return TELLING.intersection(words) | {m[1] for m in map(VERSION.fullmatch, words) if m}


def align(template: list[str], words: list[str], band: int = BAND) -> tuple[int, int, int]:
    """Words matched by the best alignment of a whole template within ``words``, and the first and last of them.

    A match counts 1, a word replaced, left out or put in -1. Only places up to ``band`` words off
    the diagonal are tried, so time and memory follow the template's length.
    """
    nothing = (-len(template) - 1, 0, -1, -1)
    above = {j: (0, 0, -1, -1) for j in range(min(band, len(words)) + 1)}
    for i, word in enumerate(template, 1):
        row = {}
        for j in range(max(0, i - band), min(len(words), i + band) + 1):
            score, n, first, last = above.get(j - 1, nothing)
            step = (score + 1, n + 1, first if n else j - 1, j - 1) if j and words[j - 1] == word else (score - 1, n, first, last)
            skipped, added = above.get(j, nothing), row.get(j - 1, nothing)
            row[j] = max(step, (skipped[0] - 1, *skipped[1:]), (added[0] - 1, *added[1:]))
        above = row
    return max(above.values(), default=nothing)[1:]


@dataclass(frozen=True)
class TemplateIndex:
    templates: list[tuple[str, str]]

    def __post_init__(self):
        index = defaultdict(list)
        for k, (_, text) in enumerate(self.templates):
            for value, at in zip(*winnow(text.encode()), strict=True):
                index[int(value)].append((k, int(at)))
        told = [telling([w for w, _, _ in words_of(text)]) for _, text in self.templates]
        foreign = [set() for _ in told]  # telling words of templates that share a fingerprint, but not of the template itself
        for sharing in ({k for k, _ in places} for places in index.values()):
            there = TELLING & set().union(*(told[k] for k in sharing))
            for k in sharing:
                foreign[k] |= there - told[k]
        object.__setattr__(self, "told", told)
        object.__setattr__(self, "foreign", foreign)
        object.__setattr__(self, "index", dict(index))
        object.__setattr__(self, "keys", np.array(sorted(index), np.uint64))

    def candidates(self, data: bytes) -> dict[int, list[int]]:
        """For each template that shares a fingerprint, the bytes where it would start."""
        found, longest = defaultdict(set), 16 * (GRAM + WINDOW)
        for begin in range(0, max(len(data), 1), CHUNK_BYTES):  # chunks overlap by more than a fingerprint's window
            values, places = winnow(data[begin:begin + CHUNK_BYTES + longest])
            for k in np.flatnonzero(np.isin(values, self.keys)):
                for template, at in self.index[int(values[k])]:
                    found[template].add(begin + int(places[k]) - at)
        return {template: sorted(starts) for template, starts in found.items()}

    def matches(self, text: str) -> list[tuple[str, float, int, int]]:
        """Licence, coverage, start and end (code points) of each notice, in order; of overlapping ones the longest."""
        data = text.encode()
        found = []
        for k, starts in self.candidates(data).items():
            name, template = self.templates[k]
            wanted, slack, done = [w for w, _, _ in words_of(template)], 8 + len(template) // 8, None
            for start in starts:
                if done is not None and start - done <= slack // 2:
                    continue
                done = start
                begin = max(0, start - slack)
                near = words_of(data[begin:start + len(template.encode()) + 2 * slack].decode(errors="ignore"))
                there = [w for w, _, _ in near]
                if not self.told[k] <= telling(there):
                    continue
                # The notice may begin at any word of the slack before it.
                n, first, last = align(wanted, there, BAND + len(words_of(data[begin:start].decode(errors="ignore"))))
                # A version written otherwise, like v3, may stand just behind the last word that matches.
                if (n >= LEAST_COVERAGE * len(wanted) and self.told[k] <= telling(there[first:last + 3])
                        and self.foreign[k].isdisjoint(there[first:last + 1])):
                    offset = len(data[:begin].decode(errors="ignore"))
                    found.append((n, name, n / len(wanted), offset + near[first][1], offset + near[last][2]))
        kept = []
        for _, *match in sorted(found, key=lambda x: (-x[0], -x[2], x[3], x[1])):
            if all(match[3] <= other[2] or other[3] <= match[2] for other in kept):
                kept.append(match)
        return sorted(map(tuple, kept), key=lambda x: x[2])


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """doc_id and ``matches`` (license, coverage, start, end; code points, end exclusive) of every whole text.

    A null or empty text has no matches. Each row is scanned by itself. The index of the templates
    goes to every task; its size is set by them alone.
    """
    def scan_batches(batches):
        index = TemplateIndex(templates)
        match = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("license", "coverage", "start", "end"), m, strict=True)) for m in index.matches(text or "")]
                     for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, match)], ["doc_id", "matches"])

    return map_batches(docs.select("doc_id", "text"), scan_batches,
                       "doc_id bigint, matches array<struct<license:string,coverage:double,start:int,end:int>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and the notices found."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.array_distinct("matches.license").alias("licenses"), "matches")
