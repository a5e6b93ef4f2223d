"""Byte-level BPE encoding and decoding of whole texts with a local vocabulary file."""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import map_batches, read_table

# How a text splits into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Places where every split has a boundary, whatever follows: before a single space between word
# characters, and between a letter or digit and a mark other than an apostrophe.
SAFE_CUT = re.compile(r"(?<=\w)(?= \w)|(?<=[^\W_])(?=[^\w\s'])")

# Characters encoded in one call; a longer text is cut at the next safe place.
CALL_CHARS = 1 << 16

# White space as the split pattern has it. In a run of a million characters or so the pattern gives up, so a long
# run is encoded by itself: it is one piece, but for its last character if text follows.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"(?<![{SPACE}])[{SPACE}]{{{CALL_CHARS},}}")
ONE_PIECE = r"\s+"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def ranks_of_tokenizer_file(path: str) -> dict[bytes, int]:
    """Ranks from a ``tokenizers`` JSON file, whose merges must be in the order of their ids."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    byte_of, special = byte_characters(), {t["content"] for t in content["added_tokens"]}
    vocabulary = {word: i for word, i in content["model"]["vocab"].items() if word not in special}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in content["model"]["merges"]]
    if [vocabulary[word] for word in merged] != list(range(256, 256 + len(merged))):
        raise ValueError(f"{path}: the ids don't follow the order of the merges")
    return {bytes(byte_of[c] for c in word): i for word, i in vocabulary.items()}


def ranks_of_rank_file(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@functools.lru_cache(maxsize=4)
def encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The coder of a vocabulary file, loaded once in each process: ``.tiktoken`` ranks or ``.json``."""
    ranks = ranks_of_tokenizer_file(path) if path.endswith(".json") else ranks_of_rank_file(path)
    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = CALL_CHARS) -> Iterator[str]:
    """Parts of about ``size`` characters that encode one by one to the same ids as the whole text."""
    at = 0
    while len(text) - at > size and (cut := SAFE_CUT.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def encode(text: str, coder: tiktoken.Encoding) -> np.ndarray:
    """Ids as little-endian unsigned 32-bit integers; ``coder`` comes from ``encoding``."""
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += map(coder.encode_ordinary, safe_parts(text[at:run.start()]))
        parts.append(encoding(coder.name, ONE_PIECE).encode_ordinary(text[run.start():end]))
        at = end
    parts += map(coder.encode_ordinary, safe_parts(text[at:]))
    return np.concatenate([np.array(part, "<u4") for part in parts])


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens and ids of every whole text, ids packed as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens. Strings of special tokens are ordinary text. Each row is
    encoded by itself, so repeated rows give repeated results.
    """
    def encode_batches(batches):
        coder = encoding(vocabulary)
        for batch in batches:
            ids = [encode(text or "", coder) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, ids), pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    return map_batches(docs.select("doc_id", "text"), encode_batches, "doc_id bigint, n_tokens bigint, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` rows (doc_id, n_tokens, ids) with the raw bytes ``content`` that their ids stand for.

    Bytes are not read as UTF-8, so a sequence cut inside a character decodes too. Null ids give null.
    """
    def decode_batches(batches):
        coder = encoding(vocabulary)
        for batch in batches:
            content = [None if ids is None else coder.decode_bytes(np.frombuffer(ids, "<u4").tolist())
                       for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(content, pa.binary())],
                                             [*batch.schema.names, "content"])

    return map_batches(encoded.select("doc_id", "n_tokens", "ids"), decode_batches,
                       "doc_id bigint, n_tokens bigint, ids binary, content binary")


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("content", 256).alias("decoded_sha256"))
