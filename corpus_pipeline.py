"""Corpus preparation from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before it kept and
``folder`` holds the tables, and returns documents with all their columns; the last one returns
token pieces with their places in sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import exact_dedup, packing, quality, secret_scan, simhash
from tributary.llm.common import read_table, scratch, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the rated ones among ``docs``, rejects."""
    return quality.good_documents(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each component of near-duplicates."""
    return simhash.distinct_documents(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials within texts, also those that copied documents spread; no document is dropped."""
    return secret_scan.redact(docs, examples=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each one returns and removing what it wrote on the way."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        with scratch(spark):
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"), lasting=True)
    return docs
