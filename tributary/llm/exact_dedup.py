"""Exact removal of duplicate texts against a persistent index of digests.

The index is a table bucketed and sorted by digest, with one row for each text ever kept.
New documents are reduced to one candidate per digest, candidates already in the index fall
out in a sort-merge anti-join that reads the index without a shuffle, and the rest is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import broadcast_if_small, join_groups, numbered, read_table, scratch, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
INDEX_SCHEMA = "digest binary, keep_id bigint"


def text_digests(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """doc_id, ``key``, SHA-256 of the text without ASCII white space, and the text's length in code points."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(*dict.fromkeys(["doc_id", key]), F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
                       F.char_length(text).alias("n_chars"))


def create_index(spark: SparkSession, table: str, buckets: int = 64) -> None:
    """An empty digest index, saved as a catalog table."""
    (spark.createDataFrame([], INDEX_SCHEMA).write.bucketBy(buckets, "digest").sortBy("digest")
     .format("parquet").saveAsTable(table))


def append_new(spark: SparkSession, firsts: DataFrame, table: str, buckets: int = 64) -> None:
    """Append those rows of ``firsts`` (digest, keep_id) whose digest the index lacks."""
    new = firsts.select("digest", "keep_id").hint("merge").join(spark.table(table), "digest", "left_anti")
    (new.repartition(buckets, "digest").write.bucketBy(buckets, "digest").sortBy("digest")
     .format("parquet").mode("append").saveAsTable(table))


def deduplicate(docs: DataFrame, table: str, buckets: int = 64, key: str = "doc_id") -> DataFrame:
    """Decide for each document whether it stays, and append the kept texts to the index ``table``.

    Returns doc_id, keep_id, group_size, kept and digest, a row per input row. Texts are equal if
    they are identical without ASCII white space; a null text is empty. A text that the index holds
    already keeps its earlier document. Otherwise the row with the most code points stays, of
    several the smallest doc_id. ``group_size`` counts this call's rows. Applying the same
    documents twice changes nothing, so a job that broke off can be repeated. Rows that share a
    doc_id are one document and get the same decision. Another ``key`` (bigint) can name documents in
    its place; keep_id is then a value of it, and doc_id only decides which of equal rows stays.
    """
    spark = docs.sparkSession
    columns = list(dict.fromkeys(["doc_id", key]))
    digests = stored(text_digests(docs, key), "digests")
    best = F.min(F.struct((-F.col("n_chars")).alias("length"), F.isnull("doc_id").alias("unnamed"), *columns))
    firsts = stored(digests.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
                    .select("digest", F.col(f"best.{key}").alias("keep_id"), "group_size"), "digest-groups")
    append_new(spark, firsts, table, buckets)
    groups = firsts.drop("keep_id").join(spark.table(table), "digest")
    return join_groups(digests, groups, "digest", "group_size").select(
        *columns, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def with_new_index(docs: DataFrame, buckets: int = 64, key: str = "doc_id") -> DataFrame:
    """``deduplicate`` a corpus on its own, with an index that lasts for this call."""
    spark = docs.sparkSession
    table = f"digests_{uuid.uuid4().hex}"
    create_index(spark, table, buckets)
    try:
        return stored(deduplicate(docs, table, buckets, key), "duplicates")
    finally:
        spark.sql(f"DROP TABLE {table}")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns, also where doc_id is null or repeats."""
    rows, row = numbered(docs)
    with scratch(docs.sparkSession):
        copies = stored(with_new_index(rows, key=row).where("NOT kept").select(row), "copies", lasting=True)
    return rows.join(broadcast_if_small(copies), row, "left_anti").select(*docs.columns)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return with_new_index(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


# The same groups by plain aggregation over the whole table.
DUPLICATE_DOCUMENTS_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""
