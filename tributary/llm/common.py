"""What several operators share: reading tables, storing steps, and joins that hot keys cannot stall."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.session import new_work_dir, ship_package

# Spark's setting by which a query removes its shuffle files when it ends.
REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Bytes of one Arrow batch sent to Python, so that very long texts don't add up in a worker.
BATCH_BYTES = 8 << 20

# Bytes of text split into words at once, which bounds the memory that a very long text takes.
BLOCK_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")

# A group is hot if it holds more than one in HOT_GROUPS of all rows; so there are at most that many.
HOT_GROUPS = 10_000

# Values in a table that is broadcast, 16 bytes or so each; a larger one is joined as Spark sees fit.
BROADCAST_VALUES = 1 << 20

# Rows of one file that can be told apart by number.
FILE_ROWS = 1 << 33

# Folders written within each open ``scratch`` block, the innermost last.
_written: list[list[str]] = []


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` writes within this block when it ends, but for lasting ones."""
    _written.append([])
    try:
        yield
    finally:
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, _written.pop()):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files that survive the loss of an executor, and the shuffle files
    of this one are removed as soon as it is written. A ``lasting`` table outlives the ``scratch``
    block in which it is written, and goes with the next one around it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    if len(_written) > lasting:
        _written[-1 - lasting].append(path)
    before = spark.conf.get(REMOVE_SHUFFLE_FILES, "false")
    spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with batches bounded in bytes, and this package importable by the workers."""
    ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with one row per ``key`` in ``groups``, whatever share of rows a key holds.

    ``size`` names the column of ``groups`` with the number of rows of that key. Hot groups, of
    which there are at most HOT_GROUPS, are broadcast, so their rows stay where they are; all
    others are shuffled by key. ``rows`` is read several times and should be a stored table.
    """
    least = rows.count() / HOT_GROUPS
    hot = F.broadcast(groups.where(F.col(size) > least))
    rest = groups.where(F.col(size) <= least)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(rest, key))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a bigint of its own for each row, and the name of that column.

    What is decided about a row can then be joined to it, also where doc_id is null or repeats. The
    number is made of the row's file and its place there, so it is the same whenever the table is
    read. Input other than a plain table of files is stored first.
    """
    spark = docs.sparkSession
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        docs = stored(docs, "numbered", lasting=True)
    row, file, start = (unused_name(docs, name) for name in ("row", "row_file", "row_start"))
    source = docs.metadataColumn("_metadata")
    placed = docs.select("*", source["file_path"].alias(file), source["row_index"].alias(row))
    files = sorted(r[0] for r in placed.select(file).distinct().collect())
    starts = spark.createDataFrame([(path, k * FILE_ROWS) for k, path in enumerate(files)], f"`{file}` string, `{start}` bigint")
    return placed.join(F.broadcast(starts), file).select(*docs.columns, (F.col(start) + F.col(row)).alias(row)), row


def broadcast_if_small(rows: DataFrame, values: str = "1") -> DataFrame:
    """``rows``, a stored table, marked for broadcast unless the sum of ``values`` over it is above BROADCAST_VALUES."""
    total = rows.agg(F.sum(F.expr(values))).first()[0] or 0
    return F.broadcast(rows) if total <= BROADCAST_VALUES else rows


def word_blocks(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of a text in lists, each starting with the last ``overlap`` words of the one before."""
    kept, at = [], 0
    while at < len(text):
        space = SPACE.search(text, at + BLOCK_BYTES)
        end = space.start() if space else len(text)
        words = kept + text[at:end].split()
        yield words
        kept, at = words[max(0, len(words) - overlap):], end
