"""Stream sources over stored logs, changelog sinks, and reading tables back.

A changelog sink stores each micro-batch's updates under ``batch_id=<id>``
and then records the id in ``_commits``. A replayed micro-batch whose id is
already committed is skipped, and an interrupted one is rewritten, so a
restart neither loses nor repeats an update. Readers take, per key, the row
of the latest committed batch. A log that only describes a table can be folded
into snapshots as it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.tables import read_if_there
from ..session import remove_path
from ..sources.records import topic_path


def read_log_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a log, oldest first."""
    r = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def topic_stream(spark: SparkSession, base_dir: str, topic: str, schema, **kw) -> DataFrame:
    """Stream one topic's dump, stored as one file or as a folder of part files, out of a folder of dumps."""
    path = topic_path(base_dir, topic)
    # A plain path must be a folder here, while a pattern (of this one name) may match a file too.
    return read_log_stream(spark, f"{path[:-1]}[{path[-1]}]", schema, **kw)


class ChangelogSink:
    """``foreachBatch`` target writing each micro-batch once, keyed by its batch id.

    With ``keys`` (of a table of which the log holds the updates), ``folded_after`` batches at most
    follow the newest snapshot: then the log is folded into another. What the snapshot before it
    covers is removed at that point, so readers that have planned their scan have the time between two
    snapshots to finish. A run removes only what it wrote itself.
    """

    def __init__(self, path: str, transform=None, keys: list[str] | None = None, folded_after: int = 32):
        self.path = path.rstrip("/")
        self.transform, self.keys, self.folded_after = transform, keys, folded_after
        self._last: int | None = None  # the last committed batch, once read
        self._waiting = 0  # committed batches that no snapshot covers
        self._batches: list[int] = []  # of this run, not yet removed
        self._snapshots: list[int] = []

    def is_empty(self, spark: SparkSession) -> bool:
        return _committed_ids(spark, self.path).isEmpty()

    def _resume(self, spark: SparkSession) -> None:
        upto = _latest_snapshot(spark, self.path)
        after = F.count_if(F.col("batch_id") > (-1 if upto is None else upto))
        last, self._waiting = _committed_ids(spark, self.path).agg(F.max("batch_id"), after).first()
        self._last = -1 if last is None else last

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if self._last is None:
            self._resume(spark)
        if batch_id <= self._last:
            return
        out = self.transform(df) if self.transform else df
        out.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        spark.createDataFrame([(batch_id,)], "committed long").write.mode("overwrite") \
            .parquet(f"{self.path}/_commits/batch_id={batch_id}")
        self._last = batch_id
        self._batches.append(batch_id)
        self._waiting += 1
        if self.keys and self._waiting >= self.folded_after:
            self._fold(spark)

    def _fold(self, spark: SparkSession) -> None:
        before = _latest_snapshot(spark, self.path)
        self._snapshots.append(compact_changelog(spark, self.path, self.keys))
        self._waiting = 0
        if before is None:
            return
        for batch_id in [b for b in self._batches if b <= before]:
            remove_path(spark, f"{self.path}/_commits/batch_id={batch_id}")
            remove_path(spark, f"{self.path}/batch_id={batch_id}")
            self._batches.remove(batch_id)
        for upto in [s for s in self._snapshots if s < before]:
            remove_path(spark, f"{self.path}/_snapshots/done/upto={upto}")
            remove_path(spark, f"{self.path}/_snapshots/rows/upto={upto}")
            self._snapshots.remove(upto)


def _committed_ids(spark: SparkSession, path: str) -> DataFrame:
    return read_if_there(spark, f"{path}/_commits", "committed long, batch_id long").select("batch_id").distinct()


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    marks = read_if_there(spark, f"{path}/_snapshots/done", "reached long, upto long")
    return marks.agg(F.max("upto").alias("m")).first()["m"]


def read_batches(spark: SparkSession, path: str, after: int = -1) -> DataFrame:
    """The rows of every stored and committed micro-batch ``after`` one, as written, with their ``batch_id`` (no snapshot)."""
    path = path.rstrip("/")
    rows = spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")
    # Both sides are filtered, as neither rows nor markers of earlier batches need be there any more.
    later = F.col("batch_id") > after
    return rows.where(later).join(_committed_ids(spark, path).where(later), on="batch_id", how="left_semi")


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """All committed changelog rows, with their ``batch_id``.

    When the log has been compacted, the newest snapshot stands for every
    batch up to it (its rows carry that batch id) and only later batches are
    read; the batch folder filter prunes the rest before any file is opened.
    """
    path = path.rstrip("/")
    upto = _latest_snapshot(spark, path)
    if upto is None:
        return read_batches(spark, path)
    snap = spark.read.parquet(f"{path}/_snapshots/rows/upto={upto}")
    return snap.unionByName(read_batches(spark, path, upto))


def compact_changelog(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Fold the committed batches into a snapshot: the latest row per key.

    Returns the batch id the snapshot reaches. The snapshot is written first
    and marked done after, so a failure part-way leaves reads unchanged.
    It removes nothing; reads simply start from the snapshot.
    """
    path = path.rstrip("/")
    if _committed_ids(spark, path).isEmpty():
        return None
    log = read_changelog(spark, path)
    upto = log.agg(F.max("batch_id").alias("m")).first()["m"]
    if upto is None or upto == _latest_snapshot(spark, path):
        return upto
    latest_per_key(log, keys).withColumn("batch_id", F.lit(upto).cast("long")) \
        .write.mode("overwrite").parquet(f"{path}/_snapshots/rows/upto={upto}")
    spark.createDataFrame([(upto,)], "reached long").write.mode("overwrite") \
        .parquet(f"{path}/_snapshots/done/upto={upto}")
    return upto


def latest_per_key(changelog: DataFrame, keys: list[str], batch: str = "batch_id") -> DataFrame:
    """The table a changelog describes: each key's row from its latest ``batch``."""
    values = [c for c in changelog.columns if c not in keys and c != batch]
    last = F.max_by(F.struct(*values), F.col(batch)).alias("l")
    return changelog.groupBy(*keys).agg(last).select(*keys, *[F.col(f"l.{c}").alias(c) for c in values])


def start(stream_writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query under a checkpoint; by default process what is there and stop."""
    w = stream_writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process all available input under the checkpoint, then return."""
    run_all_to_end([(stream_writer, checkpoint)])


def run_all_to_end(writers) -> None:
    """Start independent queries together, each under its own checkpoint, and wait for all."""
    queries = [start(w, ckpt) for w, ckpt in writers]
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
