"""Tables from changelogs: latest value per key, deletes, and batch merges."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import remove_path


def latest_by_key(records: DataFrame, key: str, value: str, order: Column) -> DataFrame:
    """Latest value per key by ``order``; ``v`` is null when the latest is a delete.

    The value is wrapped in a struct so a tombstone (null value) still wins
    when it is the latest record. ``max_by`` is combined map-side, so a hot
    key costs one row per map task, and exact copies cannot change it.
    """
    keyed = records.filter(F.col(key).isNotNull())
    return keyed.groupBy(key).agg(F.max_by(F.struct(F.col(value).alias("v")), order)["v"].alias("v"))


def live_table(latest: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Drop deleted keys and spread the value's fields into columns."""
    return latest.filter(F.col("v").isNotNull()).select(key, *[F.col(f"v.{f}").alias(f) for f in fields])


def apply_batch(current: DataFrame, batch_latest: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Upsert or delete each key of a batch in a stored table.

    ``batch_latest`` holds one row per key (``v`` null for a delete). Keys
    the batch touches are replaced; the rest pass through. Applying the same
    batch twice gives the same table.
    """
    untouched = current.join(batch_latest.select(key), on=key, how="left_anti")
    return untouched.unionByName(live_table(batch_latest, key, fields))


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet files under ``path``, none if the path does not exist; whatever else goes wrong is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def key_bucket(key: str, buckets: int) -> Column:
    """The part of a ``PartedTable`` that holds a key, where it is split by key."""
    return F.pmod(F.hash(key), F.lit(buckets))


class PartedTable:
    """A stored table in numbered parts, of which a batch reads and writes only those it touches.

    A batch adds one version to each part it has rows for (``v=<batch_id>/part=<n>``). It either
    replaces the part's earlier versions or stands beside them until a later batch folds them
    together. The batch counts once its list of parts and versions is written under ``_commits``; one that
    broke off before is written again, and one that is committed already is skipped. ``note`` is a
    short text committed with the batch, for what the writer must remember beside the rows.

    There is one writer at a time. It removes versions of its own run as soon as the last
    KEPT_COMMITS lists no longer name them, so readers that have planned their scan can finish.
    """

    KEPT_COMMITS = 3
    LIST = "part int, version long, note string"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        lists = read_if_there(spark, f"{self.path}/_commits", f"{self.LIST}, batch_id long")
        self.last_batch: int | None = lists.agg(F.max("batch_id")).first()[0]
        rows = [] if self.last_batch is None else lists.where(F.col("batch_id") == self.last_batch).collect()
        self.note: str = next((r["note"] for r in rows if r["part"] is None), "")
        self.versions: set[tuple[int, int]] = {(r["version"], r["part"]) for r in rows if r["part"] is not None}
        self._own: set[tuple[int, int]] = set()  # versions written in this run and not yet removed
        self._recent: list[tuple[int, set[tuple[int, int]]]] = []  # this run's last lists

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """Rows of the given parts, or of all, with their ``part`` and ``version``; no other files are opened."""
        wanted = None if parts is None else set(parts)
        paths = [f"{self.path}/v={version}/part={part}" for version, part in sorted(self.versions) if wanted is None or part in wanted]
        schema = f"{self.schema}, part int, v long"
        if not paths:
            return self.spark.createDataFrame([], schema).withColumnRenamed("v", "version")
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).withColumnRenamed("v", "version")

    def crowded(self, most: int) -> set[int]:
        """Parts with ``most`` versions or more, which the next batch should fold."""
        return {part for part, n in Counter(part for _, part in self.versions).items() if n >= most}

    def commit(self, batch_id: int, rows: DataFrame, replaced: Iterable[int] = (), note: str = "") -> bool:
        """Add ``rows`` (the schema's columns and ``part``) as this batch's versions, in place of all others of the ``replaced`` parts.

        False, without any change, if the batch is committed already.
        """
        if self.last_batch is not None and batch_id <= self.last_batch:
            return False
        data = f"{self.path}/v={batch_id}"
        rows.write.mode("overwrite").partitionBy("part").parquet(data)
        new = {(batch_id, r["part"]) for r in read_if_there(self.spark, data, f"{self.schema}, part int").select("part").distinct().collect()}
        gone = set(replaced)
        self.versions = {v for v in self.versions if v[1] not in gone} | new
        self.last_batch, self.note = batch_id, note
        listed = [(None, None, note), *((part, version, None) for version, part in sorted(self.versions))]
        self.spark.createDataFrame(listed, self.LIST).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/_commits/batch_id={batch_id}")
        self._own |= new
        self._recent.append((batch_id, self.versions))
        if len(self._recent) > self.KEPT_COMMITS:
            remove_path(self.spark, f"{self.path}/_commits/batch_id={self._recent.pop(0)[0]}")
            unused = self._own - set().union(*(versions for _, versions in self._recent))
            for version, part in unused:
                remove_path(self.spark, f"{self.path}/v={version}/part={part}")
            self._own -= unused
        return True
