"""Session settings the jobs rely on, and where jobs keep their working files."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Every instant in the jobs is UTC; formatting and parsing of zone-less text
# follow the session time zone, so the jobs pin it.
UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (a runtime setting, safe to repeat)."""
    for k, v in UTC_SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Jobs never fall back to a machine-local folder: on a cluster that folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None  # sessions without a local SparkContext (Spark Connect) rely on the setting
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "and stored tables before running streaming or stored-table jobs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tributary/{name}/{uuid.uuid4().hex}"


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder in whatever store it lies; only for what the caller wrote itself in this run."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)


def local_session(app: str = "tributary", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, warehouse_dir: str | None = None) -> SparkSession:
    """A local session configured as the jobs expect (used by tests and tools)."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    if warehouse_dir:
        b = b.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python on executors (state functions, folds, taps) need
    the package there. Where it is installed on the executors already this
    is harmless; otherwise the package is zipped and added with
    ``addPyFile``, the same mechanism as ``--py-files``.
    """
    try:
        sc = spark.sparkContext
        app = sc.applicationId
    except Exception:
        sc, app = None, spark.sessionId if hasattr(spark, "sessionId") else str(id(spark))
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg)
    archive = os.path.join(tempfile.mkdtemp(prefix="tributary-code-"), "tributary.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(pkg):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, base))
    if sc is not None:
        sc.addPyFile(archive)
    else:
        spark.addArtifacts(archive, pyfile=True)  # Spark Connect sessions
    _SHIPPED.add(app)
