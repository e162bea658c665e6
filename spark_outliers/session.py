"""Session helpers: a configured SparkSession and shared scratch folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from urllib.parse import quote

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "spark-outliers") -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI mode, adaptive execution."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach; it is read from the
    session and never overridden.  Where it is unset, a local session (a laptop or a test run)
    gets a fresh folder of its own; on a cluster that is an error, since executors could not
    see each other's files.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="spark-outliers-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stable_path(spark: SparkSession, name: str, *parts: str) -> str:
    """A path that later applications find again, for extracts reused across runs.

    It lies in the configured shared folder itself: Spark gives every application a checkpoint
    folder of its own below that.  Each part is percent-encoded, so no two parts share a path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return "/".join([root.rstrip("/"), name, *(quote(p, safe="") for p in parts if p)])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the session's file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session, once per application.

    Grouped Pandas functions run in executor-side Python processes; like ``--py-files`` this
    zips the package and registers it with ``SparkContext.addPyFile``, which distributes it
    to every executor.  Harmless where the package is already installed on the cluster.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import spark_outliers

    pkg_dir = os.path.dirname(os.path.abspath(spark_outliers.__file__))
    parent = os.path.dirname(pkg_dir)
    zip_path = os.path.join(tempfile.mkdtemp(prefix="spark-outliers-pyfiles-"), "spark_outliers.zip")
    with zipfile.ZipFile(zip_path, "w") as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)


__all__ = ["ship_package", "build_session", "checkpoint_root", "scratch_path", "stable_path", "path_exists"]
