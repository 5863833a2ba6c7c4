"""Spark session and shared-storage helpers.

Jobs that write intermediate or output tables put them under a *workspace*:
a folder inside the checkpoint directory the cluster names in
``spark.checkpoint.dir``.  That folder is shared storage on a cluster, so
written tables and checkpoints survive the loss of an executor.  A local
session without that setting (tests, a laptop) gets a fresh folder of its
own.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tracksight",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the operators rely on.

    The session time zone is UTC, because bucket labels and display times
    are defined on UTC epoch seconds.  AQE is on so that small derived tables
    (per-date counts, one-row aggregates) are broadcast at run time only
    when they are actually small, and skewed partitions are split.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Operators that run Python on executors (forests, TreeSHAP, archive and
    export parsing) refer to functions of this package, so the workers must
    import it.  Unless it is installed on every executor, it is zipped once
    per application and added with ``addPyFile``, which Spark copies to each
    executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tracksight-lib-")
    archive = shutil.make_archive(os.path.join(folder, "tracksight"), "zip",
                                  root_dir=os.path.dirname(package), base_dir="tracksight")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, creating a local one if unset.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that value
    is always used when present.  Only a session without it gets a new
    private folder under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="tracksight-ckpt-")
    sc.setCheckpointDir(configured)
    spark.conf.set(_CHECKPOINT_KEY, configured)
    return sc.getCheckpointDir() or configured


def written_once(df: DataFrame) -> DataFrame:
    """The rows as a checkpoint on shared storage, for tables that several passes read."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared workspace folder of this session.

    The workspace sits next to Spark's checkpoint folder, under a
    ``tracksight`` directory.  Parts are joined as path segments.
    """
    base = ensure_checkpoint_dir(spark)
    root = base.rsplit("/", 1)[0] if _looks_like_spark_subdir(base) else base
    return "/".join([root.rstrip("/"), "tracksight", *parts])


def fresh_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the workspace, for one run of a job."""
    return workspace(spark, name, uuid.uuid4().hex)


def _looks_like_spark_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder of its own.
    last = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(last)
        return True
    except ValueError:
        return False


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for the few helpers that use the local API."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
