"""Session helpers: a sensible local session for tests and tools, and the shared work folder.

Jobs that write intermediate tables, stores, quarantines or streaming checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, app_name: str = "takerflow") -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC clock, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only when none is set.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting always wins.
    Only a local-mode session without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_DIR_KEY, None
    )
    if configured:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if not current.isDefined():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for intermediate tables"
        )
    folder = tempfile.mkdtemp(prefix="takerflow-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_fs_path(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


CHECKPOINT_FILES_KEY = "spark.sql.streaming.checkpointFileManagerClass"
RENAMED_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextlib.contextmanager
def stream_checkpoints(spark: SparkSession, folder: str) -> Iterator[None]:
    """Streams started in this block keep their progress and state in ``folder`` at less cost.

    Every state partition writes files in every micro-batch. On a local or mounted file system Spark's
    usual way starts several processes for each of them; renaming through Hadoop's ``FileSystem`` is
    as safe there and takes under half the time. A file manager that the session names is kept.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    scheme = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    if scheme != "file" or spark.conf.get(CHECKPOINT_FILES_KEY, None):
        yield
        return
    spark.conf.set(CHECKPOINT_FILES_KEY, RENAMED_FILES)
    try:
        yield
    finally:
        spark.conf.unset(CHECKPOINT_FILES_KEY)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so it works on any shared store."""
    jvm = spark.sparkContext._jvm
    if jvm is None:
        return os.path.exists(local_fs_path(path))
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
