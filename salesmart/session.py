"""Spark session settings and the shared work folder.

Jobs that persist intermediate tables write them under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only when that setting is
missing (a laptop or a test) does the library create a local folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that matter for the plans in this library: adaptive execution re-plans joins
# and splits skewed partitions at run time, and the session clock is UTC because load
# times, validity intervals and run dates are all UTC.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "salesmart", conf: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def many_files(spark: SparkSession) -> Iterator[None]:
    """Reads that begin in here, and streams as long as they run in here, list their files in a few tasks per core.

    Else Spark starts a task for every path, up to 10,000 at a time, which takes longer than the listing."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Jobs that run in here hand rows to Python in batches of about ``size``.

    Both Spark and Python hold a batch whole, outside the heap, so wide rows need smaller ones than the default."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for persisted intermediate tables.

    Read from ``spark.checkpoint.dir``. When a local session has none, a fresh local folder is
    created and registered as the checkpoint directory; a cluster cannot share such a folder,
    so there the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="salesmart-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/salesmart/{label}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system and path object for ``path``, resolved as Spark itself does."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, target = _file_system(spark, path)
    return fs.exists(target)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty when it does not exist."""
    fs, target = _file_system(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(target)) if fs.exists(target) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (for example a commit record)."""
    fs, target = _file_system(spark, path)
    out = fs.create(target, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small marker file, None when it does not exist."""
    fs, target = _file_system(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text
