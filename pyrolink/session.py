"""Session settings the jobs rely on.

All observation times of the inputs are UTC, so every job pins the session
time zone to UTC.  Iterative operators (connected components) cut their
lineage with reliable checkpoints written to the folder the cluster names in
``spark.checkpoint.dir``; only a local session without that setting gets a
private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs and make sure a checkpoint folder is set."""
    for key, value in _JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_dir(spark)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per application.

    Pandas UDFs are pickled by reference to their module, so workers must be
    able to import the package even when it is not installed on them.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="pyrolink-py-")
    archive = os.path.join(folder, "pyrolink.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir``.  When that is unset and the
    master is local (tests, notebooks), a fresh folder under the system temp
    directory is taken and recorded in the session conf; on a cluster an unset
    folder is an error, because executor-local folders do not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="pyrolink-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for written tables and exports.

    ``pyrolink.output.dir`` when set, else a folder inside the shared
    checkpoint folder (both shared across the cluster).
    """
    configured = spark.conf.get("pyrolink.output.dir", None)
    if configured:
        return configured
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "pyrolink-output")


def run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables inside :func:`output_root`.

    Jobs called without an output folder write here, so repeated calls never
    append to each other's tables.
    """
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex}")


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_BLOCKS: list[list[str]] = []
_STORED: set[str] = set()


def stored(df: DataFrame, name: str, outlives: bool = False) -> DataFrame:
    """``df`` written once to a fresh shared folder and read from there.

    Takes less room than a checkpoint, and Spark deletes the shuffle files
    behind ``df`` as soon as it is written.  The folder is deleted when the
    :func:`temporary_tables` block around the call ends, else when the
    application does.  A table that ``outlives`` its block, such as what a step
    returns, belongs to the block around that one.
    """
    return stored_at(df, name, outlives)[0]


def stored_at(df: DataFrame, name: str, outlives: bool = False) -> tuple[DataFrame, str]:
    """What :func:`stored` returns, and its folder for :func:`drop_stored`."""
    spark = df.sparkSession
    path = run_root(spark, name)
    _STORED.add(path)
    for block in _OPEN_BLOCKS[-2:-1] if outlives else _OPEN_BLOCKS[-1:]:
        block.append(path)
    try:
        with without_shuffle_files(spark):
            df.write.option("compression", "zstd").parquet(path)
    finally:
        fs, folder = _located(spark, path)
        fs.deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path), path


@contextmanager
def without_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query of this block as soon as it has ended."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def drop_stored(spark: SparkSession, path: str) -> None:
    """Delete a table of :func:`stored_at` that nothing reads any more."""
    if path in _STORED:
        _STORED.remove(path)
        fs, folder = _located(spark, path)
        fs.delete(folder, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`stored` writes inside this block when it ends, also after an error.

    Results that read those tables must be written before the block ends.
    """
    block: list[str] = []
    _OPEN_BLOCKS.append(block)
    try:
        yield
    finally:
        _OPEN_BLOCKS.remove(block)
        for path in block:
            fs, folder = _located(spark, path)
            fs.delete(folder, True)


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it knows it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local or distributed)."""
    fs, p = _located(spark, path)
    return bool(fs.exists(p))


def file_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the data files directly inside the folder ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return set()
    fs, p = _located(spark, path)
    found = fs.listStatus(p)
    return {f.getPath().getName() for f in found if not f.getPath().getName().startswith(("_", "."))}
