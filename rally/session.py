"""Session-level settings the jobs rely on: the shared checkpoint folder and the output root.

Iterative graph algorithms cut their lineage with reliable checkpoints in the
shared folder named by ``spark.checkpoint.dir``.  Jobs that must keep a table (cleaned
listings, quarantines, fitted models) write under an output root.  Nothing here
ever removes a folder it did not create in the same run.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.rally.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  When neither is set, a ``_checkpoints`` folder under
    :func:`output_root` is used; on a cluster that must be shared storage, and a
    local one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = f"{output_root(spark)}/_checkpoints"
        if not sc.master.startswith("local") and _is_local(spark, folder):
            raise RuntimeError(f"{folder} is on a local disk, which other machines cannot read: set spark.checkpoint.dir to a shared folder")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables and models that jobs keep.

    ``spark.rally.output.dir`` wins; otherwise a ``rally`` folder in the
    session's warehouse directory.
    """
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/rally"


@contextmanager
def shuffle_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """What runs inside is shuffled into at least so many tasks, so that none has more to hold when tables grow."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), tasks)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_id() -> str:
    """A sortable, unique name for one run's folders."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_table_path(root: str, name: str) -> str:
    """A fresh folder for one written table; never an existing one."""
    return f"{root.rstrip('/')}/{name}/{run_id()}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_local(spark: SparkSession, path: str) -> bool:
    return _hadoop_path(spark, path)[1].getScheme() == "file"


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote earlier in the same run."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)
