"""Where jobs keep the files they make: tables, shards, checkpoints and snapshots.

On a cluster every executor must see the same folder, so the root is the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that setting gets a
folder of its own, under the machine's temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"

# Folders made since each open `temporary_files` block began.
_OPEN_BLOCKS: list[list[str]] = []


def work_root(spark: SparkSession) -> str:
    """The shared root folder for files this library writes.

    Read from the session's ``spark.checkpoint.dir``. If it is unset and the master is local,
    a private temporary folder is created and set as the checkpoint directory; on a cluster an
    unset value is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(f"set {_CONF_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tripmart-")
    spark.conf.set(_CONF_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the work root, unique to this call."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if _OPEN_BLOCKS:
        _OPEN_BLOCKS[-1].append(path)
    return path


@contextmanager
def temporary_files(spark: SparkSession) -> Iterator[None]:
    """Delete the stored intermediate tables of the jobs in a ``with`` block when it ends.

    These are the folders that :func:`new_dir` named inside the block, and no others: folders given to a job as a parameter
    stay. Results must be used or written before the block ends, because reading them may need the deleted files. Blocks can
    be nested, but not opened in several threads at once.
    """
    made: list[str] = []
    _OPEN_BLOCKS.append(made)
    try:
        yield
    finally:
        _OPEN_BLOCKS.remove(made)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)


def local_path(path: str) -> str:
    """A path without a ``file:`` scheme, for Python file access on a shared mount."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Whether Hadoop resolves a path to the machine's own file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for databases, tables and streaming queries."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def ensure_local_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path
