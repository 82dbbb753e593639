"""Output folders written as runs: a rerun replaces what readers see, deleting nothing.

Every write goes to a fresh ``run=<UTC time>-<id>`` folder below the output
path, and readers take the newest run that finished (it holds Spark's
``_SUCCESS`` marker). A rerun therefore replaces the result that readers see,
a failed run is never read, and no earlier file is removed; removing old
runs is left to whoever owns the storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

RUN_PREFIX = "run="


def fresh_run(path: str) -> str:
    """A new run folder below ``path``; names sort in the order they were made."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    return jvm, root, root.getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``."""
    _, root, fs = _fs(spark, path)
    return fs.exists(root)


def committed_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the ``prefix...`` sub-folders of ``folder`` that hold a finished write."""
    jvm, root, fs = _fs(spark, folder)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix) and status.isDirectory():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def child_folders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of all ``prefix...`` sub-folders of ``folder``, finished or not."""
    jvm, root, fs = _fs(spark, folder)
    if not fs.exists(root):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(root)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def latest_run(spark: SparkSession, path: str) -> str:
    """The newest finished run below ``path``, or ``path`` itself when it holds no runs."""
    runs = committed_children(spark, path, RUN_PREFIX)
    return f"{path.rstrip('/')}/{runs[-1]}" if runs else path
