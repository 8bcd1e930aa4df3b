"""Where jobs keep the tables, exports and streaming progress they write.

Everything goes below the shared folder the cluster names in
``spark.checkpoint.dir``, so outputs survive the loss of any executor and every
node sees the same files. Each source folder gets its own sub-folder, so a rerun
over the same source replaces its previous outputs and nothing else.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Version of the layout of everything written below the shared folder. Streams resume
# from saved progress, so a release that changes how outputs are laid out must not
# pick up progress saved by an older layout; bumping this starts fresh folders.
LAYOUT_VERSION = 2


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A session started without that setting may still have had a checkpoint
    folder set on its context; that folder is used instead.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return value.rstrip("/")


def output_dir(spark: SparkSession, source_folder: str, *parts: str) -> str:
    """Stable output location for results derived from ``source_folder``."""
    tag = hashlib.sha1(source_folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_dir(spark), "leaseflow", f"layout-{LAYOUT_VERSION}", tag, *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def list_subfolders(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """``(name, complete)`` of each sub-folder of ``path``; complete means a ``_SUCCESS`` marker."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            child = status.getPath()
            out.append((child.getName(), fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS"))))
    return out
