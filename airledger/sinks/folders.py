"""Folder handling over the session's Hadoop file system.

Outputs that must appear whole are written to a fresh hidden attempt folder (its name starts
with an underscore, so Spark's file listing skips it) and then renamed to their final name.
A reader therefore sees a target folder either complete or not at all. A target that already
exists is left as it is: the library only ever removes folders it wrote itself in the same
run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The file system of ``path`` and the JVM ``Path`` class."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def exists(spark: SparkSession, path: str) -> bool:
    fs, path_cls = hadoop_fs(spark, path)
    return bool(fs.exists(path_cls(path)))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths matching a Hadoop glob, e.g. ``table/day_key=*/v=*``."""
    fs, path_cls = hadoop_fs(spark, pattern)
    found = fs.globStatus(path_cls(pattern))
    return [str(s.getPath().toString()) for s in (found or [])]


def attempt_dir(parent: str, purpose: str = "attempt") -> str:
    """A fresh hidden folder under ``parent`` for one write of this run."""
    return f"{parent.rstrip('/')}/_{purpose}-{uuid.uuid4().hex}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (an attempt or staging folder)."""
    fs, path_cls = hadoop_fs(spark, path)
    fs.delete(path_cls(path), True)


def move_into_place(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target`` unless ``target`` exists; False when it did."""
    fs, path_cls = hadoop_fs(spark, target)
    dst = path_cls(target)
    if fs.exists(dst):
        return False
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(path_cls(source), dst))


def write_once(spark: SparkSession, write: Callable[[str], None], target: str) -> bool:
    """Write a folder through ``write(path)`` and publish it as ``target`` in one rename.

    Returns False, writing nothing, when ``target`` already exists, e.g. when a streaming
    epoch is replayed after a restart.
    """
    if exists(spark, target):
        return False
    parent = target.rstrip("/").rsplit("/", 1)[0]
    attempt = attempt_dir(parent)
    write(attempt)
    if move_into_place(spark, attempt, target):
        return True
    remove_own(spark, attempt)
    return False
