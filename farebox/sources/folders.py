"""Replacing whole folders in one step, so that readers see the old content or the new, never a part.

A folder is moved aside and its finished successor moved in.  Nothing is
deleted: the former content stays where it was moved until someone removes it.
The file system must rename folders in one step, as HDFS does.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, store = _path(spark, path)
    return store.exists(hadoop_path)


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit a glob pattern, in order."""
    hadoop_path, store = _path(spark, pattern)
    return sorted(s.getPath().toString() for s in store.globStatus(hadoop_path) or [])


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to a path that is still free, creating the folders above it."""
    source_path, store = _path(spark, source)
    target_path, _ = _path(spark, target)
    if store.exists(target_path):
        raise FileExistsError(f"cannot move {source}: {target} exists")
    store.mkdirs(target_path.getParent())
    if not store.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def put_in_place(spark: SparkSession, new: str, target: str, former: str) -> None:
    """Make ``new`` the content of ``target``; what was there moves to ``former``.

    If ``new`` does not exist, because nothing was written, the target ends up empty.
    """
    if exists(spark, target):
        move(spark, target, former)
    if exists(spark, new):
        move(spark, new, target)
