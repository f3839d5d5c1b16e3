"""Listing folders of any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, none if it doesn't exist."""
    store, folder = _open(spark, path)
    if not store.exists(folder):
        return []
    return sorted(s.getPath().getName() for s in store.listStatus(folder) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to this folder has ended well."""
    store, mark = _open(spark, f"{path}/_SUCCESS")
    return store.exists(mark)


def complete_folder(spark: SparkSession, path: str) -> str | None:
    """A subfolder that was written to its end, if any. Attempts that failed leave others."""
    return next((f"{path}/{name}" for name in subfolders(spark, path) if is_complete(spark, f"{path}/{name}")), None)


def fingerprint(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Path, length and time of change of every file that a pattern names, or that lies in a folder it names."""
    store, folder = _open(spark, pattern)
    found, left = [], list(store.globStatus(folder) or [])
    while left:
        status = left.pop()
        if status.isDirectory():
            left += store.listStatus(status.getPath())
        else:
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)
