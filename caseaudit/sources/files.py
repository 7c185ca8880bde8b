"""Listing output folders through the cluster's file system (any Hadoop-supported scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def complete_subfolders(spark: SparkSession, base: str, prefix: str) -> list[str]:
    """Values ``v`` of the folders ``<base>/<prefix>=<v>`` that carry Spark's completion marker.

    Spark writes the marker last, when a write job commits, so a folder
    without it holds a write that was stopped or is still running.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(base.rstrip("/"))
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{prefix}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                out.append(name.split("=", 1)[1])
    return sorted(out)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging table); never pass other paths."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(conf).delete(target, True)
