"""Existence checks on the (possibly remote) file system, through Hadoop's FileSystem API.

Spark's file listing hides names that start with ``_``, so commit markers
such as ``_SUCCESS`` are checked here instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` ended: the marker comes last, files of a broken commit may lie there before."""
    return exists(spark, f"{folder}/_SUCCESS")


def write_once(rows: DataFrame, folder: str, partition_cols: Sequence[str] = ()) -> None:
    """Write ``rows`` to a folder of their own, unless an earlier write to it ended; what a broken one left is replaced."""
    if not committed(rows.sparkSession, folder):
        rows.write.mode("overwrite").partitionBy(*partition_cols).parquet(folder)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, sorted; empty when nothing matches."""
    fs, p = _fs_and_path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(str(s.getPath()) for s in found)
