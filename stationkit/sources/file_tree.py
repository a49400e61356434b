"""Read a folder tree of logger exports into the file-table shape the logger jobs use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _qualified(spark: SparkSession, root: str) -> str:
    """The root as the ``binaryFile`` source prints paths (qualified, scheme included)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/") + "/"


def relative_path(spark: SparkSession, root: str, path: Column) -> Column:
    """``path``, as Spark's file sources print it, relative to ``root``."""
    prefix = _qualified(spark, root)
    return F.when(F.startswith(path, F.lit(prefix)), F.substr(path, F.lit(len(prefix) + 1))).otherwise(path)


def read_file_tree(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file at any depth under ``root`` as (file_id, path, size_bytes,
    modified_at, content), ``path`` relative to ``root`` with '/' separators.

    Uses Spark's ``binaryFile`` source with recursive lookup, so listing and
    reading are spread over the cluster.  ``file_id`` is a stable hash of the
    relative path.  Spark's file sources do not list zero-byte files or names
    starting with '_' or '.'.
    """
    r = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        r = r.option("pathGlobFilter", glob)
    files = r.load(root)
    rel = relative_path(spark, root, F.col("path"))
    return files.select(
        F.xxhash64(rel).alias("file_id"),
        rel.alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content"),
    )
