"""Stored tables: keyed merges and partition replacement that survive a stop.

A table is a folder of plain Parquet files, partitioned by one or more columns.  A change first
writes the partitions it touches to a staging folder; then Spark overwrites just those partitions
of the table.  A run that stops before its staging folder is finished has changed nothing and is
simply run again.  If it stops later, the next reader or writer repeats the overwrite first.
One writer at a time, and no reader while partitions are overwritten.

The winner of a merge is chosen with ``max_by`` over an ordering struct, a plain aggregate
with partial aggregation, so a replayed batch changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    fs, p = _fs(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(p) or [])


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` was ever changed, if only by an empty merge."""
    return exists(spark, f"{path}/schema/_SUCCESS")


def read(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the table at ``path``.  A later change replaces files that they lie in, so
    write down what is needed after it."""
    if not is_stored(spark, path):
        raise FileNotFoundError(f"no stored table at {path}")
    finish_overwrites(spark, path)
    schema = spark.read.parquet(f"{path}/schema").schema
    if not exists(spark, f"{path}/rows"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/rows").select(*schema.names)


def finish_overwrites(spark: SparkSession, path: str) -> None:
    """Repeat the overwrite of a change that was stopped after its partitions were staged."""
    for done in _matching(spark, f"{path}/staging/*/_SUCCESS"):
        staging = done.removesuffix("/_SUCCESS")
        if not exists(spark, f"{staging}/_OVERWRITTEN"):
            _overwrite(spark, path, staging)


def _overwrite(spark: SparkSession, path: str, staging: str) -> None:
    columns, level = [], staging
    while found := _matching(spark, f"{level}/*=*"):
        level = found[0]
        columns.append(level.rsplit("/", 1)[1].split("=")[0])
    if columns:
        rows = spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(staging)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(f"{path}/rows")
    fs, mark = _fs(spark, f"{staging}/_OVERWRITTEN")
    fs.createNewFile(mark)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (all its values, NULLs included)."""
    cols = [c for c in df.columns]
    best = df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_w"))
    return best.select(*[F.col("_w")[c].alias(c) for c in cols])


def merge_latest(
    spark: SparkSession, path: str, updates: DataFrame, key: Sequence[str], order: Sequence[str], partition_col: str
) -> None:
    """Upsert ``updates`` into the table at ``path``: per key the row with the greatest
    ``order`` wins, stored rows included.  ``updates`` must carry ``partition_col``,
    a function of the key, so a key never moves between partitions."""
    rows = updates
    if is_stored(spark, path):
        # The touched partitions (months or days) are a short list; filtering on it
        # prunes the stored table's folders at planning time.
        touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
        old = read(spark, path).filter(F.col(partition_col).isin(touched))
        rows = old.unionByName(updates.select(*old.columns))
    replace_partitions(spark, path, latest_per_key(rows, key, order), [partition_col])


def _staged(spark: SparkSession, path: str, rows: DataFrame, partition_cols: Sequence[str]) -> str:
    if not is_stored(spark, path):
        rows.limit(0).coalesce(1).write.mode("overwrite").parquet(f"{path}/schema")
    finish_overwrites(spark, path)
    staging = f"{path}/staging/{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_cols).parquet(staging)
    return staging


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, partition_cols: Sequence[str]) -> None:
    """Replace the partitions present in ``rows``, which may be read from the table itself, and
    keep the others."""
    staging = _staged(spark, path, rows, partition_cols)
    _overwrite(spark, path, staging)
    remove_own(spark, staging)


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether any change has put rows into the table at ``path``, finished or not."""
    return exists(spark, f"{path}/rows") or bool(_matching(spark, f"{path}/staging/*/_SUCCESS"))


def fill(spark: SparkSession, path: str, rows: DataFrame, partition_cols: Sequence[str]) -> None:
    """Put the first rows into the table at ``path``.  Nothing has to be kept, so the staged files
    are moved into the table instead of being written a second time."""
    if has_rows(spark, path):
        raise FileExistsError(f"the table at {path} has rows")
    staging = _staged(spark, path, rows, partition_cols)
    fs, source = _fs(spark, staging)
    if not fs.rename(source, _fs(spark, f"{path}/rows")[1]):
        _overwrite(spark, path, staging)
        remove_own(spark, staging)
