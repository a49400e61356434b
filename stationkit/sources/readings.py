"""Landed readings in the canonical layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.config import MEASURES
from stationkit.functions.numeric import nan_to_null

READING_COLUMNS = ("reading_id", "station", "datetime_utc", *MEASURES, "received_at")


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def clean_nan(df: DataFrame, measures=MEASURES) -> DataFrame:
    """Measures with floating NaN become NULL, so NaN counts as missing everywhere."""
    return df.withColumns({m: nan_to_null(m) for m in measures if m in df.columns})


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed readings with NaN turned into NULL, columns in canonical order."""
    return clean_nan(read_table(spark, data_dir, "readings")).select(*READING_COLUMNS)


def timed(df: DataFrame) -> DataFrame:
    """Readings that have a timestamp (the only ones a series or rollup can place)."""
    return df.filter(F.col("datetime_utc").isNotNull())


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism.

    Tables with one row per file (logger exports, archive fetches) are few rows
    of heavy work and can land in a single row group, hence a single task; a
    round-robin repartition lets every core parse files.  Tables that already
    scan into enough partitions are left alone (no shuffle).
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= want else df.repartition(want)
