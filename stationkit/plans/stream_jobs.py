"""Streaming jobs run over the landed tables of a folder, from start to end.

Each reads one table of ``data_dir`` as a file stream, runs until everything
available is processed, and returns the stored result.  The same functions in
:mod:`stationkit.streaming.jobs` accept any stream, such as a landing folder
receiving new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationkit.session import run_dir, use_utc
from stationkit.sources.readings import read_table, table_path
from stationkit.sources.stored import is_folder
from stationkit.streaming import jobs
from stationkit.streaming.landing import landing_stream


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    schema = read_table(spark, data_dir, name).schema
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return landing_stream(spark, path, schema)
    return landing_stream(spark, data_dir, schema, name_glob=f"{name}.parquet")


def stream_readings_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Landed readings merged continuously into the table keyed by station and time."""
    return jobs.readings_upsert_stream(spark, _stream(spark, data_dir, "readings"), out or run_dir(spark, "stream-upsert"))


def stream_dedup_readings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Landed readings without re-uploaded copies (first copy kept)."""
    return jobs.dedup_stream(spark, _stream(spark, data_dir, "readings"), out or run_dir(spark, "stream-dedup"))


def stream_bounds_alerts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Alerts for landed readings outside physical bounds."""
    return jobs.bounds_alerts_stream(spark, _stream(spark, data_dir, "readings"), out or run_dir(spark, "stream-alerts"))


def stream_missing_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running per-station row and missing-value counts."""
    return jobs.missing_counts_stream(spark, _stream(spark, data_dir, "readings"), out or run_dir(spark, "stream-missing"))


def stream_hourly_rollup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Hourly station weather maintained as readings land."""
    return jobs.hourly_rollup_stream(spark, _stream(spark, data_dir, "readings"), out or run_dir(spark, "stream-hourly"))


def logger_files_stream_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Logger files ingested once each as they land."""
    return jobs.logger_ingest_stream(spark, _stream(spark, data_dir, "logger_files"), out or run_dir(spark, "stream-logger"))


def stream_archive_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Archive fetches merged into the stored hourly archive as they arrive."""
    stations = read_table(spark, data_dir, "archive_stations")
    return jobs.archive_upsert_stream(spark, _stream(spark, data_dir, "archive_months"), stations, out or run_dir(spark, "stream-archive"))
