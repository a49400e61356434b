"""The two end-to-end cleaning runs over landed logger and archive files.

* Full run: harmonise and clean the lines of logger files and of the newest archive
  fetches, impute gaps of every measure with flags, and write the observations, the
  quality report and the hourly and daily tables.
* Light run: cut headers without aliasing, parse timestamps, drop unwanted
  columns and exact duplicate rows, and write one observation table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.config import LIGHT_DROP_PARTS
from stationkit.functions.text import cut_header, is_missing
from stationkit.functions.timestamps import with_utc_time
from stationkit.operators import impute, profile, quality, rollup, schema
from stationkit.operators.harmonize import TIME_NAMES, harmonize_files, light_logger_rows
from stationkit.operators.schema import OBSERVATION_KEYS, coalesce_duplicate_columns, column_name
from stationkit.plans import archive_jobs
from stationkit.session import run_dir, use_utc, written
from stationkit.sources import archive as ar
from stationkit.sources import logger_files as lf
from stationkit.sources.readings import read_table
from stationkit.sources.sinks import order_by_station_time, order_by_time, write_csv

log = logging.getLogger("stationkit")


def harmonized_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all logger files and of the newest usable archive fetches as text cells, united
    by column name.  ``source`` and ``source_id`` name the file or fetch of each line."""
    def rows(parsed: DataFrame, source: str) -> DataFrame:
        d = harmonize_files(parsed).withColumnRenamed("file_id", "source_id")
        own = {column_name(c) for c in (*OBSERVATION_KEYS, "file_id")}
        cells = [c for c in d.columns if c not in OBSERVATION_KEYS and column_name(c) not in own]
        named = d.select(*[F.col(c) for c in OBSERVATION_KEYS if c != "source"], *[F.col(f"`{c}`").alias(column_name(c)) for c in cells])
        return coalesce_duplicate_columns(named).withColumn("source", F.lit(source))

    months = read_table(spark, data_dir, "archive_months")
    newest = archive_jobs.newest_usable(months).select("fetch_id").join(months.select("fetch_id", "archive_station_id", "content"), "fetch_id")
    fetches = newest.join(read_table(spark, data_dir, "archive_stations").select("archive_station_id", "station"), "archive_station_id")
    # Choosing reads every fetch, so it is done once and not for each pass over the chosen ones.
    fetches = written(spark, fetches.select(F.col("fetch_id").alias("file_id"), F.lit(None).cast("string").alias("path"), "station", "content"), "newest-fetches")
    logger = rows(lf.parsed_files(read_table(spark, data_dir, "logger_files")), "logger")
    return logger.unionByName(rows(lf.parsed_texts(fetches), "archive"), allowMissingColumns=True)


def clean_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned rows of all logger and archive files in one open schema, unknown sensors
    included.  Written as Parquet, with a table of the ERROR cells that became NULL beside it."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "clean-observations")
    # Harmonised once: settling the schema and writing the rows both read this copy.
    cleaned, errors = schema.clean_observations(written(spark, harmonized_observations(spark, data_dir), "harmonized"))
    spark.createDataFrame(list(errors.items()), "column string, error_cells bigint").write.mode("overwrite").parquet(f"{out}/error-cells")
    log.info("%d ERROR cells became NULL", sum(errors.values()))
    cleaned.write.mode("overwrite").parquet(f"{out}/observations")
    return spark.read.parquet(f"{out}/observations")


def _log_profile(df: DataFrame, stage: str) -> None:
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", stage, profile.table_profile(df).first().asDict())


def full_cleaning_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Files to imputed observations, quality report, hourly and daily tables.

    Every numeric column of :func:`clean_observations` is a measure, sensors that nobody listed
    included; text columns come along as they are.  Files are parsed and gaps filled once, and the
    reports read the written copy.  Returns the imputed observations, sorted by station and time.
    """
    use_utc(spark)
    out = out_dir or run_dir(spark, "full-run")
    cleaned = clean_observations(spark, data_dir, f"{out}/cleaned")
    _log_profile(cleaned, "cleaned")
    measures = schema.measure_columns(cleaned, OBSERVATION_KEYS, numeric_only=True)
    # Orders rows of equal time the same way in every run.
    rows = cleaned.withColumn("reading_id", F.xxhash64("source", "source_id", "line_no"))
    imputed = written(spark, impute.impute(rows, measures), "full-run-imputed")
    order_by_station_time(imputed).write.mode("overwrite").parquet(f"{out}/observations")
    done = spark.read.parquet(f"{out}/observations")
    write_csv(quality.quality_report(done, measures), f"{out}/quality")
    write_csv(order_by_time(rollup.hourly_rollup(done, measures)), f"{out}/hourly")
    write_csv(order_by_time(rollup.daily_rollup(done, measures)), f"{out}/daily")
    return done


def light_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest usable archive fetch per month, headers cut, unwanted columns dropped."""
    months = read_table(spark, data_dir, "archive_months")
    stations = read_table(spark, data_dir, "archive_stations").select("archive_station_id", "station")
    parsed = ar.latest_usable(ar.parsed_fetches(months)).join(stations, "archive_station_id")
    names = F.transform("hdr", lambda h: cut_header(h))
    d = parsed.select("fetch_id", "station", "hdr", names.alias("_names"), F.explode("data").alias("f"))
    distinct = [r[0] for r in parsed.select(F.explode(F.array_distinct(F.transform("hdr", lambda h: cut_header(h))))).distinct().collect()]
    keep, seen = [], set()
    for n in sorted(distinct):
        if n not in TIME_NAMES and n.lower() not in seen:
            seen.add(n.lower())
            keep.append(n)
    time_pos = (F.array_position("hdr", F.lit("Date/Time (UTC)")) - 1).cast("int")

    def cell(n: str):
        pos = (F.array_position("_names", F.lit(n)) - 1).cast("int")
        v = F.get(F.col("f"), pos)
        return F.when((pos >= 0) & ~is_missing(v), v)

    d = with_utc_time(d, F.get(F.col("f"), time_pos), "datetime_utc")
    rows = d.select("station", "datetime_utc", *[cell(n).alias(n) for n in sorted(keep)])
    drop = {n for n in rows.columns if n not in ("station", "datetime_utc") and any(p in n.lower() for p in LIGHT_DROP_PARTS)}
    return rows.select(*[F.col(f"`{n}`") for n in rows.columns if n not in drop])


def light_cleaning_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logger and archive rows with cut headers and parsed timestamps, unwanted
    columns and exact duplicate rows removed, keys first; written as one CSV
    folder ordered by time.  Returns the written rows."""
    use_utc(spark)
    logger = light_logger_rows(lf.parsed_files(read_table(spark, data_dir, "logger_files"))).drop("file_id", "line_no")
    rows = logger.unionByName(light_archive_rows(spark, data_dir), allowMissingColumns=True)
    rows = rows.dropDuplicates()
    others = [c for c in rows.columns if c not in ("datetime_utc", "station")]
    rows = rows.select("datetime_utc", "station", *[F.col(f"`{c}`") for c in others])
    out = out_dir or run_dir(spark, "light-run")
    write_csv(order_by_time(rows), out)
    return spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).schema(rows.schema).csv(out)
