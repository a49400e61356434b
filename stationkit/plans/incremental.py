"""Refresh stored tables after late landings: only what they touch is computed again."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.config import HOURLY_MAX_OFFSET_MINUTES, MEASURES
from stationkit.functions.timestamps import hour_bucket, in_first_half_hour
from stationkit.operators.climate import combined, hourly_states
from stationkit.operators.impute import impute
from stationkit.operators.late_rows import touched_days
from stationkit.operators.rollup import hourly_rollup
from stationkit.operators.series import CHUNK, with_chunk
from stationkit.session import written
from stationkit.sources import stored


def touched_keys(readings: DataFrame, since: datetime | Column, max_offset_minutes: int = HOURLY_MAX_OFFSET_MINUTES) -> DataFrame:
    """(station, hour) of every reading landed after ``since`` that the rollup uses."""
    t = F.col("datetime_utc")
    new = readings.filter((F.col("received_at") > F.lit(since)) & t.isNotNull() & in_first_half_hour(t, max_offset_minutes))
    return new.select("station", hour_bucket(t).alias("_hour")).distinct()


def touched_hours(readings: DataFrame, since: datetime | Column) -> DataFrame:
    """Hourly rows for the touched hours, computed from all readings of those hours."""
    keys = touched_keys(readings, since)
    rows = readings.withColumn("_hour", hour_bucket("datetime_utc")).join(keys, ["station", "_hour"], "left_semi")
    return hourly_rollup(rows.drop("_hour"))


def refresh_hourly(spark: SparkSession, readings: DataFrame, table_path: str, upto: datetime | None = None) -> DataFrame:
    """Overwrite the touched hours in the stored hourly table and return them.

    Every stored hour carries the landing time that its run covered (at least ``upto``), so
    the next run starts from the latest of them.  The table is partitioned by UTC month; only
    the months holding a touched hour are rewritten.
    """
    since = stored.read(spark, table_path).agg(F.max("_covered")).first()[0] if stored.is_stored(spark, table_path) else None
    covered = readings.agg(F.unix_micros(F.greatest(F.max("received_at"), F.lit(upto).cast("timestamp")))).first()[0]
    fresh = hourly_rollup(readings) if since is None else touched_hours(readings, F.timestamp_micros(F.lit(since)))
    fresh = written(spark, fresh, "touched-hours")
    # A refreshed hour covers later landings than its stored copy, and so beats it.
    rows = fresh.withColumns({"_month": F.date_format("datetime_utc", "yyyy-MM"), "_covered": F.lit(covered).cast("bigint")})
    stored.merge_latest(spark, table_path, rows, ["station", "datetime_utc"], ["_covered"], "_month")
    return fresh


FLAGS = [f"{m}_imputed" for m in MEASURES]
IMPUTED_COLUMNS = ["reading_id", "station", "datetime_utc", *MEASURES, *FLAGS]


def _with_all_flags(imputed: DataFrame) -> DataFrame:
    return imputed.withColumns({f: F.lit(None).cast("tinyint") for f in FLAGS if f not in imputed.columns})


def _imputed_again(spark: SparkSession, readings: DataFrame, since: datetime | None) -> DataFrame:
    """Imputed rows of ``readings`` that can differ from those without the ones landed after
    ``since`` (None: all rows), with every flag column."""
    is_new = F.lit(True) if since is None else F.col("received_at") > F.lit(since)
    nulls = readings.agg(*[F.max(F.when(new, F.col(m).isNull())).alias(f"{m}{k}") for m in MEASURES for k, new in enumerate((F.lit(True), ~is_new))]).first()
    flagged = [m for m in MEASURES if nulls[f"{m}0"]]
    everything = since is None or any(bool(nulls[f"{m}1"]) != bool(nulls[f"{m}0"]) for m in MEASURES)
    timed = F.col("datetime_utc").isNotNull()
    days, gate = touched_days(readings.filter(timed), is_new, everything)
    rows = with_chunk(readings, "datetime_utc").join(written(spark, days, "touched-days"), ["station", CHUNK]).drop(CHUNK)
    untimed = readings.filter(~timed & (F.lit(everything) | is_new)).withColumn("touched", F.lit(True))
    rows = written(spark, rows.unionByName(untimed), "touched-readings")
    return _with_all_flags(impute(rows, flagged=flagged, gate=written(spark, gate, "gate")).filter("touched"))


def refresh_imputed(spark: SparkSession, readings: DataFrame, table_path: str) -> DataFrame:
    """Bring the stored imputed readings up to date with ``readings`` and return the rows that
    are new or changed, with ``change`` telling which.

    The table holds every reading's landing time, so the latest of them tells the next run where
    to go on.  Only the days that late readings can reach are imputed again, and only rows that
    differ by over 1e-9 or in a flag are stored, by UTC month.

    The first run imputes all readings straight into the table, and what it returns is read from
    there: use it before the next run.
    """
    month = F.coalesce(F.date_format("datetime_utc", "yyyy-MM"), F.lit("untimed"))
    run = F.unix_micros(F.lit(readings.agg(F.max("received_at")).first()[0]).cast("timestamp"))
    if not stored.has_rows(spark, table_path):
        rows = _with_all_flags(impute(readings)).select(*IMPUTED_COLUMNS, "received_at", month.alias("_month"), run.alias("_run"))
        # Whole rows are only compared if some share an id.
        if readings.groupBy("reading_id").count().filter("count > 1").count():
            rows = stored.latest_per_key(rows, ["reading_id"], ["_run"])
        stored.fill(spark, table_path, rows, ["_month"])
        return stored.read(spark, table_path).select(*IMPUTED_COLUMNS, F.lit("new").alias("change"))
    since = stored.read(spark, table_path).agg(F.max("received_at")).first()[0]
    fresh = _imputed_again(spark, readings, since).select(*IMPUTED_COLUMNS, "received_at", month.alias("_month"))
    if since is None:
        changes = fresh.withColumn("change", F.lit("new"))
    else:
        fresh = written(spark, fresh, "imputed-again")
        months = [r[0] for r in fresh.select("_month").distinct().collect()]
        old = stored.read(spark, table_path).filter(F.col("_month").isin(months))
        old = old.select("reading_id", F.struct(*MEASURES, *FLAGS).alias("_old"))
        same = F.lit(True)
        for m in MEASURES:
            a, b = F.col(m), F.col("_old")[m]
            same = same & F.coalesce(F.abs(a - b) <= 1e-9, a.isNull() & b.isNull())
        for f in FLAGS:
            same = same & F.col(f).eqNullSafe(F.col("_old")[f])
        change = F.when(F.col("_old").isNull(), "new").when(~same, "revised")
        changes = fresh.join(old, "reading_id", "left").withColumn("change", change).filter("change is not null").drop("_old")
    changes = written(spark, changes, "imputed-changes")
    stored.merge_latest(spark, table_path, changes.drop("change").withColumn("_run", run), ["reading_id"], ["_run"], "_month")
    return changes.select(*IMPUTED_COLUMNS, "change")


def add_to_states(spark: SparkSession, readings: DataFrame, table_path: str) -> DataFrame:
    """Add the readings that landed since the last run to the stored hourly states and return
    all states.

    States carry the landing time that their run covered, and a stopped run either changes
    nothing or is finished first, so every reading is added exactly once.  Only the months
    that new readings lie in are rewritten.
    """
    since = stored.read(spark, table_path).agg(F.max("_covered")).first()[0] if stored.is_stored(spark, table_path) else None
    landed = F.unix_micros("received_at")
    new = readings if since is None else readings.filter(landed > since)
    covered = new.agg(F.max(landed)).first()[0]
    if covered is None and since is not None:
        return stored.read(spark, table_path)
    fresh = hourly_states(new).withColumn("_month", F.date_format("hour", "yyyy-MM"))
    if since is not None:
        fresh = written(spark, fresh, "fresh-states")
        months = [r[0] for r in fresh.select("_month").distinct().collect()]
        old = stored.read(spark, table_path).filter(F.col("_month").isin(months)).drop("_covered")
        fresh = combined(fresh.unionByName(old), "station", "hour", "_month")
    stored.replace_partitions(spark, table_path, fresh.withColumn("_covered", F.lit(covered).cast("bigint")), ["_month"])
    return stored.read(spark, table_path)
