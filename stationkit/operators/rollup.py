"""Hourly and daily rollups with an aggregate chosen by each measure's role."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.config import HOURLY_MAX_OFFSET_MINUTES, MEASURES
from stationkit.functions.numeric import round2
from stationkit.functions.timestamps import hour_bucket, in_first_half_hour
from stationkit.functions.weather import circular_mean, round_direction


def measure_role(name: str) -> str:
    """Aggregate role of a measure from its name, first match wins.

    ``gust speed`` -> max; ``rain``/``precipitation`` -> sum; ``wind direction`` ->
    circular mean; anything else -> mean.  Underscores count as spaces.
    """
    n = name.lower().replace("_", " ")
    if "gust speed" in n:
        return "max"
    if "rain" in n or "precipitation" in n:
        return "sum"
    if "wind direction" in n:
        return "circular"
    return "mean"


def role_aggregate(name: str, role: str | None = None) -> Column:
    """Unrounded aggregate of measure ``name`` by its role.  A sum of nothing is 0."""
    role = role or measure_role(name)
    c = F.col(f"`{name}`")
    if role == "max":
        return F.max(c)
    if role == "sum":
        return F.coalesce(F.sum(c), F.lit(0.0))
    if role == "circular":
        return circular_mean(c)
    if role == "min":
        return F.min(c)
    return F.avg(c)


def rounded(name: str, c: Column, role: str) -> Column:
    return (round_direction(c) if role == "circular" else round2(c)).alias(name)


def hourly_rollup(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    max_offset_minutes: int | None = HOURLY_MAX_OFFSET_MINUTES,
    time_col: str = "datetime_utc",
    station_col: str = "station",
) -> DataFrame:
    """One row per (station, UTC hour): readings up to ``max_offset_minutes`` past the
    hour, aggregated by role and rounded to 2 decimals.

    ``max_offset_minutes=None`` keeps the whole hour.  Rows without a timestamp are
    left out.  The group-by gets partial aggregation before the shuffle, and its
    key (station, hour) spreads even one very large station over many tasks.
    """
    t = F.col(time_col)
    kept = df.filter(t.isNotNull())
    if max_offset_minutes is not None:
        kept = kept.filter(in_first_half_hour(t, max_offset_minutes))
    roles = {m: measure_role(m) for m in measures}
    out = kept.groupBy(hour_bucket(t).alias(time_col), F.col(station_col)).agg(
        *[role_aggregate(m, roles[m]).alias(m) for m in measures]
    )
    return out.select(time_col, station_col, *[rounded(m, F.col(f"`{m}`"), roles[m]) for m in measures])


def daily_rollup(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    time_col: str = "datetime_utc",
    station_col: str = "station",
) -> DataFrame:
    """One row per (station, UTC day) from all readings of the day.

    Sum, max and circular-mean measures keep their name; every other measure gives
    ``_min``, ``_max`` and ``_mean``.  ``datetime_utc`` is the day's midnight
    without zone.  All statistics come from one aggregate.
    """
    t = F.col(time_col)
    roles = {m: measure_role(m) for m in measures}
    single = [m for m in measures if roles[m] != "mean"]
    spread = [m for m in measures if roles[m] == "mean"]
    aggs = [role_aggregate(m, roles[m]).alias(m) for m in single]
    for m in spread:
        c = F.col(f"`{m}`")
        aggs += [F.min(c).alias(f"{m}_min"), F.max(c).alias(f"{m}_max"), F.avg(c).alias(f"{m}_mean")]
    out = (
        df.filter(t.isNotNull())
        .groupBy(F.date_trunc("day", t).cast("timestamp_ntz").alias(time_col), F.col(station_col))
        .agg(*aggs)
    )
    cols = [rounded(m, F.col(f"`{m}`"), roles[m]) for m in single]
    for m in spread:
        cols += [round2(F.col(f"`{m}{s}`")).alias(f"{m}{s}") for s in ("_min", "_max", "_mean")]
    return out.select(time_col, station_col, *cols)


def daily_rain_reconciliation(df: DataFrame, max_offset_minutes: int = HOURLY_MAX_OFFSET_MINUTES) -> DataFrame:
    """Per (station, UTC day): all rain, rain the half-hour hourly rule keeps, and the rest."""
    t = F.col("datetime_utc")
    kept = in_first_half_hour(t, max_offset_minutes)
    out = (
        df.filter(t.isNotNull())
        .groupBy("station", F.to_date(t).alias("day"))
        .agg(
            F.coalesce(F.sum("rain"), F.lit(0.0)).alias("rain_all"),
            F.coalesce(F.sum(F.when(kept, F.col("rain"))), F.lit(0.0)).alias("rain_half_hour"),
        )
    )
    return out.withColumn("rain_left_out", F.col("rain_all") - F.col("rain_half_hour"))


def station_day_coverage(df: DataFrame, max_offset_minutes: int = HOURLY_MAX_OFFSET_MINUTES) -> DataFrame:
    """Per (station, UTC day): readings, hours with data, hours the hourly rollup uses.

    Two plain aggregates (per hour, then per day) instead of distinct counts, so
    both get partial aggregation before their shuffle.
    """
    t = F.col("datetime_utc")
    per_hour = (
        df.filter(t.isNotNull())
        .groupBy("station", F.date_trunc("hour", t).alias("_hour"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max(in_first_half_hour(t, max_offset_minutes).cast("int")).alias("_kept"),
            F.min(t).alias("_first"),
            F.max(t).alias("_last"),
        )
    )
    return per_hour.groupBy("station", F.to_date("_hour").alias("day")).agg(
        F.sum("_n").alias("readings"),
        F.count(F.lit(1)).cast("int").alias("hours_with_data"),
        F.sum("_kept").cast("int").alias("hours_in_rollup"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
    )
