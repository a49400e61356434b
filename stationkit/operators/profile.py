"""Table and station profiles: counts, duplicates, missing shares, lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.config import MEASURES
from stationkit.functions.numeric import round2
from stationkit.operators.cleaning import DUPLICATE_KEY, duplicate_groups
from stationkit.operators.series import previous_across_chunks


def table_profile(df: DataFrame) -> DataFrame:
    """One row: rows, columns, distinct stations, first and last timestamp, untimed rows."""
    t = F.col("datetime_utc")
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.count_distinct("station").alias("station_count"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
        F.count_if(t.isNull()).alias("untimed_rows"),
    )


def station_counts(df: DataFrame) -> DataFrame:
    """Rows per verbatim station, largest first."""
    return df.groupBy("station").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "station")


def duplicate_count(df: DataFrame, key: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """One row: input rows, rows repeating an earlier row in every compared column, and %."""
    g = duplicate_groups(df, key).agg(
        F.sum("copies").alias("total_rows"), F.sum(F.col("copies") - 1).alias("duplicate_rows")
    )
    return g.select(
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
        round2(F.try_divide(F.lit(100.0) * F.col("duplicate_rows"), F.col("total_rows"))).alias("duplicate_percent"),
    )


def duplicates_by_station(df: DataFrame, key: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Per station: rows in duplicate groups (first copy included) and how many groups."""
    return (
        duplicate_groups(df, key)
        .filter(F.col("copies") >= 2)
        .groupBy("station")
        .agg(F.sum("copies").alias("duplicated_rows"), F.count(F.lit(1)).alias("groups"))
    )


def top_missing_columns(df: DataFrame, k: int = 5, nan_as_missing: Sequence[str] = MEASURES) -> DataFrame:
    """The ``k`` columns with the most missing values (NaN counts in doubles), ties by name.

    One aggregate row is built; ranking happens inside that row with array
    functions, so no global sort or unpartitioned window is needed.
    """
    counts = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        miss = col.isNull()
        if c in nan_as_missing:
            miss = miss | F.isnan(col)
        counts.append(F.struct(F.lit(c).alias("column"), F.count_if(miss).alias("missing_count")))
    one = df.agg(F.count(F.lit(1)).alias("_rows"), F.array(*counts).alias("_cols"))
    ranked = one.select(
        "_rows",
        F.slice(
            F.array_sort(
                F.filter("_cols", lambda x: x["missing_count"] > 0),
                lambda a, b: F.when(a["missing_count"] > b["missing_count"], -1)
                .when(a["missing_count"] < b["missing_count"], 1)
                .when(a["column"] < b["column"], -1)
                .when(a["column"] > b["column"], 1)
                .otherwise(0),
            ),
            1,
            k,
        ).alias("_top"),
    )
    return ranked.select("_rows", F.posexplode("_top").alias("_i", "_c")).select(
        (F.col("_i") + 1).cast("int").alias("rank"),
        F.col("_c.column").alias("column"),
        F.col("_c.missing_count").alias("missing_count"),
        round2(F.lit(100.0) * F.col("_c.missing_count") / F.col("_rows")).alias("missing_percent"),
    )


def late_readings(df: DataFrame, late_after_s: int = 86400) -> DataFrame:
    """Per station: timed readings, those landing more than ``late_after_s`` after
    their time, their share and the worst delay in seconds."""
    t = F.col("datetime_utc")
    delay = (F.unix_micros(F.col("received_at")) - F.unix_micros(t)) / F.lit(1e6)
    return (
        df.filter(t.isNotNull())
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(delay > late_after_s).alias("late"),
            F.max(delay).alias("max_delay_s"),
        )
        .select(
            "station",
            "readings",
            "late",
            (F.lit(100.0) * F.col("late") / F.col("readings")).alias("late_percent"),
            F.floor("max_delay_s").cast("bigint").alias("max_delay_s"),
        )
    )


def station_name_variants(df: DataFrame) -> DataFrame:
    """Verbatim station names that share a key (trimmed, lower-cased) with another spelling."""
    per_name = df.groupBy("station").agg(F.count(F.lit(1)).alias("rows"))
    keyed = per_name.withColumn("station_key", F.lower(F.regexp_replace("station", r"^\s+|\s+$", "")))
    spellings = keyed.groupBy("station_key").agg(F.count(F.lit(1)).alias("_spellings"))
    return (
        keyed.join(spellings.filter(F.col("_spellings") >= 2), "station_key")
        .select("station_key", "station", "rows")
    )


def conflicting_readings(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """(station, time) keys with two or more distinct measure tuples (NULL equals NULL)."""
    t = F.col("datetime_utc")
    tuples = (
        df.filter(t.isNotNull())
        .groupBy("station", "datetime_utc", *measures)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        tuples.groupBy("station", "datetime_utc")
        .agg(F.sum("_n").alias("readings"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") >= 2)
    )


def times_with_previous(df: DataFrame) -> DataFrame:
    """Distinct times per station, each with the one before it (``_prev``, NULL for the first).

    The times are windowed by (station, day); the first of each day takes its predecessor
    from a per-day summary, so a station with most of the rows still spreads over many tasks.
    """
    times = df.filter(F.col("datetime_utc").isNotNull()).select("station", "datetime_utc").distinct()
    return previous_across_chunks(times, "station", "datetime_utc")


def sampling_intervals(times: DataFrame) -> DataFrame:
    """Per station with two or more times: the median seconds between them (``median_interval_s``)."""
    gaps = times.filter(F.col("_prev").isNotNull()).select(
        "station", (F.unix_micros("datetime_utc") - F.unix_micros("_prev")).cast("double").alias("_gap")
    )
    return gaps.groupBy("station").agg((F.percentile("_gap", 0.5) / F.lit(1e6)).alias("median_interval_s"))


def station_profile(df: DataFrame) -> DataFrame:
    """Per station: rows, untimed rows, first/last time and the median gap in seconds
    between consecutive distinct times."""
    t = F.col("datetime_utc")
    base = df.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull()).alias("untimed_rows"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
    )
    return base.join(sampling_intervals(times_with_previous(df)), "station", "left").select(
        "station", "rows", "untimed_rows", "first_time", "last_time", "median_interval_s"
    )


def missing_counts(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per (station, measure): rows, missing values (NULL or NaN), share and latest landing."""
    agg = df.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("received_at").alias("last_received"),
        *[F.count_if(F.col(m).isNull() | F.isnan(m)).alias(m) for m in measures],
    )
    return agg.select(
        "station",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("missing")) for m in measures])).alias("x"),
        "rows",
        "last_received",
    ).select(
        "station",
        "x.measure",
        "rows",
        "x.missing",
        (F.lit(100.0) * F.col("x.missing") / F.col("rows")).alias("missing_percent"),
        "last_received",
    )
