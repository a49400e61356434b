"""Jobs over the landed ``readings`` table: cleaning, profiles, rollups, imputation.

Each function takes ``(spark, data_dir)`` and returns a DataFrame with the
columns documented in its docstring.  NaN in a measure is read as NULL.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.config import MEASURES
from stationkit.functions.weather import relative_humidity
from stationkit.operators import cleaning, impute as imp, outliers, profile, quality, rollup
from stationkit.operators.series import with_key_values
from stationkit.session import run_dir, use_utc, written
from stationkit.sources.readings import READING_COLUMNS, read_readings, timed
from stationkit.sources.sinks import order_by_time, read_csv, write_csv

log = logging.getLogger("stationkit")

OBSERVATION = ["reading_id", "station", "datetime_utc", *MEASURES]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_readings(spark, data_dir)


# ---------------------------------------------------------------- cleaning

def drop_empty_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with at least one measure present; everything else unchanged."""
    return cleaning.drop_empty_rows(_readings(spark, data_dir)).select(*OBSERVATION)


def drop_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per set of exact copies (station, time, seven measures; NULL equals
    NULL): the smallest reading_id and the set's size."""
    return cleaning.drop_duplicate_rows(_readings(spark, data_dir))


def apply_physical_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with temperature and dew nulled outside bounds and rh clipped.
    Logs how many values each bound changes."""
    r = _readings(spark, data_dir)
    if log.isEnabledFor(logging.INFO):
        log.info("values changed by bounds: %s", cleaning.bounds_changes(r).first().asDict())
    return cleaning.apply_physical_bounds(r).select(*OBSERVATION)


def measure_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure: non-NULL count, distinct values and whether cleaning drops it."""
    return cleaning.constant_measures(_readings(spark, data_dir))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-empty rows, keys first, omit measures that are empty or constant."""
    return cleaning.clean_readings(_readings(spark, data_dir))


def untimed_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine: readings without a timestamp, all columns.  Written as Parquet to
    ``out_dir`` (a fresh run folder by default), apart from the clean table."""
    r = _readings(spark, data_dir)
    q = r.filter(F.col("datetime_utc").isNull()).select(*READING_COLUMNS)
    path = out_dir or run_dir(spark, "untimed-readings")
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_readings_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the observations as a time-ordered CSV folder (keys first, header line,
    no index) and return the rows read back from it."""
    r = _readings(spark, data_dir).select("datetime_utc", "station", *MEASURES)
    path = out_dir or run_dir(spark, "readings-csv")
    write_csv(order_by_time(r), path)
    return read_csv(spark, path, r.schema)


# ---------------------------------------------------------------- profiles

def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows, columns, distinct stations, first/last time, untimed rows."""
    return profile.table_profile(_readings(spark, data_dir))


def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per verbatim station, largest first."""
    return profile.station_counts(_readings(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat an earlier row in every compared column, and their share."""
    return profile.duplicate_count(_readings(spark, data_dir))


def duplicates_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: rows in duplicate groups (first copy too) and the number of groups."""
    return profile.duplicates_by_station(_readings(spark, data_dir))


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five columns with the most missing values (NaN counts), ties by name."""
    use_utc(spark)
    from stationkit.sources.readings import read_table

    return profile.top_missing_columns(read_table(spark, data_dir, "readings"))


def bounds_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (station, measure) with out-of-range values: below, above, min and max."""
    return cleaning.bounds_violations(_readings(spark, data_dir))


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: readings landing more than a day late and the worst delay."""
    return profile.late_readings(_readings(spark, data_dir))


def station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: rows, untimed rows, first/last time, median sampling interval."""
    return profile.station_profile(_readings(spark, data_dir))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station spellings that differ only by case or surrounding white space."""
    return profile.station_name_variants(_readings(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, time) keys reported with two or more different measure tuples."""
    return profile.conflicting_readings(_readings(spark, data_dir))


def station_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quality report of the raw readings (no flags), written as a CSV folder."""
    rep = quality.quality_report(_readings(spark, data_dir))
    return _write_report(spark, rep, out_dir, "station-quality")


def approx_quality_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per (station, measure) and over all stations."""
    return quality.approx_quantiles(_readings(spark, data_dir))


def approx_daily_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per station and UTC day."""
    r = timed(_readings(spark, data_dir)).filter(F.col("temperature").isNotNull())
    g = r.groupBy("station", F.to_date("datetime_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy).alias("_p"),
    )
    return g.select("station", "day", "n", F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90"))


def rh_from_dew_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Humidity computed from temperature and dew point next to the reported one."""
    r = _readings(spark, data_dir).filter(F.col("temperature").isNotNull() & F.col("dew").isNotNull())
    calc = relative_humidity("temperature", "dew")
    return r.select("reading_id", "rh", calc.alias("rh_calc")).withColumn("rh_diff", F.col("rh") - F.col("rh_calc"))


def _write_report(spark: SparkSession, rep: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    path = out_dir or run_dir(spark, name)
    write_csv(rep, path)
    return read_csv(spark, path, rep.schema)


# ---------------------------------------------------------------- rollups

def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather per station from readings up to half past the hour."""
    return rollup.hourly_rollup(_readings(spark, data_dir))


def hourly_rollup_full_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather per station from every reading in the hour."""
    return rollup.hourly_rollup(_readings(spark, data_dir), max_offset_minutes=None)


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather per station and UTC day from all readings."""
    return rollup.daily_rollup(_readings(spark, data_dir))


def daily_rain_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station-day: all rain, rain kept by the half-hour rule, and the difference."""
    return rollup.daily_rain_reconciliation(_readings(spark, data_dir))


def station_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station-day: readings, hours with data and hours the hourly rollup uses."""
    return rollup.station_day_coverage(_readings(spark, data_dir))


# ---------------------------------------------------------------- imputation

def imputation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (station, measure): series rows, NULLs, share and whether filling may run."""
    return imp.gate_report(timed(_readings(spark, data_dir)))


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed(_readings(spark, data_dir)).select(*OBSERVATION)


def time_interpolation_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier 1 only: time-weighted interpolation within 3 rows of a valid neighbour."""
    d = imp.impute_stages(_series(spark, data_dir))
    return d.select("reading_id", "station", "datetime_utc", *[F.col(imp.stage(m, "t1")).alias(m) for m in MEASURES])


def gap_fill_tiers_1_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiers 1 and 2: interpolation, then bounded carry for the carry measures."""
    d = imp.impute_stages(_series(spark, data_dir))
    return d.select("reading_id", "station", "datetime_utc", *[F.col(imp.stage(m, "t2")).alias(m) for m in MEASURES])


def rule_based_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier 3 alone on the input values: rain 0, gust from wind, rh from T and dew point."""
    s = _series(spark, data_dir)
    d = with_key_values(s, imp.gate_table(s), ["station"], "datetime_utc")
    d = d.withColumns(imp.rule_fills(d, MEASURES, source=None))
    return d.select("reading_id", "station", "datetime_utc", *[F.col(imp.stage(m, "t3")).alias(m) for m in MEASURES])


def imputed_table(spark: SparkSession, data_dir: str, keep_stages: bool = False, stored_path: str | None = None) -> DataFrame:
    """The imputed observations (values plus flags), NaN read as NULL.  ``stored_path`` names a
    table that :func:`impute_readings` wrote before, which is then read instead."""
    if stored_path:
        return use_utc(spark).read.parquet(stored_path)
    r = _readings(spark, data_dir).select(*OBSERVATION)
    return imp.impute(r, keep_stages=keep_stages)


def impute_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tiered gap fill with bounds and flags.  The imputed table is written once as
    Parquet (the observation table) and returned from there, so the quality report
    and rollups can reuse it without recomputing the windows."""
    d = imputed_table(spark, data_dir)
    path = out_dir or run_dir(spark, "imputed")
    d.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def imputation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure with an input NULL: NULLs before/after, fills per tier, stations
    skipped by the gate; plus an ``ALL`` row of sums."""
    r = _readings(spark, data_dir).select(*OBSERVATION)
    flagged = imp.measures_with_nulls(r)
    d = imp.impute(r, flagged=flagged, keep_stages=True)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for m in flagged:
        aggs += [
            F.count_if(F.col(m).isNull()).alias(f"{m}__orig"),
            *[F.count_if(F.col(imp.stage(m, s)).isNull()).alias(f"{m}__{s}") for s in imp.STAGES],
        ]
    # The rows per measure and their sum both read this one row, so the gaps are filled once.
    counts = written(spark, d.agg(*aggs), "imputation-counts")
    # One row of per-measure skip counts; its values become literals of the plan.
    skipped = imp.gate_table(timed(r)).agg(
        *[F.count_if(~F.col(f"_ok_{m}")).alias(m) for m in flagged]
    ).first() if flagged else {}
    rows = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"{m}__orig").alias("original_missing"),
            (F.col(f"{m}__orig") - F.col(f"{m}__t1")).alias("tier1_imputed"),
            (F.col(f"{m}__t1") - F.col(f"{m}__t2")).alias("tier2_imputed"),
            (F.col(f"{m}__t2") - F.col(f"{m}__t3")).alias("tier3_imputed"),
            F.col(f"{m}__final").alias("final_missing"),
            F.lit(int(skipped[m] or 0)).cast("bigint").alias("stations_skipped"),
        )
        for m in flagged
    ]
    long = counts.select("_rows", F.explode(F.array(*rows)).alias("x")).select("_rows", "x.*")
    per = long.select(
        "measure",
        "original_missing",
        (F.lit(100.0) * F.col("original_missing") / F.col("_rows")).alias("original_pct"),
        "tier1_imputed",
        "tier2_imputed",
        "tier3_imputed",
        (F.col("original_missing") - F.col("final_missing")).alias("total_imputed"),
        "final_missing",
        (F.lit(100.0) * F.col("final_missing") / F.col("_rows")).alias("final_pct"),
        F.try_divide(F.lit(100.0) * (F.col("original_missing") - F.col("final_missing")), F.col("original_missing")).alias("imputation_rate"),
        F.col("stations_skipped").cast("bigint"),
    )
    total = per.agg(
        F.lit("ALL").alias("measure"),
        F.sum("original_missing").alias("original_missing"),
        F.lit(None).cast("double").alias("original_pct"),
        F.sum("tier1_imputed").alias("tier1_imputed"),
        F.sum("tier2_imputed").alias("tier2_imputed"),
        F.sum("tier3_imputed").alias("tier3_imputed"),
        F.sum("total_imputed").alias("total_imputed"),
        F.sum("final_missing").alias("final_missing"),
        F.lit(None).cast("double").alias("final_pct"),
        F.try_divide(F.lit(100.0) * F.sum("total_imputed"), F.sum("original_missing")).alias("imputation_rate"),
        F.lit(None).cast("bigint").alias("stations_skipped"),
    )
    return per.unionByName(total)


def imputed_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, imputed_path: str | None = None
) -> DataFrame:
    """Quality report over the imputed values, counting values by provenance flag."""
    d = imputed_table(spark, data_dir, stored_path=imputed_path)
    return _write_report(spark, quality.quality_report(d), out_dir, "imputed-quality")


def hourly_after_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, imputed_path: str | None = None
) -> DataFrame:
    """Hourly rollup of the imputed values, written as a CSV folder."""
    h = rollup.hourly_rollup(imputed_table(spark, data_dir, stored_path=imputed_path))
    return _write_report(spark, h, out_dir, "hourly")


def daily_after_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, imputed_path: str | None = None
) -> DataFrame:
    """Daily rollup of all imputed values, written as a CSV folder."""
    d = rollup.daily_rollup(imputed_table(spark, data_dir, stored_path=imputed_path))
    return _write_report(spark, d, out_dir, "daily")


def outlier_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Spikes in temperature, dew point and humidity against the values around them.  Writes the
    readings without them, ready for gap filling, and their number per station and measure."""
    r = _readings(spark, data_dir)
    out = out_dir or run_dir(spark, "outliers")
    outliers.outlier_readings(r, **options).write.mode("overwrite").parquet(f"{out}/outliers")
    found = spark.read.parquet(f"{out}/outliers")
    outliers.without_outliers(r, found).write.mode("overwrite").parquet(f"{out}/readings")
    found.groupBy("station", "measure").agg(F.count(F.lit(1)).alias("outliers")).write.mode("overwrite").parquet(f"{out}/counts")
    return found


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of consecutive NULLs per station and measure: first reading, start,
    end, length, and the times of the rows just before and after."""
    from stationkit.operators.gaps import gap_runs as runs

    return runs(_series(spark, data_dir))


def incremental_hourly_refresh(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 12, 1, tzinfo=timezone.utc),
    table_path: str | None = None,
) -> DataFrame:
    """Bring a stored hourly table up to date and return the hours that changed,
    recomputed from all their readings.  A new table is first filled with what had
    landed by ``since``; a stored one goes on from the landing time it covers."""
    from stationkit.plans.incremental import refresh_hourly
    from stationkit.sources import stored

    r = _readings(spark, data_dir)
    path = table_path or run_dir(spark, "hourly-table")
    if not stored.is_stored(spark, path):
        landed = F.coalesce(F.col("received_at") <= F.lit(since), F.lit(True))
        refresh_hourly(spark, r.filter(landed), path, upto=since)
    return refresh_hourly(spark, r, path)


def incremental_imputation_refresh(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 12, 1, tzinfo=timezone.utc),
    table_path: str | None = None,
) -> DataFrame:
    """Bring a stored table of imputed readings up to date and return the rows that are new
    or whose values or flags changed.  A new table is first filled with what had landed by
    ``since``; a stored one goes on from the latest landing it holds."""
    from stationkit.plans.incremental import refresh_imputed
    from stationkit.sources import stored

    r = _readings(spark, data_dir)
    path = table_path or run_dir(spark, "imputed-table")
    if not stored.is_stored(spark, path):
        refresh_imputed(spark, r.filter(F.col("received_at") <= F.lit(since)), path)
    return refresh_imputed(spark, r, path)


def climate_report(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Monthly and yearly climate per station.  Readings that landed since the last run are
    added to stored hourly states, and the report is made from those alone."""
    from stationkit.operators import climate
    from stationkit.plans.incremental import add_to_states

    return climate.climate_report(add_to_states(spark, _readings(spark, data_dir), table_path or run_dir(spark, "hourly-states")))


def cleaning_stage_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per stage of cleaning the readings: landed, without empty
    rows, imputed, hourly and daily.  Shows how rows, columns, stations and the
    time span change from stage to stage."""
    r = _readings(spark, data_dir)
    kept = cleaning.drop_empty_rows(r)
    imputed = written(spark, imp.impute(kept.select(*OBSERVATION)), "stage-imputed")
    stages = [
        ("landed", r),
        ("cleaned", kept),
        ("imputed", imputed),
        ("hourly", rollup.hourly_rollup(imputed)),
        ("daily", rollup.daily_rollup(imputed).withColumn("datetime_utc", F.col("datetime_utc").cast("timestamp"))),
    ]
    out = None
    for i, (name, df) in enumerate(stages):
        p = profile.table_profile(df).select(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"), "*")
        out = p if out is None else out.unionByName(p)
    return out
