"""Stretches without any readings: where they are, and temperatures estimated for them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationkit.operators.network import hourly_temperature
from stationkit.operators.profile import sampling_intervals, times_with_previous
from stationkit.operators.series import CHUNK, with_chunk
from stationkit.operators.station_pairs import PERIOD, hour_number, paired_stations, station_periods
from stationkit.session import written

#: Neighbours tried for every absent hour at first; hours that none of them covers try more.
FIRST_NEIGHBOURS = 16


def station_outages(spark: SparkSession, readings: DataFrame, factor: float = 3.0) -> DataFrame:
    """Silences of a station longer than ``factor`` times its median sampling interval.

    ``last_before`` and ``first_after`` are the readings around the outage.  A station that has
    been silent that long at the latest time of the whole table has an open outage, without a
    ``first_after``, which lasts until that time.  Stations with a single time have no interval
    and no outages.  The limits reach the readings per station and day, never per station.
    """
    times = written(spark, with_chunk(times_with_previous(readings), "datetime_utc"), "station-times")
    limits = sampling_intervals(times).select("station", (F.col("median_interval_s") * 1e6 * factor).alias("_limit"))
    days = times.groupBy("station", CHUNK).agg(F.max("datetime_utc").alias("_last")).join(limits, "station")
    now = F.lit(times.agg(F.max("datetime_utc")).first()[0]).cast("timestamp")

    def micros(start: str, end) -> F.col:
        return F.unix_micros(end) - F.unix_micros(start)

    closed = times.join(days.drop("_last"), ["station", CHUNK]).filter(micros("_prev", F.col("datetime_utc")) > F.col("_limit"))
    latest = days.groupBy("station").agg(F.max("_last").alias("_last"), F.first("_limit").alias("_limit"))
    still = latest.filter(micros("_last", now) > F.col("_limit"))
    return closed.select(
        "station", F.col("_prev").alias("last_before"), F.col("datetime_utc").alias("first_after"),
        (micros("_prev", F.col("datetime_utc")) / 1e6).alias("duration_s"),
    ).unionByName(still.select(
        "station", F.col("_last").alias("last_before"), F.lit(None).cast("timestamp").alias("first_after"),
        (micros("_last", now) / 1e6).alias("duration_s"),
    ))


def ranked_neighbours(pairs: DataFrame) -> DataFrame:
    """Per station its neighbours by falling correlation (to 12 digits), ties by name, each with the mean
    difference to add to the neighbour's values.  One row per ordered pair of stations."""
    known = pairs.filter(F.col("correlation").isNotNull())
    both = known.selectExpr("station_a AS station", "station_b AS neighbour", "correlation", "mean_diff AS offset").unionByName(
        known.selectExpr("station_b AS station", "station_a AS neighbour", "correlation", "-mean_diff AS offset")
    )
    order = Window.partitionBy("station").orderBy(F.desc(F.round("correlation", 12)), "neighbour")
    return both.withColumn("rank", F.row_number().over(order))


def estimated(absent: DataFrame, series: DataFrame, neighbours: DataFrame) -> DataFrame:
    """The first of its ``neighbours`` that reported, for each hour in ``absent`` (station, period, hours).

    A group holds one period of the whole network, so an hour looks up its neighbours in a
    matrix instead of being joined with each of them.  Hours that none covers have no ``neighbour``.
    """
    best = F.array_sort(F.collect_list(F.struct("rank", "neighbour", "offset", "correlation")))
    lists = neighbours.groupBy("station").agg(best.alias("n")).selectExpr(
        "station", "n.neighbour AS neighbours", "n.offset AS offsets", "n.correlation AS correlations"
    )

    def look_up(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        line = {s: i for i, s in enumerate(held["station"], 1)}
        there = np.full((len(held) + 1, PERIOD), np.nan)  # line 0: stations without values in this period
        for i, (hours, values) in enumerate(zip(held["hours"], held["values"]), 1):
            there[i, hours] = values
        parts = []
        for r in wanted.itertuples(index=False):
            out = pd.DataFrame({"station": r.station, "hour": r.period * PERIOD + r.hours.astype(np.int64)})
            names = r.neighbours if r.neighbours is not None else []
            if len(names):
                values = there[[line.get(s, 0) for s in names]][:, r.hours]
                first = np.argmax(~np.isnan(values), axis=0)
                value = values[first, np.arange(len(first))]
                out["temperature"] = value + r.offsets[first]
                out["neighbour"] = np.where(np.isnan(value), None, names[first])
                out["correlation"] = np.where(np.isnan(value), np.nan, r.correlations[first])
            else:
                out = out.assign(temperature=np.nan, neighbour=None, correlation=np.nan)
            parts.append(out)
        return pd.concat(parts) if parts else pd.DataFrame(columns=["station", "hour", "temperature", "neighbour", "correlation"])

    schema = "station string, hour bigint, temperature double, neighbour string, correlation double"
    return absent.join(lists, "station", "left").groupBy("period").cogroup(series.groupBy("period")).applyInPandas(look_up, schema)


def absent_hours(series: DataFrame, x: DataFrame) -> DataFrame:
    """Per station and period the ``hours`` without a value, from the first to the last one with a value."""
    hour = hour_number("datetime_utc")
    span = x.groupBy("station").agg(F.min(hour).alias("a"), F.max(hour).alias("b"))
    periods = span.withColumn("period", F.explode(F.expr(f"sequence(floor(a / {PERIOD}), floor(b / {PERIOD}))")))
    inside = F.expr(f"sequence(int(greatest(a - period * {PERIOD}, 0)), int(least(b - period * {PERIOD}, {PERIOD - 1})))")
    there = F.coalesce("hours", F.array().cast("array<int>"))
    absent = periods.join(series, ["station", "period"], "left").select("station", "period", F.array_except(inside, there).alias("hours"))
    return absent.filter(F.size("hours") > 0)


def fill_outages(spark: SparkSession, readings: DataFrame, min_hours: int = 168) -> DataFrame:
    """Hourly temperatures of every station from its first to its last hour, without gaps in time.

    Hours that were observed keep their value.  An absent hour takes the value of the most
    similar station that reported then, moved by the mean difference between the two, and
    names that ``neighbour`` and its ``correlation``.  Stations are compared if they share at
    least ``min_hours`` hours.  Where none reported, all three are NULL.

    Absent hours first try their best few neighbours.  Only those still open go on to the next
    ones, eight times as many in each step.
    """
    x = written(spark, hourly_temperature(readings), "hourly-temperature")
    ranked = written(spark, ranked_neighbours(paired_stations(x, min_hours)), "neighbours")
    series = written(spark, station_periods(x), "station-periods")
    absent = absent_hours(series, x)
    last = ranked.agg(F.max("rank")).first()[0] or 0
    none = {"neighbour": F.lit(None).cast("string"), "correlation": F.lit(None).cast("double")}
    out = x.select("station", "datetime_utc", F.col("x").alias("temperature")).withColumns(none)
    time = F.timestamp_seconds(F.col("hour") * 3600).cast(x.schema["datetime_utc"].dataType).alias("datetime_utc")
    done, step = 0, FIRST_NEIGHBOURS
    while True:
        tried = ranked.filter((F.col("rank") > done) & (F.col("rank") <= done + step))
        found = written(spark, estimated(absent, series, tried), "outage-estimates")
        done, step = done + step, step * 8
        still = found.filter("neighbour is null")
        ends = done >= last or still.isEmpty()
        out = out.unionByName((found if ends else found.filter("neighbour is not null")).select("station", time, "temperature", *none))
        if ends:
            return out
        absent = still.groupBy("station", F.floor(F.col("hour") / PERIOD).alias("period")).agg(
            F.collect_list(F.pmod("hour", F.lit(PERIOD)).cast("int")).alias("hours")
        )
