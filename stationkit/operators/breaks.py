"""Days on which a station's temperatures shift for good against its most similar neighbour."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.functions.timestamps import day_bucket
from stationkit.operators.network import hourly_temperature
from stationkit.operators.outages import ranked_neighbours
from stationkit.operators.station_pairs import paired_stations
from stationkit.session import written

#: Scores this close, as a share of the highest, count as equal; so do differences this close.
TIE = 1e-9


def shift_scores(d: np.ndarray) -> np.ndarray:
    """How far the values up to each point and those after it lie from their common mean, for
    every way to cut ``d`` in two.  High where the level changes for good; all 0 if ``d`` is constant."""
    n = len(d)
    if n < 2 or d.max() - d.min() <= TIE:
        return np.zeros(max(n - 1, 0))
    z = (d - d.mean()) / d.std()
    k = np.arange(1, n)
    before = np.cumsum(z)[:-1]
    return before**2 / k + (z.sum() - before) ** 2 / (n - k)


def level_breaks(d: np.ndarray, min_days: int, limit: float) -> list[tuple[int, float, float]]:
    """(position of the first value after it, score, shift) per break in ``d``.

    A stretch breaks where its score is highest and over ``limit``, and then both parts are
    searched in the same way.  Each part keeps at least ``min_days`` values.
    """
    found, open_stretches = [], [(0, len(d))]
    while open_stretches:
        a, b = open_stretches.pop()
        scores = shift_scores(d[a:b])[min_days - 1 : b - a - min_days]
        if not len(scores) or scores.max() <= limit:
            continue
        first = int(np.argmax(scores >= scores.max() * (1 - TIE)))
        cut = a + min_days + first
        found.append((cut, float(scores[first]), float(d[cut:b].mean() - d[a:cut].mean())))
        open_stretches += [(a, cut), (cut, b)]
    return sorted(found)


def daily_differences(x: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Per station and UTC day the mean of the station's hourly ``x`` minus its neighbour's."""
    there = x.select(F.col("station").alias("neighbour"), "datetime_utc", F.col("x").alias("there"))
    common = x.join(neighbours, "station").join(there, ["neighbour", "datetime_utc"])
    return common.groupBy("station", "neighbour", day_bucket("datetime_utc").alias("day")).agg(F.avg(F.col("x") - F.col("there")).alias("d"))


def station_breaks(spark: SparkSession, readings: DataFrame, min_hours: int = 168, min_days: int = 30, limit: float = 30.0) -> DataFrame:
    """One row per break: the first day after it, its score, and by how many degrees the station
    moved against its neighbour.

    The neighbour is the station with the highest correlation over at least ``min_hours`` shared
    hours.  Stations without one have no breaks.  A break in one of two neighbours shows in both,
    with opposite signs, if each is the other's neighbour.

    Only daily differences reach the search, so a group holds one number per day of a station,
    however dense its readings are.
    """
    x = written(spark, hourly_temperature(readings), "hourly-temperature")
    nearest = ranked_neighbours(paired_stations(x, min_hours)).filter("rank = 1").select("station", "neighbour")

    def search(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        found = level_breaks(days["d"].to_numpy(float), min_days, limit)
        at = [cut for cut, _, _ in found]
        out = days.iloc[at][["station", "day", "neighbour"]].rename(columns={"day": "break_day"})
        return out.assign(score=[s for _, s, _ in found], shift=[m for _, _, m in found])

    schema = "station string, break_day date, neighbour string, score double, shift double"
    return daily_differences(x, nearest).groupBy("station").applyInPandas(search, schema)
