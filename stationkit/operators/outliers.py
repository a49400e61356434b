"""Spikes: values far from the median of their own surroundings in time.

A station's rows are grouped by week, and rows near a week's border also go to the next or last
week, so every value finds its whole window in one group and no group grows with the length of
a series.  Within a group the window moves over the rows as a sorted list.  The median stands in
its middle, and the median distance from it is found by bisection, so dense series cost little more.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTLIER_MEASURES = ("temperature", "dew", "rh")
#: Makes the median deviation of normally spread values their standard deviation.
NORMAL_SPREAD = 1.4826


def median_deviation(window: Sequence[float], median: float) -> float:
    """The median of |v - median| over the sorted values ``window``."""
    size, middle = len(window), bisect_left(window, median)

    def smallest(k: int) -> float:
        """The k-th smallest distance (from 1), some from below the median and the rest from above."""
        low, high = max(0, k - (size - middle)), min(k, middle)
        while low < high:  # how many of them come from below
            below = (low + high) // 2
            if median - window[middle - 1 - below] < window[middle + k - below - 1] - median:
                low = below + 1
            else:
                high = below
        ends = []
        if low:
            ends.append(median - window[middle - low])
        if k > low:
            ends.append(window[middle + k - low - 1] - median)
        return max(ends)

    half = (size + 1) // 2
    return smallest(half) if size % 2 else (smallest(half) + smallest(half + 1)) / 2


def moving_medians(times: np.ndarray, values: np.ndarray, reach: int) -> np.ndarray:
    """Count, median and spread of the values at most ``reach`` before or after each value;
    ``times`` are sorted."""
    first, last = np.searchsorted(times, times - reach, "left").tolist(), np.searchsorted(times, times + reach, "right").tolist()
    held, window, out = values.tolist(), [], np.empty((len(values), 3))
    a = b = 0
    for n in range(len(held)):
        while b < last[n]:
            insort(window, held[b])
            b += 1
        while a < first[n]:
            del window[bisect_left(window, held[a])]
            a += 1
        size = len(window)
        median = (window[(size - 1) // 2] + window[size // 2]) / 2
        out[n] = size, median, NORMAL_SPREAD * median_deviation(window, median)
    return out


def outlier_readings(
    readings: DataFrame, hours: int = 3, min_values: int = 5, factor: float = 5.0, min_deviation: float = 1.0,
    measures: Sequence[str] = OUTLIER_MEASURES,
) -> DataFrame:
    """One row per value that lies over ``factor`` spreads and over ``min_deviation`` from the
    median of its window: all values of the station and measure within ``hours`` before or after it.

    Windows with under ``min_values`` values have no outliers.  Repeated readings each count.
    """
    t, reach = F.col("datetime_utc"), F.make_dt_interval(hours=F.lit(hours))
    weeks = [F.date_trunc("week", at) for at in (t, t - reach, t + reach)]
    rows = readings.filter(t.isNotNull()).select("reading_id", "station", "datetime_utc", *measures, weeks[0].alias("own"), F.explode(F.array_distinct(F.array(*weeks))).alias("week"))
    rows = rows.withColumns({"own": F.col("own") == F.col("week"), "micros": F.unix_micros(t)})
    schema = "reading_id bigint, measure string, station string, datetime_utc timestamp, value double, median double, spread double"

    def find(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("micros", kind="stable")
        found = []
        for m in measures:
            known = group[group[m].notna()]
            value = known[m].to_numpy(float)
            size, median, spread = moving_medians(known["micros"].to_numpy(), value, hours * 3_600_000_000).T
            apart = np.round(np.abs(value - median), 6)
            far = (size >= min_values) & (apart > min_deviation) & (apart > np.round(factor * spread, 6)) & known["own"].to_numpy(bool)
            spikes = known.loc[far, ["reading_id", "station", "datetime_utc"]]
            spikes.insert(1, "measure", m)
            found.append(spikes.assign(value=value[far], median=median[far], spread=spread[far]))
        return pd.concat(found)

    return rows.groupBy("station", "week").applyInPandas(find, schema)


def without_outliers(readings: DataFrame, outliers: DataFrame, measures: Sequence[str] = OUTLIER_MEASURES) -> DataFrame:
    """``readings`` with the values in ``outliers`` as NULL, ready for gap filling."""
    spikes = outliers.groupBy("reading_id").agg(F.collect_set("measure").alias("_spikes"))
    is_spike = {m: F.coalesce(F.array_contains("_spikes", m), F.lit(False)) for m in measures}
    d = readings.join(spikes, "reading_id", "left")
    return d.withColumns({m: F.when(~is_spike[m], F.col(m)) for m in measures}).select(*readings.columns)
