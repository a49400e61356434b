"""Moving medians against numpy, spikes without their readings, and clocks shifted on purpose."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from stationkit.operators.outliers import moving_medians
from stationkit.plans import readings_jobs as rj
from tests.frames import to_pandas


def test_moving_medians_match_numpy():
    rng = np.random.default_rng(1)
    for digits in (0, 1, 6):
        times = np.sort(rng.integers(0, 300, 400))
        values = np.round(rng.standard_normal(400) * 3, digits)
        for n, (size, median, spread) in enumerate(moving_medians(times, values, 10)):
            window = values[np.abs(times - times[n]) <= 10]
            assert (size, median) == (len(window), np.median(window))
            assert np.isclose(spread, 1.4826 * np.median(np.abs(window - median)))


def test_readings_without_outliers(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    found = to_pandas(rj.outlier_readings(spark, d, scratch))
    left = to_pandas(spark.read.parquet(f"{scratch}/readings")).set_index("reading_id")
    before = to_pandas(rj._readings(spark, d)).set_index("reading_id")
    assert len(found) and len(left) == len(before)
    for m in ("temperature", "dew", "rh"):
        spikes = found.loc[found["measure"] == m, "reading_id"]
        assert left.loc[spikes, m].isna().all()
        assert left[m].notna().sum() == before[m].notna().sum() - len(spikes)
    assert spark.read.parquet(f"{scratch}/counts").agg(F.sum("outliers")).first()[0] == len(found)


def brute_offset(x, r, min_hours=72):
    fits = []
    for k in range(-12, 13):
        both = pd.concat([x.rename(index=lambda h: h - pd.Timedelta(hours=k)), r], axis=1, join="inner")
        if len(both) >= min_hours and both.nunique().min() > 1:
            fits.append((k, both.corr().iloc[0, 1], len(both)))
    top = max((f[1] for f in fits), default=None)
    return min(((abs(k), k, c, n) for k, c, n in fits if c >= top - 1e-9), default=None)
