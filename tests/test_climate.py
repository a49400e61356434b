"""Climate reports from stored states against pandas over all readings."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationkit.operators.climate import climate_report
from stationkit.plans import readings_jobs as rj
from stationkit.plans.incremental import add_to_states
from stationkit.sources import stored
from tests.frames import to_pandas


def round2(v):
    return None if v is None or math.isnan(v) else np.rint(round(v * 100, 6)) / 100


def brute(rows):
    rows = rows[rows["datetime_utc"].notna()]
    for period, code in (("month", "M"), ("year", "Y")):
        for (station, start), g in rows.groupby(["station", rows["datetime_utc"].dt.to_period(code).dt.start_time.dt.date]):
            a = np.radians(g["wind_direction"].dropna())
            direction = math.degrees(math.atan2(np.sin(a).mean(), np.cos(a).mean())) % 360 if len(a) else None
            yield (station, period, start), g["temperature"].dropna().sort_values().to_numpy(), direction, {
                "readings": len(g), "days_with_data": g["datetime_utc"].dt.date.nunique(), "temperature_mean": round2(g["temperature"].mean()),
                "temperature_min": round2(g["temperature"].min()), "temperature_max": round2(g["temperature"].max()), "rh_mean": round2(g["rh"].mean()),
                "wind_speed_mean": round2(g["wind_speed"].mean()), "wind_gust_speed": round2(g["wind_gust_speed"].max()), "rain": round2(g["rain"].sum()),
            }


def check(report, rows):
    got = {(r.station, r.period, r.start): r for r in report.collect()}
    want = list(brute(rows))
    assert len(got) == len(want)
    for key, temperatures, direction, values in want:
        r = got[key]
        for name, v in values.items():
            assert (r[name] is None) == (v is None) and (v is None or abs(r[name] - v) < 0.011), (key, name, r[name], v)
        assert (r.wind_direction is None) == (direction is None)
        if direction is not None:
            apart = abs(r.wind_direction - direction)
            assert min(apart, 360 - apart) < 0.011
        n = len(temperatures)
        for p, v in ((0.1, r.temperature_p10), (0.5, r.temperature_p50), (0.9, r.temperature_p90)):
            assert (v is None) == (n == 0)
            if n:  # ranks of v among the sorted values, from 1
                low, high = np.searchsorted(temperatures, v, "left") + 1, np.searchsorted(temperatures, v, "right")
                assert low <= high and low - 0.01 * n <= math.ceil(round(p * n, 9)) <= high + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_grows_with_landed_readings(spark, data_root, scratch, monkeypatch, folder):
    d, table = os.path.join(data_root, folder), os.path.join(scratch, "states")
    r = rj._readings(spark, d).filter("received_at is not null")
    first = r.filter("received_at < '2024-03-01'")
    check(climate_report(add_to_states(spark, first, table)), to_pandas(first))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # a run that stops with its rows staged counts them once
        m.setattr(stored, "_overwrite", stop)
        with pytest.raises(KeyboardInterrupt):
            add_to_states(spark, r, table)
    for _ in range(2):
        check(climate_report(add_to_states(spark, r, table)), to_pandas(r))
    assert climate_report(add_to_states(spark, r.limit(0), os.path.join(scratch, "none"))).count() == 0
    assert stored.read(spark, table).agg(F.sum("readings")).first()[0] == r.filter("datetime_utc is not null").count()
