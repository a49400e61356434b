"""Incremental hourly refresh, the fire weather index and microclimate clusters."""

import datetime as dt
import math
import os

import pandas as pd
from pyspark.sql import functions as F
from stationkit.operators.rollup import hourly_rollup
from stationkit.plans.incremental import touched_hours
from stationkit.plans.readings_jobs import _readings, incremental_hourly_refresh
from stationkit.sources import stored
from tests.frames import assert_same, to_pandas

SINCE = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def test_replacing_touched_hours_gives_the_full_rollup(spark, data_root):
    r = _readings(spark, os.path.join(data_root, "sf0.01"))
    old = to_pandas(hourly_rollup(r.filter(F.col("received_at") <= F.lit(SINCE))))
    fresh = to_pandas(touched_hours(r, SINCE))
    keys = set(zip(fresh["station"], fresh["datetime_utc"]))
    kept = old[[k not in keys for k in zip(old["station"], old["datetime_utc"])]]
    assert_same(pd.concat([kept, fresh]), to_pandas(hourly_rollup(r)))


def test_refresh_maintains_a_stored_table(spark, data_root, scratch):
    folder, table = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "hourly")
    r = _readings(spark, folder)
    fresh = incremental_hourly_refresh(spark, folder, SINCE, table)
    assert_same(to_pandas(fresh), to_pandas(touched_hours(r, SINCE)))
    whole = to_pandas(hourly_rollup(r))
    assert_same(to_pandas(stored.read(spark, table).select(*whole.columns)), whole)
    # Nothing has landed since, so the next run changes nothing.
    assert incremental_hourly_refresh(spark, folder, SINCE, table).count() == 0
    assert_same(to_pandas(stored.read(spark, table).select(*whole.columns)), whole)


def _fosberg(t_c, rh, wind_kmh):
    t = t_c * 9 / 5 + 32
    u = wind_kmh / 1.609344
    if rh < 10:
        m = 0.03229 + 0.281073 * rh - 0.000578 * rh * t
    elif rh <= 50:
        m = 2.22749 + 0.160107 * rh - 0.01478 * t
    else:
        m = 21.0606 + 0.005565 * rh * rh - 0.00035 * rh * t - 0.483199 * rh
    x = m / 30
    return (1 - 2 * x + 1.5 * x * x - 0.5 * x ** 3) * math.sqrt(1 + u * u) / 0.3002
