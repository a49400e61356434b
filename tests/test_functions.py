"""Column functions and small operators on hand-derived cases."""

import datetime as dt

import numpy as np

from stationkit.functions.numeric import round2
from stationkit.functions.timestamps import in_first_half_hour
from stationkit.functions.weather import circular_mean, relative_humidity, round_direction
from stationkit.operators import cleaning, profile, quality, rollup

OBS = (
    "reading_id bigint, station string, datetime_utc timestamp, temperature double, rh double, dew double, "
    "rain double, wind_direction double, wind_speed double, wind_gust_speed double"
)


def test_round2_rule(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (-0.001,), (2.675,), (None,)], "v double")
    got = [r[0] for r in df.select(round2("v")).collect()]
    assert got[:4] == [0.12, 1.02, 0.0, 2.68] and got[4] is None
    assert str(got[2]) == "0.0"


def test_circular_mean(spark):
    df = spark.createDataFrame([(1, 350.0), (1, 10.0), (2, 80.0), (2, 100.0), (3, None), (4, 359.999), (4, 359.999)], "g int, d double")
    got = {r.g: r.m for r in df.groupBy("g").agg(round_direction(circular_mean("d")).alias("m")).collect()}
    assert got[1] == 0.0 and got[2] == 90.0 and got[3] is None and got[4] == 0.0


def test_relative_humidity(spark):
    df = spark.createDataFrame([(20.0, 10.0), (10.0, 20.0), (None, 5.0)], "t double, d double")
    got = [r[0] for r in df.select(round2(relative_humidity("t", "d"))).collect()]
    assert got == [52.54, 100.0, None]


def test_half_hour_window(spark):
    base = dt.datetime(2024, 1, 1, 10)
    times = [base, base + dt.timedelta(minutes=30), base + dt.timedelta(minutes=30, seconds=1), base + dt.timedelta(minutes=59)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    assert [r[0] for r in df.select(in_first_half_hour("ts")).collect()] == [True, True, False, False]


def test_rollup_of_an_all_null_group(spark):
    t = dt.datetime(2024, 1, 1, 10)
    df = spark.createDataFrame([(1, "S", t, None, 50.0, 1.0, None, 10.0, 5.0, 7.0)], OBS)
    r = rollup.hourly_rollup(df).first()
    assert r.rain == 0.0 and r.temperature is None and r.wind_gust_speed == 7.0


def test_quartiles_of_the_quality_report(spark):
    rows = [(i, "S", dt.datetime(2024, 1, 1, i), v, 50.0, 1.0, 0.0, 10.0, 5.0, 7.0) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])]
    rep = quality.quality_report(spark.createDataFrame(rows, OBS)).filter("scope = 'station' AND column = 'temperature'").first()
    assert (rep.q1, rep.median, rep.q3, rep.iqr, rep.mean) == (1.75, 2.5, 4.75, 3.0, 4.0)


def test_bounds(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "S", t, 40.0, 104.0, -150.0, 0.0, 1.0, 1.0, 1.0), (2, "S", t, 40.1, None, 100.0, 0.0, 1.0, 1.0, 1.0)]
    out = {r.reading_id: r for r in cleaning.apply_physical_bounds(spark.createDataFrame(rows, OBS)).collect()}
    assert (out[1].temperature, out[1].rh, out[1].dew) == (40.0, 100.0, None)
    assert (out[2].temperature, out[2].rh, out[2].dew) == (None, None, 100.0)


def test_duplicates(spark):
    t = dt.datetime(2024, 1, 1)
    a = ("S", t, 1.0, None, 1.0, 0.0, 1.0, 1.0, 1.0)
    b = ("S", t, 2.0, None, 1.0, 0.0, 1.0, 1.0, 1.0)
    df = spark.createDataFrame([(i, *row) for i, row in enumerate([a, a, a, b])], OBS)
    assert profile.duplicate_count(df).first().duplicate_rows == 2
    by = profile.duplicates_by_station(df).first()
    assert (by.duplicated_rows, by.groups) == (3, 1)
    kept = cleaning.drop_duplicate_rows(df).orderBy("first_reading_id").collect()
    assert [(r.first_reading_id, r.copies) for r in kept] == [(0, 3), (3, 1)]


def test_station_day_coverage_counts_hours(spark):
    base = dt.datetime(2024, 1, 1, 10)
    times = [base, base + dt.timedelta(minutes=45), base + dt.timedelta(hours=1, minutes=10)]
    df = spark.createDataFrame([(i, "S", t, 1.0, 1.0, 1.0, 0.0, 1.0, 1.0, 1.0) for i, t in enumerate(times)], OBS)
    r = rollup.station_day_coverage(df).first()
    assert (r.readings, r.hours_with_data, r.hours_in_rollup) == (3, 2, 2)


def test_exact_quantiles_over_many_parts(spark):
    rng = np.random.default_rng(3)
    values = {"a": np.round(rng.standard_normal(2000), 2), "b": np.array([4.0]), "c": np.repeat([1.0, 2.0, 9.0], [5, 1, 6])}
    rows = [(c, float(v), 1) for c, vs in values.items() for v in vs] + [("a", None, 7), ("d", None, 1)]
    counted = spark.createDataFrame(rows, "column string, value double, n bigint")
    got = {r.column: r.q for r in quality.exact_quantiles(counted).collect()}
    assert got.keys() == values.keys()
    for c, vs in values.items():
        assert np.allclose(got[c], np.quantile(vs, [0.25, 0.5, 0.75]))
