"""Tiered gap filling against a row-by-row version and hand-derived cases."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from stationkit.config import MEASURES
from stationkit.operators.impute import impute, impute_stages
from stationkit.plans import readings_jobs as rj
from tests import brute
from tests.frames import assert_same, to_pandas

SCHEMA = (
    "reading_id bigint, station string, datetime_utc timestamp, temperature double, rh double, dew double, "
    "rain double, wind_direction double, wind_speed double, wind_gust_speed double"
)


def _pdf(df):
    p = to_pandas(df)
    p["datetime_utc"] = pd.to_datetime(p["datetime_utc"])
    return p


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_impute_matches_row_by_row(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if folder == "odd":
        # keep the check quick: the stations of the odd copy with the fewest rows
        pytest.importorskip("duckdb")
    raw = rj._readings(spark, data_dir).select(*rj.OBSERVATION)
    if folder == "odd":
        small = [r.station for r in raw.groupBy("station").count().orderBy("count").limit(8).collect()]
        raw = raw.filter(raw.station.isin(small))
    got = to_pandas(impute(raw))
    want = brute.impute(_pdf(raw))
    assert_same(got, want[got.columns])


def _series(spark, values, minutes=60, station="S"):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i, v in enumerate(values):
        rows.append((i, station, t0 + dt.timedelta(minutes=minutes * i), 1.0, 50.0, 0.0, 0.0, 10.0, v, 5.0))
    return spark.createDataFrame(rows, SCHEMA)


def _ws(spark, df):
    out = to_pandas(impute(df).orderBy("reading_id"))
    return list(out["wind_speed"]), list(out["wind_speed_imputed"])


def _nan_list(vals):
    return [None if v is None or v != v else v for v in vals]


def test_interior_gap(spark):
    vals = [None if 1 <= i <= 18 else float(i) for i in range(80)]
    v, f = _ws(spark, _series(spark, vals))
    assert _nan_list(v[1:19]) == [1, 2, 3] + [3] * 6 + [None] * 3 + [16] * 3 + [16, 17, 18]
    assert f[1:19] == [1] * 3 + [2] * 12 + [1] * 3


def test_leading_and_trailing_gaps(spark):
    vals = [None if i <= 7 else float(i) for i in range(80)]
    v, f = _ws(spark, _series(spark, vals))
    assert _nan_list(v[:8]) == [None, None, 8, 8, 8, 8, 8, 8] and f[:8] == [2, 2, 2, 2, 2, 1, 1, 1]
    vals = [None if i >= 69 else float(i) for i in range(80)]
    v, f = _ws(spark, _series(spark, vals))
    assert _nan_list(v[69:]) == [68] * 9 + [None, None] and f[69:] == [1, 1, 1] + [2] * 8


def test_exactly_quarter_missing_is_not_filled(spark):
    vals = [None if 1 <= i <= 20 else float(i) for i in range(80)]
    v, f = _ws(spark, _series(spark, vals))
    assert _nan_list(v[1:21]) == [None] * 20 and f[1:21] == [2] * 20


def test_time_weighting(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (1, "S", t0, 0.0, 50.0, 0.0, 0.0, 1.0, 1.0, 1.0),
        (2, "S", t0 + dt.timedelta(minutes=15), None, 50.0, 0.0, 0.0, 1.0, 1.0, 1.0),
        (3, "S", t0 + dt.timedelta(hours=1), 8.0, 50.0, 0.0, 0.0, 1.0, 1.0, 1.0),
    ] + [(10 + i, "S", t0 + dt.timedelta(hours=2 + i), 8.0, 50.0, 0.0, 0.0, 1.0, 1.0, 1.0) for i in range(5)]
    d = to_pandas(impute_stages(spark.createDataFrame(rows, SCHEMA)).orderBy("reading_id"))
    assert d["temperature__t1"][1] == pytest.approx(2.0)


def test_rain_gap_and_bounds(spark):
    t0 = dt.datetime(2024, 1, 1)
    rain = [1.0] + [None] * 8 + [1.0] + [1.0] * 30
    rows = [
        (i, "S", t0 + dt.timedelta(hours=i), 1.0, 50.0, 0.0, r, 10.0, 5.0, 5.0) for i, r in enumerate(rain)
    ]
    out = to_pandas(impute(spark.createDataFrame(rows, SCHEMA)).orderBy("reading_id"))
    assert list(out["rain"][:10]) == [1, 1, 1, 1, 0, 0, 1, 1, 1, 1]
    assert list(out["rain_imputed"][:10]) == [0, 1, 1, 1, 3, 3, 1, 1, 1, 0]


def test_dew_nulled_by_bounds_gets_flag_zero(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, "S", t0 + dt.timedelta(hours=i), 41.0 if i == 3 else 1.0, 104.0 if i == 4 else 50.0,
             -150.0 if i == 5 else (None if i == 6 else 0.0), 0.0, 10.0, 5.0, 5.0) for i in range(40)]
    out = to_pandas(impute(spark.createDataFrame(rows, SCHEMA)).orderBy("reading_id"))
    assert pd.isna(out["dew"][5]) and out["dew_imputed"][5] == 0 and out["dew_imputed"][6] == 1
    assert "temperature_imputed" not in out.columns and out["temperature"][3] == 41.0


def test_untimed_rows_pass_through(spark):
    rows = [(1, "S", None, None, None, None, None, None, None, None), (2, "S", dt.datetime(2024, 1, 1), 1.0, 50.0, 0.0, 0.0, 1.0, 1.0, 1.0)]
    out = to_pandas(impute(spark.createDataFrame(rows, SCHEMA)).orderBy("reading_id"))
    assert pd.isna(out["temperature"][0]) and out["temperature_imputed"][0] == 2 and out["rain_imputed"][0] == 1


def test_chunking_does_not_change_result(spark):
    vals = [None if (i % 13) in (3, 4, 5, 6, 7) else float(i) for i in range(200)]
    df = _series(spark, vals, minutes=37)
    by_day = to_pandas(impute_stages(df, chunk_unit="day"))
    by_hour = to_pandas(impute_stages(df, chunk_unit="hour"))
    by_year = to_pandas(impute_stages(df, chunk_unit="year"))
    cols = ["reading_id"] + [f"{m}__t2" for m in MEASURES]
    assert_same(by_hour[cols], by_day[cols])
    assert_same(by_year[cols], by_day[cols])


@pytest.mark.parametrize("job,stage_name", [("time_interpolation_fill", "t1"), ("gap_fill_tiers_1_2", "t2")])
def test_single_tier_jobs(spark, data_root, job, stage_name):
    data_dir = os.path.join(data_root, "sf0.001")
    got = to_pandas(getattr(rj, job)(spark, data_dir))
    st = brute.stages(_pdf(rj._series(spark, data_dir)))
    want = st[["reading_id", "station", "datetime_utc"]].copy()
    for m in MEASURES:
        want[m] = st[f"{m}__{stage_name}"].astype(float)
    assert_same(got, want[got.columns])


def test_rule_based_fill_on_input_values(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    s = _pdf(rj._series(spark, data_dir))
    got = to_pandas(rj.rule_based_fill(spark, data_dir)).set_index("reading_id").sort_index()
    n = s.groupby("station")["reading_id"].transform("size")
    for m in ("rain", "wind_gust_speed", "rh"):
        ok = s[m].isna().groupby(s["station"]).transform("sum") * 100 < 25 * n
        if m == "rain":
            fill = pd.Series(0.0, index=s.index)
        elif m == "wind_gust_speed":
            fill = s["wind_speed"]
        else:
            fill = pd.Series([brute.magnus(t, d) for t, d in zip(s["temperature"], s["dew"])], index=s.index)
        want = s[m].where(~(s[m].isna() & ok), fill)
        w = pd.Series(want.values, index=s["reading_id"]).sort_index()
        g = got[m]
        assert ((g - w).abs().fillna(0) < 1e-9).all() and (g.isna() == w.isna()).all()


def test_gap_runs_match_row_by_row(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = to_pandas(rj.gap_runs(spark, data_dir))
    s = _pdf(rj._series(spark, data_dir))
    rows = []
    for st, g in s.groupby("station"):
        g = g.sort_values(["datetime_utc", "reading_id"]).reset_index(drop=True)
        for m in MEASURES:
            null = g[m].isna().tolist()
            i = 0
            while i < len(g):
                if not null[i]:
                    i += 1
                    continue
                j = i
                while j + 1 < len(g) and null[j + 1]:
                    j += 1
                rows.append((st, m, g["reading_id"][i], g["datetime_utc"][i], g["datetime_utc"][j], j - i + 1,
                             g["datetime_utc"][i - 1] if i > 0 else None, g["datetime_utc"][j + 1] if j + 1 < len(g) else None))
                i = j + 1
    assert_same(got, pd.DataFrame(rows, columns=got.columns))


def test_gaps_over_chunk_borders_in_one_pass(spark):
    rng = np.random.default_rng(0)
    rows = []
    for st, minutes in (("A", 700), ("B", 45)):
        missing = np.repeat(rng.random(60) < 0.2, rng.integers(1, 16, 60))
        for i, gone in enumerate(missing):
            t = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minutes * (i - i % 2))
            rows.append((len(rows), st, t, None if gone else float(i % 17), 50.0, 0.0, None if gone else 1.0, 10.0, 5.0, 5.0))
    df = spark.createDataFrame(rows, SCHEMA)
    got = impute_stages(df, chunk_unit="day")
    # Windows with the nearest values of every measure took most of the time.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and plan.count("MapInArrow") == 2
    alone = to_pandas(impute_stages(df, chunk_unit="year"))
    assert_same(to_pandas(got), alone[got.columns])
    want = brute.stages(_pdf(df))
    cols = ["reading_id", *[f"{m}__{s}" for m in ("temperature", "rain") for s in ("t1", "t2")]]
    assert_same(alone[cols], want[cols])


def test_summary_fills_gaps_once(spark, data_root):
    got = rj.imputation_summary(spark, os.path.join(data_root, "sf0.001"))
    assert "MapInArrow" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_rows_reach_the_fill_without_null_arrays(spark, monkeypatch):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "A", start + dt.timedelta(days=i), *[None if i % 9 == 4 else float(i)] * len(MEASURES)) for i in range(90)]
    df, sent = spark.createDataFrame(rows, SCHEMA), []
    plain = type(df).mapInArrow

    def noted(self, *args, **kwargs):
        sent.append(self)
        return plain(self, *args, **kwargs)

    monkeypatch.setattr(type(df), "mapInArrow", noted)
    assert impute_stages(df).filter("temperature__t1 is null").count() == 0
    arrays = [(d, c) for d in sent for c, kind in d.dtypes if kind.startswith("array")]
    assert arrays and all(d.filter(d[c].isNull()).isEmpty() for d, c in arrays)
