"""Jobs without a SQL statement, checked against plain pandas versions or their laws."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationkit.config import MEASURES
from stationkit.functions.text import FIELD_PATTERN
from stationkit.operators.quality import approx_quantiles
from stationkit.plans import pipelines as pl
from stationkit.plans import readings_jobs as rj
from stationkit.plans import stream_jobs as sj
from tests import brute
from tests.frames import assert_same, to_pandas


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _raw(spark, d):
    p = to_pandas(rj._readings(spark, d))
    p["datetime_utc"] = pd.to_datetime(p["datetime_utc"])
    return p


def _rank_ok(values, q, p):
    s = np.sort(np.asarray(values, dtype=float))
    n = len(s)
    exact = math.ceil(p * n)
    ranks = [i + 1 for i, x in enumerate(s) if x == q]
    return any(abs(r - exact) <= 0.01 * n + 1e-9 for r in ranks)


def test_approx_quality_quantiles(spark, small):
    raw = _raw(spark, small)
    got = to_pandas(rj.approx_quality_quantiles(spark, small))
    for r in got.itertuples():
        vals = raw[r.measure] if r.scope == "all" else raw.loc[raw["station"] == r.station, r.measure]
        vals = vals.dropna()
        assert r.n == len(vals)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(vals, q, p), (r, p)
    per = raw.groupby("station")[list(MEASURES)].count()
    assert len(got[got.scope == "station"]) == int((per > 0).to_numpy().sum())


def test_approx_daily_percentiles(spark, small):
    raw = _raw(spark, small).dropna(subset=["datetime_utc", "temperature"])
    raw["day"] = raw["datetime_utc"].dt.date
    got = to_pandas(rj.approx_daily_percentiles(spark, small))
    groups = {k: g["temperature"] for k, g in raw.groupby(["station", "day"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.station, r.day)]
        assert r.n == len(vals) and r.p10 <= r.p50 <= r.p90
        for p, q in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, q, p)


def test_clean_readings(spark, small):
    raw = _raw(spark, small)
    kept = raw[raw[list(MEASURES)].notna().any(axis=1)]
    keep = [m for m in MEASURES if kept[m].nunique() >= 2]
    want = kept[["reading_id", "datetime_utc", "station", *keep]]
    assert_same(to_pandas(rj.clean_readings(spark, small)), want)


def test_imputation_summary(spark, small):
    raw = _raw(spark, small)
    st = brute.stages(raw)
    out = brute.impute(raw)
    un = raw[raw["datetime_utc"].isna()]
    rows = len(raw)
    got = to_pandas(rj.imputation_summary(spark, small)).set_index("measure")
    for m in MEASURES:
        if not raw[m].isna().any():
            assert m not in got.index
            continue
        orig = int(raw[m].isna().sum())
        n1 = int(st[f"{m}__t1"].isna().sum() + un[m].isna().sum())
        n2 = int(st[f"{m}__t2"].isna().sum() + un[m].isna().sum())
        n3 = int(st[f"{m}__t3"].isna().sum() + un[m].isna().sum())
        fin = int(out[m].isna().sum())
        skipped = int((~st.groupby("station")[f"_ok_{m}"].first()).sum())
        r = got.loc[m]
        assert (r.original_missing, r.tier1_imputed, r.tier2_imputed, r.tier3_imputed, r.final_missing, r.stations_skipped) == (
            orig, orig - n1, n1 - n2, n2 - n3, fin, skipped)
        assert r.total_imputed == orig - fin and abs(r.original_pct - 100 * orig / rows) < 1e-9
    assert got.loc["ALL", "original_missing"] == got.drop("ALL")["original_missing"].sum()


def test_light_cleaning_run(spark, small, scratch):
    light = pl.light_cleaning_run(spark, small, out_dir=os.path.join(scratch, "light"))
    assert light.columns[:2] == ["datetime_utc", "station"]
    assert light.count() == light.distinct().count()
    assert not [c for c in light.columns if "battery" in c.lower() or "serial" in c.lower()]


def test_long_quoted_fields_are_split(spark):
    fields = ["a", "x" * 100_000, '""' * 5_000, "", "b,c"]
    line = ",".join(f'"{f}"' for f in fields) + ",last"
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(FIELD_PATTERN), 1)).first()[0]
    assert got == [*(f'"{f}"' for f in fields), "last"]


@pytest.mark.parametrize("job", [sj.stream_dedup_readings, sj.stream_readings_upsert, sj.stream_missing_counts])
def test_streams_read_tables_stored_as_folders(spark, small, scratch, job):
    spark.read.parquet(os.path.join(small, "readings.parquet")).repartition(3).write.parquet(os.path.join(scratch, "readings.parquet"))
    got, want = job(spark, scratch), job(spark, small)
    assert got.count() == want.count() > 0 and got.columns == want.columns


def test_approx_quantiles_keep_one_row_per_reading(spark):
    rows = [(f"s{i % 3}", float(i), None if i % 2 else 1.0) for i in range(300)]
    got = approx_quantiles(spark.createDataFrame(rows, "station string, temperature double, rain double"), ["temperature", "rain"])
    found = {(r.scope, r.station, r.measure): (r.n, r.q1, r.median, r.q3) for r in got.collect()}
    assert found["all", "ALL_STATIONS", "temperature"] == (300, 74.0, 149.0, 224.0)
    assert found["station", "s1", "temperature"] == (100, 73.0, 148.0, 223.0) and found["station", "s1", "rain"] == (50, 1.0, 1.0, 1.0)
    # Rows are sorted and spilled below the aggregates if there are many stations, so none may be multiplied there.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and plan.rindex("Generate") < plan.rindex("Aggregate")
