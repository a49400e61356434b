"""The open-schema cleaning and the full run, by value, against a plain-Python reading of the files."""

import datetime as dt
import os
import re

import pandas as pd
import pytest

from stationkit.plans import pipelines as pl
from tests.test_logger_files import TOKENS, canonical, decode, fields, number

DROPPED = {"hmdx", "wind_chill", "day", "water_pressure", "diff_pressure", "barometric_pressure", "water_temperature", "water_level", "solar_radiation"}
KEYS = ["datetime_utc", "station", "source", "source_id", "line_no"]
TIMES = {"Date", "Time", "Date/Time", "Datetime_UTC"}


def lines_of(content):
    """({column: text} without constant and junk columns, time text, line number) of each line."""
    text = decode(bytes(content or b""))
    lines = [ln.removesuffix("\r") for ln in text.split("\n")] if text else [""]
    names = [canonical(h) for h in fields(lines[0])]
    rows = [(n, fields(ln)) for n, ln in enumerate(lines, 1) if n > 1 and ln.strip()]
    rows = [(n, f + [None] * (len(names) - len(f))) for n, f in rows if len(f) <= len(names)]
    keep = {}
    for i, name in enumerate(names):
        values = {f[i] for _, f in rows} - {None, ""} - TOKENS
        raw = fields(lines[0])[i].lower()
        if names.index(name) == i and name not in TIMES and len(values) > 1 and not re.match(r"[^(_]*(serial|battery)", raw):
            keep[i] = re.sub(r"\W+", "_", name.lower()).strip("_")
    for n, f in rows:
        at = {name: f[names.index(name)] or "" for name in TIMES if name in names}
        when = at.get("Datetime_UTC") or at.get("Date/Time") or f"{at.get('Date', '')} {at.get('Time', '')}"
        yield {c: f[i] for i, c in keep.items() if f[i] not in (None, "") and f[i] not in TOKENS}, when.strip(), n


def test_full_run_carries_a_sensor_that_nobody_listed(spark, data_root, scratch):
    # Invented readings of one station: soil moisture rises by 1 an hour, with one value missing.
    lines = ["Datetime_UTC,Temp (°C),Soil Moisture (%),Note"]
    lines += [f"2024-05-0{1 + h // 24} {h % 24:02}:00:00,{h % 5},{'' if h == 7 else h},{'wet' if h % 2 else 'dry'}" for h in range(30)]
    content = "\n".join(lines).encode()
    files = [(1, "Hill/a.csv", len(content), dt.datetime(2024, 6, 1), content)]
    spark.createDataFrame(files, "file_id bigint, path string, size_bytes bigint, modified_at timestamp, content binary").write.parquet(f"{scratch}/logger_files.parquet")
    for name in ("archive_months", "archive_stations"):
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    out = f"{scratch}/out"
    rows = pl.full_cleaning_run(spark, scratch, out).sort("datetime_utc").collect()
    assert [r.soil_moisture for r in rows] == [float(h) for h in range(30)]
    assert [r.soil_moisture_imputed for r in rows] == [int(h == 7) for h in range(30)]
    assert [r.note for r in rows[:2]] == ["dry", "wet"]
    table = lambda name: spark.read.option("header", True).csv(f"{out}/{name}").collect()
    assert sorted(float(r.soil_moisture) for r in table("hourly")) == [float(h) for h in range(30)]
    assert sorted((r.soil_moisture_min, r.soil_moisture_max, r.soil_moisture_mean) for r in table("daily")) == [("0.0", "23.0", "11.5"), ("24.0", "29.0", "26.5")]
    report = {r.station: r for r in table("quality") if r.column == "soil_moisture"}
    assert report["Hill"].interpolated_count == "1" and report["Hill"]["median"] == "14.5" and set(report) == {"Hill", "ALL_STATIONS"}
