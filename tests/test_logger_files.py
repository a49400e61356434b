"""Logger CSV parsing against Python's csv module, on landed and made-up files."""

import csv
import datetime as dt
import io
import os
import re
import time

import pytest

from stationkit.sources import logger_files as lf
from tests.frames import assert_same, to_pandas

import pandas as pd

TOKENS = {"NaN", "N/A", "null", "NA", "#N/A", "NULL", "nan", "n/a", "None"}
ALIASES = {
    "wind gust speed": "Wind Gust Speed", "wind gust  speed": "Wind Gust Speed", "gust speed": "Wind Gust Speed",
    "avg wind speed": "Wind Speed", "average wind speed": "Wind Speed", "wind spd": "Wind Speed", "windspd": "Wind Speed",
    "accumulated rain": "Rain", "precip. amount": "Rain", "temp": "Temperature", "wind dir": "Wind Direction",
    "rel hum": "Rh", "date/time": "Date/Time",
}
M = ["temperature", "rh", "dew", "rain", "wind_direction", "wind_speed", "wind_gust_speed"]


def decode(b: bytes) -> str:
    try:
        s = b.decode("utf-8")
    except UnicodeDecodeError:
        s = b.decode("latin-1")
    return s[1:] if s.startswith("﻿") else s


def fields(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line))) if line else [""]


def canonical(raw: str) -> str:
    raw = raw.strip()
    cut = raw if raw == "Datetime_UTC" else re.split(r"[(_]", raw, maxsplit=1)[0].strip()
    low = cut.lower()
    if cut == "Datetime_UTC":
        return cut
    if "dew" in low:
        return "Dew"
    return ALIASES.get(low, cut.title())


def number(s):
    if s is None or not re.match(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$", s):
        return None
    return float(s)


def parse_time(text):
    for fmt in ("%m/%d/%Y %H:%M:%S %z", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"):
        try:
            t = dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        return pd.Timestamp(t.astimezone(dt.timezone.utc).replace(tzinfo=None))
    return None


def brute(files):
    """(load report rows, observation rows, malformed rows) of the CSV files."""
    report, obs, bad = [], [], []
    for fid, path, content in files:
        if not path.lower().endswith(".csv"):
            continue
        text = decode(bytes(content or b""))
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")] if text else []
        hdr = fields(lines[0]) if lines else []
        data = [(i + 1, ln) for i, ln in enumerate(lines) if i >= 1 and ln.strip()]
        loaded = [(n, fields(ln)) for n, ln in data if len(fields(ln)) <= len(hdr)]
        bad += [(fid, n, len(fields(ln)), len(hdr), ln) for n, ln in data if len(fields(ln)) > len(hdr)]
        report.append((fid, path, "empty" if not loaded else "loaded", len(loaded), len(data) - len(loaded)))
        canon = [canonical(h).lower().replace(" ", "_") for h in hdr]
        station = path.split("/")[0] if "/" in path else path

        def cell(f, name):
            if name not in canon:
                return None
            i = canon.index(name)
            return f[i] if i < len(f) else None

        varies = {}
        for m in M:
            vals = {cell(f, m) for _, f in loaded} - {None, ""} - TOKENS
            varies[m] = len(vals) >= 2
        for n, f in loaded:
            if "datetime_utc" in canon:
                tt = cell(f, "datetime_utc")
            elif "date/time" in canon:
                tt = cell(f, "date/time")
            else:
                tt = (cell(f, "date") or "") + " " + (cell(f, "time") or "")
            tt = (tt or "").strip()
            obs.append((fid, n, parse_time(tt) if tt else None, station, *[number(cell(f, m)) if varies[m] else None for m in M]))
    return report, obs, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_logger_parsing_matches_csv_module(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    files = spark.read.parquet(f"{data_dir}/logger_files.parquet")
    raw = [(r.file_id, r.path, r.content) for r in files.collect()]
    report, obs, bad = brute(raw)
    parsed = lf.parsed_files(files)
    cols = ["file_id", "path", "status", "rows_loaded", "malformed_lines"]
    assert_same(to_pandas(lf.load_report(parsed)), pd.DataFrame(report, columns=cols))
    got = to_pandas(lf.canonical_observations(parsed))
    assert_same(got, pd.DataFrame(obs, columns=got.columns))
    got = to_pandas(lf.malformed_lines(parsed))
    assert_same(got, pd.DataFrame(bad, columns=got.columns))


# Made-up logger exports covering the awkward cases of real folders.
MADE_UP = [
    (1, "North Point/2023/a.csv", "﻿Date,Time,Temp (°C),RH (%),Battery (V)\r\n07/01/2023,10:00:00 -0300,18.4,81,4.2\r\n07/01/2023,11:00:00 -0300,ERROR,82,4.2\r\n07/01/2023,12:00:00 -0300,19.0\r\n07/01/2023,13:00:00 -0300,19.5,80,4.2,extra\r\n\r\n".encode("utf-8")),
    (2, "North Point/b.CSV", '"Datetime_UTC","Temperature","Rain"\n"2023-07-01 10:00:00","1.5","0"\n"2023-07-01 11:00:00","NaN","0.0"\nbad time,2.5,0\n'.encode("utf-8")),
    (3, "Quay/c.csv", "Date/Time (UTC),Temp (°C),Wind Dir (deg)\n2023-07-01 10:00,5,350\n2023-07-01 10:30,6,10\n".encode("latin-1")),
    (4, "root.csv", b""),
    (5, "Quay/notes.txt", b"not a csv\n"),
    (6, "Quay/header_only.csv", b"Date,Time,Temp\n"),
]


def test_made_up_files(spark):
    files = spark.createDataFrame(MADE_UP, "file_id bigint, path string, content binary")
    report, obs, bad = brute(MADE_UP)
    parsed = lf.parsed_files(files)
    cols = ["file_id", "path", "status", "rows_loaded", "malformed_lines"]
    assert_same(to_pandas(lf.load_report(parsed)), pd.DataFrame(report, columns=cols))
    got = to_pandas(lf.canonical_observations(parsed))
    assert_same(got, pd.DataFrame(obs, columns=got.columns))
    a = got.set_index(["file_id", "line_no"])
    assert a.loc[(1, 2), "datetime_utc"] == pd.Timestamp("2023-07-01 13:00:00")
    assert pd.isna(a.loc[(1, 3), "temperature"]) and pd.isna(a.loc[(1, 4), "rh"])
    assert pd.isna(a.loc[(2, 4), "datetime_utc"])
    untimed = to_pandas(lf.canonical_observations(parsed, with_time_text=True).filter("datetime_utc IS NULL"))
    assert untimed[["file_id", "line_no", "time_text"]].values.tolist() == [[2, 4, "bad time"]]
    # "0" and "0.0" are two distinct texts, so rain is kept, though it is constant as a number
    assert a.loc[(2, 2), "rain"] == 0.0
    assert len(bad) == 1 and bad[0][:2] == (1, 5)
    man = to_pandas(lf.manifest(files)).set_index("file_id")
    assert man.loc[3, "encoding"] == "latin-1" and man.loc[1, "header"].startswith("Date,Time")
    assert man.loc[4, "header"] is None and man.loc[4, "line_count"] == 0 and man.loc[4, "station"] == "root.csv"
    assert not man.loc[5, "is_csv"] and man.loc[1, "line_count"] == 4
    errs = to_pandas(lf.error_cells(parsed))
    assert errs.values.tolist() == [[1, "Temp (°C)", 1]]
    const = to_pandas(lf.constant_columns(parsed)).sort_values(["file_id", "column"]).values.tolist()
    assert [1, "Battery (V)", 1] in const and [2, "Rain", 1] in const
    hm = to_pandas(lf.header_map(parsed)).set_index("raw_name")
    assert hm.loc["Temp (°C)", "canonical_name"] == "Temperature" and hm.loc["Battery (V)", "junk"]
    assert hm.loc["Datetime_UTC", "cut"] == "Datetime_UTC" and hm.loc["Date", "file_count"] == 2


def _cut(raw):
    raw = raw.strip()
    return raw if raw == "Datetime_UTC" else re.split(r"[(_]", raw, maxsplit=1)[0].strip()


def _file_rows(content):
    text = decode(bytes(content or b""))
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")] if text else []
    hdr = fields(lines[0]) if lines else []
    loaded = [fields(ln) for ln in lines[1:] if ln.strip() and len(fields(ln)) <= len(hdr)]
    return hdr, loaded


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_header_map_constant_columns_and_error_cells(spark, data_root, folder):
    files = spark.read.parquet(os.path.join(data_root, folder, "logger_files.parquet"))
    raw = [(r.file_id, r.path, r.content) for r in files.collect() if r.path.lower().endswith(".csv")]
    hmap, const, errs = {}, [], []
    for fid, _, content in raw:
        hdr, loaded = _file_rows(content)
        for h in set(hdr) if content else set():
            hmap[h] = hmap.get(h, 0) + 1
        for i, h in enumerate(hdr):
            cells = [f[i] if i < len(f) else None for f in loaded]
            n_err = sum(1 for c in cells if c == "ERROR")
            if n_err:
                errs.append((fid, h, n_err))
            if not loaded:
                continue
            present = [c for c in cells if c is not None and c != "" and c not in TOKENS]
            if all(number(c) is not None for c in present):
                distinct = len({number(c) + 0.0 for c in present})
            else:
                distinct = len({c.strip() for c in present})
            if distinct <= 1:
                const.append((fid, h, distinct))
    parsed = lf.parsed_files(files)
    got = to_pandas(lf.constant_columns(parsed))
    assert_same(got, pd.DataFrame(const, columns=got.columns).astype({"distinct_values": "int32"}))
    got = to_pandas(lf.error_cells(parsed))
    assert_same(got, pd.DataFrame(errs, columns=got.columns))
    want = [(h, _cut(h), canonical(h), any(p in _cut(h).lower() for p in ("serial", "battery")), n) for h, n in hmap.items()]
    got = to_pandas(lf.header_map(parsed))
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_parsing_time_grows_with_the_lines_not_their_square(spark):
    # Invented readings: a file of 20,000 lines, which takes minutes if each line parses the file again.
    lines = [f"2023-07-01 {i // 60 % 24:02}:{i % 60:02},{i % 40},{i % 7}.5,1" for i in range(20_000)]
    content = "\n".join(["Date/Time (UTC),Temp (°C),Foo,RH (%)", *lines]).encode()
    files = spark.createDataFrame([(1, "Hill/a.csv", content)], "file_id bigint, path string, content binary")
    parsed = lf.parsed_files(files)
    start = time.monotonic()
    constant = lf.constant_columns(parsed).collect()
    assert [r.column for r in constant] == ["RH (%)"]
    assert lf.load_report(parsed).filter("status = 'empty'").count() == 0
    assert lf.canonical_observations(parsed).filter("temperature = 39").count() == 500
    assert time.monotonic() - start < 60
