"""Level shifts against a direct search, and logger files given back to their stations."""

import itertools
import os
from datetime import datetime, timedelta, timezone

import duckdb
import numpy as np
import pytest

from stationkit.operators.breaks import level_breaks, station_breaks
from stationkit.operators.logger_owners import owning_stations, similar_names
from tests.frames import to_pandas


def brute_breaks(d, min_days, limit, at=0):
    """Every cut scored by its definition; the parts searched by recursion."""
    n, best = len(d), None
    if n and max(d) - min(d) > 1e-9:
        z = (np.array(d) - np.mean(d)) / np.std(d)
        for k in range(min_days, n - min_days + 1):
            score = k * z[:k].mean() ** 2 + (n - k) * z[k:].mean() ** 2
            if best is None or score > best[1] * (1 + 1e-9):
                best = (k, score)
    if best is None or best[1] <= limit:
        return []
    k = best[0]
    here = [(at + k, best[1], np.mean(d[k:]) - np.mean(d[:k]))]
    return brute_breaks(d[:k], min_days, limit, at) + here + brute_breaks(d[k:], min_days, limit, at + k)


def test_level_breaks_match_a_direct_search():
    rng = np.random.default_rng(3)
    series = [np.repeat(rng.normal(0, 2, 4), rng.integers(5, 60, 4)) for _ in range(20)]
    series = [s + rng.normal(0, 0.3, len(s)) for s in series] + [np.full(50, 0.1), np.array([]), np.array([1.0]), np.repeat([0.0, 1.0, 0.0], 20)]
    for d in series:
        got, want = level_breaks(d, 5, 8), brute_breaks(d, 5, 8)
        assert [g[0] for g in got] == [w[0] for w in want]
        assert np.allclose([g[1:] for g in got], [w[1:] for w in want])
    assert sum(len(level_breaks(d, 5, 8)) for d in series) > 20


def test_a_planted_shift_is_found_on_its_day(spark):
    # Invented readings: B reads 2 degrees more from day 45 on.
    start, rng = datetime(2024, 1, 1, tzinfo=timezone.utc), np.random.default_rng(5)
    base = np.round(10 + 5 * np.sin(np.arange(2400) / 7) + rng.normal(0, 0.2, 2400), 2).tolist()
    rows = [("A", start + timedelta(hours=h), t) for h, t in enumerate(base)]
    rows += [("B", start + timedelta(hours=h), t + float(rng.normal(0, 0.2)) + 2 * (h >= 45 * 24)) for h, t in enumerate(base)]
    schema = "station string, datetime_utc timestamp, temperature double"
    got = {r.station: r for r in station_breaks(spark, spark.createDataFrame(rows, schema)).collect()}
    assert {s: (r.neighbour, r.break_day) for s, r in got.items()} == {s: (n, (start + timedelta(days=45)).date()) for s, n in ("AB", "BA")}
    assert abs(got["B"].shift - 2) < 0.1 and abs(got["A"].shift + 2) < 0.1
    assert station_breaks(spark, spark.createDataFrame([], schema)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_finds_every_pair(spark):
    rng = np.random.default_rng(7)
    names = {"".join(rng.choice(list("abé"), rng.integers(0, 9))) for _ in range(150)} | {"north  point", "nrth point", "north point"}
    got = {(r.name, r.near) for r in similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    assert got == {(a, b) for a, b in itertools.product(names, names) if edits(a, b) <= 2}


def test_files_go_to_the_folder_of_their_logger(spark):
    # Invented files: two root files, a misspelled folder, and a logger that moved between stations.
    paths = ["North Point/a.csv", "North Point/b.csv", "North Point/c.csv", "Nroth Point/d.csv", "e.csv", "South Bay/f.csv", " north point /g.csv"]
    rows = [(i, p, "7") for i, p in enumerate(paths)] + [(10, "x.csv", None), (11, "y.csv", "9"), (12, "Alone/z.csv", None), (13, "B/1.csv", "5"), (14, "A/2.csv", "5"), (15, "3.csv", "5")]
    got = {r.file_id: (r.folder, r.station, r.corrected) for r in owning_stations(spark.createDataFrame(rows, "file_id bigint, path string, serial string")).collect()}
    assert len(got) == len(rows)
    assert got[0] == ("North Point", "North Point", False) and got[3] == ("Nroth Point", "North Point", True)
    assert got[4] == (None, "North Point", True) and got[5] == ("South Bay", "South Bay", False)
    assert got[6] == (" north point ", "North Point", True)
    assert got[10] == (None, "x.csv", False) and got[11] == (None, "y.csv", False) and got[12] == ("Alone", "Alone", False)
    assert got[13][2] is False and got[14][2] is False and got[15] == (None, "A", True)
