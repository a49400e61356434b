"""Pairs of stations are compared in blocks; the sums must be those of their common hours."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from stationkit.operators import network, outages, station_pairs


def test_sums_over_common_hours():
    rng = np.random.default_rng(3)
    a, b = (rng.integers(-900, 900, (n, 60)).astype(float) for n in (4, 5))
    a[rng.random(a.shape) < 0.4] = np.nan
    b[rng.random(b.shape) < 0.4] = np.nan
    got = station_pairs.common_sums(a, b)
    for i, p in enumerate(a):
        for j, q in enumerate(b):
            both = ~np.isnan(p) & ~np.isnan(q)
            u, v = p[both], q[both]
            want = [len(u), u.sum(), v.sum(), (u * u).sum(), (v * v).sum(), (u * v).sum(), np.abs(u - v).sum()]
            assert got[:, i, j].tolist() == want


@pytest.mark.parametrize("blocks", [1, 3])
def test_every_pair_once_whatever_the_blocks(spark, monkeypatch, blocks):
    # Invented temperatures of seven stations over 700 hours, one of them constant.
    monkeypatch.setattr(station_pairs, "FEWEST_BLOCKS", blocks)
    rng, start = np.random.default_rng(5), datetime(2024, 1, 1, tzinfo=timezone.utc)
    x = {f"s{n}": {h: 4.25 if n == 6 else round(float(rng.normal(10, 5)), 2) for h in range(700) if rng.random() < 0.6} for n in range(7)}
    rows = [(s, start + timedelta(hours=h), v) for s, values in x.items() for h, v in values.items()]
    found = station_pairs.paired_stations(spark.createDataFrame(rows, "station string, datetime_utc timestamp, x double"), 24).collect()
    assert sorted((r.station_a, r.station_b) for r in found) == [(a, b) for a in x for b in x if a < b]
    for r in found:
        common = sorted(x[r.station_a].keys() & x[r.station_b].keys())
        u, v = (np.array([x[s][h] for h in common]) for s in (r.station_a, r.station_b))
        assert r.common_hours == len(common)
        assert r.mean_abs_diff == pytest.approx(np.abs(u - v).mean()) and r.mean_diff == pytest.approx((u - v).mean())
        assert r.correlation is None if r.station_b == "s6" else r.correlation == pytest.approx(np.corrcoef(u, v)[0, 1])

def test_absent_hours_look_up_neighbours_by_period(spark):
    # Invented: A lacks three hours; B, the better neighbour, reports in one of them and C in two.
    series = spark.createDataFrame([("B", 0, [5], [1.0]), ("C", 0, [5, 6], [2.0, 3.0])], "station string, period bigint, hours array<int>, values array<double>")
    absent = spark.createDataFrame([("A", 0, [5, 6, 7])], "station string, period bigint, hours array<int>")
    near = spark.createDataFrame([("A", "C", 2, 0.5, 0.8), ("A", "B", 1, 0.25, 0.9)], "station string, neighbour string, rank int, offset double, correlation double")
    got = sorted(tuple(r) for r in outages.estimated(absent, series, near).collect())
    assert got == [("A", 5, 1.25, "B", 0.9), ("A", 6, 3.5, "C", 0.8), ("A", 7, None, None, None)]


def test_copies_of_a_station_form_a_group(spark):
    # Invented readings: b and c repeat a, d runs against it.
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(s, start + timedelta(hours=h), float(h % 24 if s != "d" else -(h % 24))) for s in "cbad" for h in range(200)]
    readings = spark.createDataFrame(rows, "station string, datetime_utc timestamp, temperature double")
    got = network.similar_groups(spark, network.station_similarity(readings)).collect()
    assert sorted(tuple(r) for r in got) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]
