"""Connected components of station links, and independence of station series."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from stationkit.config import MEASURES
from stationkit.operators import outages
from stationkit.operators.impute import impute
from stationkit.operators.components import connected_components
from stationkit.plans.readings_jobs import OBSERVATION, _readings
from tests.frames import assert_same, to_pandas


def components(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    return {r.vertex: r.component for r in connected_components(spark, df).collect()}


def test_components_are_transitive(spark):
    edges = [("b", "c"), ("c", "d"), ("d", "e"), ("x", "y"), ("a", "b"), ("b", "a"), ("z", "z"), (None, "a")]
    assert components(spark, edges) == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x"}
    assert components(spark, []) == {}


def test_a_long_chain_is_one_component(spark):
    names = [f"s{(i * 67) % 150:03d}" for i in range(150)]
    got = components(spark, list(zip(names, names[1:])))
    assert len(got) == 150 and set(got.values()) == {"s000"}


def test_a_station_fills_alone_as_in_the_network(spark, data_root):
    r = _readings(spark, os.path.join(data_root, "sf0.001")).select(*OBSERVATION)
    one = r.filter(F.col("station") == "Harrowmere Light")
    flagged = list(MEASURES)
    whole = to_pandas(impute(r, flagged=flagged).filter(F.col("station") == "Harrowmere Light"))
    alone = to_pandas(impute(one, flagged=flagged, chunk_unit="hour"))
    assert_same(alone, whole)


def test_outages_of_made_up_stations(spark):
    # Invented readings: A reports hourly with a gap and falls silent, B goes on, C reports once.
    hours = [("A", h) for h in (0, 1, 2, 3, 6, 7, 11)] + [("B", h) for h in range(15)] + [("C", 1), ("A", None), ("A", 3)]
    rows = [(s, None if h is None else datetime(2024, 1, 1, h, tzinfo=timezone.utc)) for s, h in hours]
    got = outages.station_outages(spark, spark.createDataFrame(rows, "station string, datetime_utc timestamp")).sort("last_before").collect()
    assert [(r.station, r.last_before.hour, r.first_after and r.first_after.hour, r.duration_s) for r in got] == [("A", 7, 11, 14400.0)]
    later = rows + [("B", datetime(2024, 1, 1, 15, tzinfo=timezone.utc))]
    got = outages.station_outages(spark, spark.createDataFrame(later, "station string, datetime_utc timestamp")).sort("last_before").collect()
    assert [(r.station, r.first_after) for r in got][1:] == [("A", None)] and got[1].duration_s == 14400.0
    assert outages.station_outages(spark, spark.createDataFrame([], "station string, datetime_utc timestamp")).count() == 0
