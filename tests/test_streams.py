"""Streams fed in several landings with a stop and restart must end where the batch jobs are."""

import os

import pyarrow.parquet as pq
import pytest

from stationkit.operators import profile
from stationkit.plans import readings_jobs as rj
from stationkit.sources import logger_files as lf
from stationkit.streaming import jobs
from stationkit.streaming.landing import landing_stream
from tests.frames import assert_same, to_pandas


def _land(src: str, folder: str, order: list[str], parts: int, start: int, stop: int) -> None:
    """Write rows of ``src`` (a parquet file) sorted by ``order`` into ``parts``
    landing files; only files ``start`` to ``stop - 1`` are written now."""
    t = pq.read_table(src).sort_by([(c, "ascending") for c in order])
    n = t.num_rows
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(t.slice(lo, hi - lo), os.path.join(folder, f"part-{i:03d}.parquet"))


def _run_twice(spark, src, order, run, scratch, parts=4):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    schema = spark.read.parquet(src).schema
    _land(src, landing, order, parts, 0, parts // 2)
    run(landing_stream(spark, landing, schema, max_files_per_batch=1), out)
    _land(src, landing, order, parts, parts // 2, parts)
    res = run(landing_stream(spark, landing, schema, max_files_per_batch=1), out)
    again = run(landing_stream(spark, landing, schema, max_files_per_batch=1), out)
    return to_pandas(res), to_pandas(again)


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_dedup_stream(spark, small, scratch):
    got, _ = _run_twice(spark, f"{small}/readings.parquet", ["received_at", "reading_id"],
                        lambda s, o: jobs.dedup_stream(spark, s, o), scratch)
    want = to_pandas(rj.drop_duplicate_readings(spark, small))
    assert sorted(got["reading_id"]) == sorted(want["first_reading_id"])


def test_hourly_rollup_stream(spark, small, scratch):
    got, _ = _run_twice(spark, f"{small}/readings.parquet", ["received_at", "reading_id"],
                        lambda s, o: jobs.hourly_rollup_stream(spark, s, o), scratch)
    assert_same(got, to_pandas(rj.hourly_rollup(spark, small)))


def test_missing_counts_and_alerts_stream(spark, small, scratch):
    got, _ = _run_twice(spark, f"{small}/readings.parquet", ["received_at", "reading_id"],
                        lambda s, o: jobs.missing_counts_stream(spark, s, o), os.path.join(scratch, "m"))
    raw = spark.read.parquet(f"{small}/readings.parquet")
    assert_same(got, to_pandas(profile.missing_counts(raw)))
    alerts, again = _run_twice(spark, f"{small}/readings.parquet", ["received_at", "reading_id"],
                               lambda s, o: jobs.bounds_alerts_stream(spark, s, o), os.path.join(scratch, "a"))
    bounds = to_pandas(rj.bounds_violation_report(spark, small))
    assert len(alerts) == int(bounds["below"].sum() + bounds["above"].sum()) == len(again)
    assert not alerts.duplicated(["reading_id", "measure"]).any()


def test_logger_ingest_stream(spark, small, scratch):
    got, _ = _run_twice(spark, f"{small}/logger_files.parquet", ["modified_at", "file_id"],
                        lambda s, o: jobs.logger_ingest_stream(spark, s, o), scratch, parts=3)
    files = spark.read.parquet(f"{small}/logger_files.parquet")
    assert_same(got, to_pandas(lf.canonical_observations(lf.parsed_files(files))))
