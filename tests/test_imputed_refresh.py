"""A refreshed imputed table against two full runs over all readings, before and after."""

import datetime as dt
import os
import random

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stationkit.config import MEASURES
from stationkit.operators.impute import impute
from stationkit.plans import incremental
from stationkit.plans.readings_jobs import _readings, incremental_imputation_refresh
from stationkit.sources import stored
from tests.frames import assert_same, to_pandas


def full(readings):
    d = impute(readings)
    return to_pandas(d.withColumns({f: F.lit(None).cast("tinyint") for f in incremental.FLAGS if f not in d.columns}).select(*incremental.IMPUTED_COLUMNS))


def differences(old, new):
    """Rows of ``new`` that ``old`` lacks or has otherwise, compared one by one."""
    before = {r.reading_id: r for r in old.itertuples()}
    keep, kind = [], []
    for n, r in enumerate(new.itertuples()):
        o = before.get(r.reading_id)
        change = "new" if o is None else None
        for c in [] if o is None else [*MEASURES, *incremental.FLAGS]:
            a, b = getattr(o, c), getattr(r, c)
            if pd.isna(a) != pd.isna(b) or (not pd.isna(a) and abs(a - b) > 1e-9):
                change = "revised"
        if change:
            keep.append(n)
            kind.append(change)
    return new.iloc[keep].assign(change=kind)


@pytest.mark.parametrize("folder,since", [("sf0.001", "2024-12-01"), ("odd", "2023-03-01")])
def test_refresh_of_stored_readings(spark, data_root, scratch, folder, since):
    since = dt.datetime.fromisoformat(since).replace(tzinfo=dt.timezone.utc)
    data_dir, table = os.path.join(data_root, folder), os.path.join(scratch, "table")
    r = _readings(spark, data_dir).dropDuplicates(["reading_id"]) if folder == "odd" else _readings(spark, data_dir)
    if folder == "odd":  # ids are unique here; the odd copy repeats some
        r = r.filter("reading_id is not null and received_at is not null")
        incremental.refresh_imputed(spark, r.filter(F.col("received_at") <= F.lit(since)), table)
        got = to_pandas(incremental.refresh_imputed(spark, r, table))
    else:
        got = to_pandas(incremental_imputation_refresh(spark, data_dir, since, table))
    new = full(r)
    assert_same(got, differences(full(r.filter(F.col("received_at") <= F.lit(since))), new))
    assert_same(to_pandas(stored.read(spark, table).select(*incremental.IMPUTED_COLUMNS)), new)


def made_up(seed, late):
    """Invented series with long gaps, sparse days and a few late rows; ``late`` adds the latter's gate effects."""
    rng = random.Random(seed)
    rows, i = [], 0
    for station in ("A", "B", "C"):
        missing = 0
        for n in range(240):
            t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=7 * n + rng.random())
            missing = missing - 1 if missing > 0 else rng.choice([0] * 12 + [3, 9, 20])
            cells = [None if (missing > 0 and rng.random() < 0.9) else round(rng.uniform(-5, 30), 1) for _ in MEASURES]
            landed = dt.datetime(2024, 6, 1 + (rng.random() < 0.01), tzinfo=dt.timezone.utc)
            rows.append((i := i + 1, station, t if rng.random() > 0.01 else None, *cells, landed))
    if late:  # many NULLs land for one station, which then fails the gate
        rows += [(i + 1 + n, "B", dt.datetime(2024, 2, 1, n % 24, n % 60, tzinfo=dt.timezone.utc), *[None] * len(MEASURES), dt.datetime(2024, 6, 2, tzinfo=dt.timezone.utc)) for n in range(80)]
    return rows


@pytest.mark.parametrize("seed,late", [(1, False), (3, True)])
def test_refresh_of_made_up_series(spark, scratch, seed, late, monkeypatch):
    schema = "reading_id bigint, station string, datetime_utc timestamp, " + ", ".join(f"{m} double" for m in MEASURES) + ", received_at timestamp"
    r = spark.createDataFrame(made_up(seed, late), schema)
    old = r.filter("received_at < '2024-06-02'")
    table = os.path.join(scratch, "table")
    incremental.refresh_imputed(spark, old, table)
    write = DataFrameWriter.parquet

    def stop(self, target, *args, **kwargs):
        if target.startswith(table):
            raise KeyboardInterrupt
        write(self, target, *args, **kwargs)

    with monkeypatch.context() as m:  # the first try stops before it has changed the table
        m.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.refresh_imputed(spark, r, table)
    got, new = to_pandas(incremental.refresh_imputed(spark, r, table)), full(r)
    assert_same(got, differences(full(old), new))
    assert_same(to_pandas(stored.read(spark, table).select(*incremental.IMPUTED_COLUMNS)), new)
    assert incremental.refresh_imputed(spark, r, table).count() == 0


def test_first_run_keeps_one_row_of_a_repeated_id(spark, scratch):
    schema = "reading_id bigint, station string, datetime_utc timestamp, " + ", ".join(f"{m} double" for m in MEASURES) + ", received_at timestamp"
    rows = made_up(1, False)[:50]
    table = os.path.join(scratch, "table")
    first = incremental.refresh_imputed(spark, spark.createDataFrame(rows + rows[:5], schema), table)
    assert sorted(r[0] for r in first.select("reading_id").collect()) == [r[0] for r in rows]
