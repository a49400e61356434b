"""Schema steps on small made-up tables, and reading a real folder tree of files."""

import os

import pandas as pd

from stationkit.operators import schema
from stationkit.sources import logger_files as lf
from stationkit.sources.file_tree import read_file_tree
from tests.frames import to_pandas


def test_coalesce_and_drop_and_keys(spark):
    df = spark.createDataFrame(
        [("S", None, "1.5", "2.5", "x", "ERROR"), ("S", "2024-01-01", None, "3.0", "y", "2")],
        "station string, datetime_utc string, Temp string, temp string, `Water Level` string, Rh string",
    )
    merged = schema.coalesce_duplicate_columns(df)
    assert merged.columns == ["station", "datetime_utc", "Temp", "Water Level", "Rh"]
    assert [r.Temp for r in merged.collect()] == ["1.5", "3.0"]
    out = schema.keys_first(schema.drop_named_columns(merged))
    assert out.columns == ["datetime_utc", "station", "Temp", "Rh"]
    cleaned, counts = schema.null_sentinels(out)
    assert counts.first()["Rh"] == 1 and cleaned.collect()[0]["Rh"] is None


def test_clean_observations_keeps_all_error_rows_and_drops_constants(spark):
    # made-up rows: an all-ERROR row, an empty row and a constant column
    df = spark.createDataFrame(
        [("S", "t1", "ERROR", "5"), ("S", "t2", None, None), ("S", "t3", "1.0", "5"), ("S", "t4", "2.0", "5")],
        "station string, datetime_utc string, Temperature string, Const string",
    )
    out, errors = schema.clean_observations(df)
    out = to_pandas(out)
    assert errors == {"Temperature": 1}
    assert list(out.columns) == ["datetime_utc", "station", "Temperature"]
    assert len(out) == 3 and pd.isna(out.set_index("datetime_utc").loc["t1", "Temperature"])


def test_narrow_types(spark):
    df = spark.createDataFrame([(1, 300, 2.5), (2, -5, None)], "a bigint, b bigint, c double")
    out = schema.narrow_types(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["tinyint", "smallint", "float"]


def test_read_file_tree(spark, scratch):
    # made-up logger folder: nested folders, a space in a station name, a file in the root
    files = {
        "North Point/2023/Q3/a.csv": b"Datetime_UTC,Temperature\n2023-07-01 10:00:00,1.0\n2023-07-01 11:00:00,2.0\n",
        "Quay+Pier/b.csv": b"Datetime_UTC,Temperature\n2023-07-01 10:00:00,3.0\n",
        "root.csv": b"Datetime_UTC,Temperature\n2023-07-01 10:00:00,4.0\n",
        "Quay+Pier/notes.txt": b"hello\n",
    }
    for rel, data in files.items():
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    tree = read_file_tree(spark, scratch)
    man = to_pandas(lf.manifest(tree)).set_index("path")
    assert sorted(man.index) == sorted(files)
    assert man.loc["North Point/2023/Q3/a.csv", "station"] == "North Point"
    assert man.loc["Quay+Pier/b.csv", "station"] == "Quay+Pier"
    assert man.loc["root.csv", "station"] == "root.csv" and not man.loc["Quay+Pier/notes.txt", "is_csv"]
    obs = to_pandas(lf.canonical_observations(lf.parsed_files(tree)))
    assert len(obs) == 4
