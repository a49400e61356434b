"""Stored tables keep their rows when a run is stopped at any point."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from stationkit.sources import stored


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id int, value string, landed int, part string")


def _merge(spark, path, rows):
    stored.merge_latest(spark, path, _rows(spark, rows), ["id"], ["landed"], "part")


def _stored(spark, path):
    return sorted(tuple(r) for r in stored.read(spark, path).collect())


def _stopped_merge(spark, path, rows, monkeypatch, folder):
    """Stop a merge while it writes to ``folder`` of the table, as a killed job does."""
    write = DataFrameWriter.parquet

    def stop(self, target, *args, **kwargs):
        if f"/{folder}" in target:
            os.makedirs(os.path.join(target, "_temporary"), exist_ok=True)
            raise KeyboardInterrupt
        write(self, target, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(KeyboardInterrupt):
            _merge(spark, path, rows)


FIRST = [(1, "a", 1, "2024-01"), (2, "b", 1, "2024-02"), (3, None, 1, "2024-02")]
SECOND = [(2, None, 2, "2024-02"), (3, "old", 0, "2024-02"), (4, "d", 2, "2024-03")]
MERGED = [(1, "a", 1, "2024-01"), (2, None, 2, "2024-02"), (3, None, 1, "2024-02"), (4, "d", 2, "2024-03")]


@pytest.mark.parametrize("folder", ["schema", "staging"])
def test_a_merge_stopped_before_its_rows_are_staged_changes_nothing(spark, scratch, monkeypatch, folder):
    path = os.path.join(scratch, "table")
    _stopped_merge(spark, path, FIRST, monkeypatch, folder)
    _merge(spark, path, FIRST)
    assert _stored(spark, path) == FIRST
    if folder == "staging":
        _stopped_merge(spark, path, SECOND, monkeypatch, folder)
        assert _stored(spark, path) == FIRST
    _merge(spark, path, SECOND)
    assert _stored(spark, path) == MERGED
    _merge(spark, path, SECOND)
    assert _stored(spark, path) == MERGED


def test_a_merge_stopped_while_overwriting_is_finished_by_the_next_access(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "table")
    _stopped_merge(spark, path, FIRST, monkeypatch, "rows")
    assert _stored(spark, path) == FIRST
    _stopped_merge(spark, path, SECOND, monkeypatch, "rows")
    third = [(4, "e", 3, "2024-03")]
    _merge(spark, path, third)
    assert _stored(spark, path) == MERGED[:3] + third
    # What was finished once isn't written again over later changes.
    assert _stored(spark, path) == MERGED[:3] + third


def test_empty_table(spark, scratch):
    path = os.path.join(scratch, "table")
    _merge(spark, path, [])
    assert _stored(spark, path) == []
    _merge(spark, path, [(1, "a", 1, "x")])
    assert _stored(spark, path) == [(1, "a", 1, "x")]


def test_first_rows_are_written_once(spark, scratch, monkeypatch):
    path, write, targets = os.path.join(scratch, "table"), DataFrameWriter.parquet, []

    def noted(self, target, *args, **kwargs):
        targets.append(target.removeprefix(path).split("/")[1])
        write(self, target, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", noted)
        stored.fill(spark, path, _rows(spark, FIRST), ["part"])
    assert targets == ["schema", "staging"]
    assert _stored(spark, path) == FIRST
    _merge(spark, path, SECOND)
    assert _stored(spark, path) == MERGED
    with pytest.raises(FileExistsError):
        stored.fill(spark, path, _rows(spark, FIRST), ["part"])


def test_a_fill_stopped_before_its_rows_are_staged_changes_nothing(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "table")
    _stopped_merge(spark, path, FIRST, monkeypatch, "staging")
    assert not stored.has_rows(spark, path)
    stored.fill(spark, path, _rows(spark, FIRST), ["part"])
    assert _stored(spark, path) == FIRST
