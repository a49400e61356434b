"""Runs of consecutive missing values in station series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.config import MEASURES
from stationkit.operators.series import POS, add_positions, nearest_anchors
from stationkit.session import written


def gap_runs(series: DataFrame, measures: Sequence[str] = MEASURES, chunk_unit: str = "day") -> DataFrame:
    """One row per maximal run of NULLs of a measure in a station series.

    ``series`` holds timed rows; order is (datetime_utc, reading_id).  Each NULL
    cell learns its nearest non-NULL neighbours (all measures in one windowed
    pass); the previous neighbour's position names the run, so a group-by
    assembles runs of any length without a per-station task.
    """
    key, order = ["station"], ["datetime_utc", "reading_id"]
    # Written once: the windowed pass and the per-day summary both read the positions.
    d = written(series.sparkSession, add_positions(series, key, order, chunk_unit), "gap-positions")
    t = F.col("datetime_utc")
    anchors = {m: (F.col(m).isNotNull(), {POS: F.col(POS), "t": t}) for m in measures}
    d = nearest_anchors(d, key, order, anchors)
    cells = F.array(
        *[
            F.when(
                F.col(m).isNull(),
                F.struct(F.lit(m).alias("measure"), F.col(f"{m}_prev").alias("prev"), F.col(f"{m}_next").alias("next")),
            )
            for m in measures
        ]
    )
    nulls = d.select("station", "reading_id", "datetime_utc", POS, F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("x"))
    runs = nulls.groupBy(
        "station", F.col("x.measure").alias("measure"), F.coalesce(F.col("x.prev._pos"), F.lit(0)).alias("_run")
    ).agg(
        F.min_by("reading_id", F.struct(POS)).alias("first_reading_id"),
        F.min("datetime_utc").alias("gap_start"),
        F.max("datetime_utc").alias("gap_end"),
        F.count(F.lit(1)).alias("rows"),
        F.first("x.prev.t").alias("prev_time"),
        F.first("x.next.t").alias("next_time"),
    )
    return runs.select("station", "measure", "first_reading_id", "gap_start", "gap_end", "rows", "prev_time", "next_time")
