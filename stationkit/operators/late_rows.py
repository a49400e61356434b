"""Which part of an imputed series late readings can change.

A filled value depends on the nearest present values of its measure on either side and on the
rows between them.  A new reading can therefore change rows only as far as the next present
value, for each measure.  One more step of the same length gives the rows needed to compute
those again.  Both are settled per station and day, from one small row each.

Two things reach further: a station that passes or fails the gate for a measure changes as a
whole, and the first NULL of a measure in the table gives every row a flag for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationkit.config import MEASURES, MISSING_GATE_PERCENT
from stationkit.operators.impute import gate_table
from stationkit.operators.series import CHUNK, with_chunk


def _reached(marked: Column, measures: Sequence[str]) -> Column:
    """Days from which a marked day is reached without a day in between that has a value, for
    some measure.  ``_n_<m>`` counts the station's days with a value up to and including each day."""
    past = Window.partitionBy("station").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Backwards, as a frame that runs to the end is gone through again for every row.
    ahead = Window.partitionBy("station").orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = F.lit(False)
    for m in measures:
        upto, before = F.col(f"_n_{m}"), F.col(f"_n_{m}") - F.col(f"_has_{m}")
        back = before - F.last(F.when(marked, upto), ignorenulls=True).over(past)
        on = F.last(F.when(marked, before), ignorenulls=True).over(ahead) - upto
        out = out | F.coalesce(back <= 0, F.lit(False)) | F.coalesce(on <= 0, F.lit(False))
    return out


def touched_days(
    timed: DataFrame, is_new: Column, everything: bool, measures: Sequence[str] = MEASURES, gate_percent: float = MISSING_GATE_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """(days, gate): the (station, ``_chunk``) days to compute again and the gate of all rows.

    ``touched`` marks the days whose rows can differ from what they were without the rows that
    ``is_new`` holds for; the other days are only there for their values.  With ``everything``
    set, all days are touched.
    """
    gate = gate_table(timed, measures, gate_percent)
    before = gate_table(timed.filter(~is_new), measures, gate_percent)
    flips = F.lit(everything)
    for m in measures:
        flips = flips | (F.coalesce(F.col(f"b._ok_{m}"), F.lit(False)) != F.col(f"g._ok_{m}"))
    stations = gate.alias("g").join(before.alias("b"), F.col("g.station") == F.col("b.station"), "left").select(
        "g.station", flips.alias("_flips"), *[F.col(f"g._ok_{m}").alias(f"_ok_{m}") for m in measures]
    )
    days = with_chunk(timed, "datetime_utc").groupBy("station", CHUNK).agg(
        F.max(is_new.cast("int")).alias("_new"), *[F.max((F.col(m).isNotNull() & ~is_new).cast("int")).alias(f"_has_{m}") for m in measures]
    ).join(stations, "station")
    past = Window.partitionBy("station").orderBy(CHUNK)
    # Measures that aren't filled carry nothing from day to day.
    days = days.withColumns({f"_has_{m}": F.when(F.col(f"_ok_{m}"), F.col(f"_has_{m}")).otherwise(1) for m in measures})
    days = days.withColumns({f"_n_{m}": F.sum(f"_has_{m}").over(past) for m in measures})
    days = days.withColumn("touched", F.col("_flips") | _reached(F.col("_new") == 1, measures))
    days = days.withColumn("_needed", _reached(F.col("touched"), measures)).filter("_needed")
    return days.select("station", CHUNK, "touched"), gate
