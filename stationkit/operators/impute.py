"""Tiered gap filling of station series with a provenance flag per value.

Series: per station, rows with a timestamp, ordered by (datetime_utc, reading_id).
A station-measure is filled only when under 25% of its series is NULL (the gate).

* Tier 1, every measure: time-weighted linear interpolation between the nearest
  earlier and later non-NULL rows, for NULLs within 3 rows of either.
* Tier 2, temperature, dew, rh, wind_speed: carry the tier-1 result forward up
  to 6 rows, else backward up to 3 rows.
* Tier 3, rules: rain 0; gust from wind speed; rh from temperature and dew point.
* Bounds (only for measures that had a NULL): temperature and dew nulled outside
  their range, rh clipped.

Limits count rows, not time.  Flags are decided from where a value came from,
so a NULL left in a station that failed the gate still carries 1 or 2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.config import (
    BACKWARD_FILL_ROWS,
    BOUNDS,
    CARRY_MEASURES,
    FLAG_CARRIED,
    FLAG_INTERPOLATED,
    FLAG_ORIGINAL,
    FLAG_RULE,
    FORWARD_FILL_ROWS,
    INTERPOLATE_LIMIT_ROWS,
    MEASURES,
    MISSING_GATE_PERCENT,
)
from stationkit.functions.numeric import clip
from stationkit.functions.weather import relative_humidity
from stationkit.operators.gap_values import with_gap_values

KEY = ["station"]
ORDER = ["datetime_utc", "reading_id"]
STAGES = ("t1", "t2", "t3", "final")


def stage(m: str, s: str) -> str:
    return f"{m}__{s}"


def gate_table(timed: DataFrame, measures: Sequence[str] = MEASURES, gate_percent: float = MISSING_GATE_PERCENT) -> DataFrame:
    """Per station: series rows, NULLs per measure and whether each measure may be filled."""
    agg = timed.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(m).isNull()).alias(f"_miss_{m}") for m in measures]
    )
    return agg.select(
        *KEY,
        "_rows",
        *[F.col(f"_miss_{m}") for m in measures],
        *[(F.lit(100.0) * F.col(f"_miss_{m}") < F.lit(gate_percent) * F.col("_rows")).alias(f"_ok_{m}") for m in measures],
    )


def gate_report(timed: DataFrame, measures: Sequence[str] = MEASURES, gate_percent: float = MISSING_GATE_PERCENT) -> DataFrame:
    """Long form of the gate: one row per (station, measure)."""
    g = gate_table(timed, measures, gate_percent)
    return g.select(
        *KEY,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(f"_miss_{m}").alias("missing"), F.col(f"_ok_{m}").alias("eligible"))
                    for m in measures
                ]
            )
        ).alias("x"),
        "_rows",
    ).select(
        *KEY,
        "x.measure",
        F.col("_rows").alias("rows"),
        "x.missing",
        (F.lit(100.0) * F.col("x.missing") / F.col("_rows")).alias("missing_pct"),
        "x.eligible",
    )


def impute_stages(
    timed: DataFrame,
    measures: Sequence[str] = MEASURES,
    *,
    interpolate_rows: int = INTERPOLATE_LIMIT_ROWS,
    forward_rows: int = FORWARD_FILL_ROWS,
    backward_rows: int = BACKWARD_FILL_ROWS,
    carry: Sequence[str] = CARRY_MEASURES,
    gate_percent: float = MISSING_GATE_PERCENT,
    chunk_unit: str = "month",
    gate: DataFrame | None = None,
) -> DataFrame:
    """Series rows with every stage of every measure: ``<m>`` (input), ``<m>__t1``,
    ``<m>__t2``, ``<m>__t3`` and ``_ok_<m>`` (gate).  ``timed`` must hold only
    rows with a timestamp and NaN already NULL.

    Tiers 1 and 2 come from one pass over the sorted rows of each station and ``chunk_unit``
    (see :func:`~stationkit.operators.gap_values.with_gap_values`).  ``timed`` is read more than once.

    ``gate`` gives the gate (station and ``_ok_<m>``) if ``timed`` is only a part of the series.
    """
    gate = gate_table(timed, measures, gate_percent) if gate is None else gate
    carried = [m for m in measures if m in carry]
    d = with_gap_values(
        timed, gate, ORDER, measures, carried, limit=interpolate_rows, forward=forward_rows, backward=backward_rows, unit=chunk_unit
    )
    d = d.withColumns({stage(m, "t2"): F.col(stage(m, "t1")) for m in measures if m not in carried})
    return d.withColumns(rule_fills(d, measures, source="t2"))


def rule_fills(d: DataFrame, measures: Sequence[str], source: str | None) -> dict[str, Column]:
    """Tier-3 expressions ``<m>__t3`` from the ``source`` stage (``None``: the input)."""
    def v(m: str) -> Column:
        return F.col(m if source is None else stage(m, source))

    out = {}
    for m in measures:
        ok = F.col(f"_ok_{m}")
        if m == "rain":
            out[stage(m, "t3")] = F.when(v(m).isNull() & ok, F.lit(0.0)).otherwise(v(m))
        elif m == "wind_gust_speed" and "wind_speed" in measures:
            out[stage(m, "t3")] = F.when(v(m).isNull() & ok, v("wind_speed")).otherwise(v(m))
        elif m == "rh" and "temperature" in measures and "dew" in measures:
            out[stage(m, "t3")] = F.when(v(m).isNull() & ok, relative_humidity(v("temperature"), v("dew"))).otherwise(v(m))
        else:
            out[stage(m, "t3")] = v(m)
    return out


def bound_value(m: str, c: Column) -> Column:
    if m not in BOUNDS:
        return c
    lo, hi = BOUNDS[m]
    if m == "rh":
        return clip(c, lo, hi)
    return F.when(c.between(lo, hi), c)


def measures_with_nulls(df: DataFrame, measures: Sequence[str] = MEASURES) -> list[str]:
    """Measures with at least one NULL (one aggregate row is collected)."""
    row = df.agg(*[F.max(F.col(m).isNull().cast("int")).alias(m) for m in measures]).first()
    return [m for m in measures if row[m]]


def impute(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    *,
    flagged: Sequence[str] | None = None,
    keep_stages: bool = False,
    **options,
) -> DataFrame:
    """Fill gaps in tiers, apply bounds and add ``<m>_imputed`` flags (tinyint).

    ``df`` holds readings with NaN already NULL.  Rows without a timestamp pass
    through unfilled.  ``flagged`` lists the measures that get bounds and a flag
    column (default: those with any NULL, found with one aggregate row).
    """
    flagged = list(measures_with_nulls(df, measures) if flagged is None else flagged)
    t = F.col("datetime_utc")
    filled = impute_stages(df.filter(t.isNotNull()), measures, **options)
    untimed = df.filter(t.isNull()).withColumns(
        {**{stage(m, s): F.col(m) for m in measures for s in ("t1", "t2", "t3")}, **{f"_ok_{m}": F.lit(False) for m in measures}}
    )
    d = filled.unionByName(untimed.select(*filled.columns))
    final = {stage(m, "final"): bound_value(m, F.col(stage(m, "t3"))) if m in flagged else F.col(stage(m, "t3")) for m in measures}
    d = d.withColumns(final)
    flags = {}
    for m in flagged:
        inp, t1, t2, t3, fin = (F.col(m), F.col(stage(m, "t1")), F.col(stage(m, "t2")), F.col(stage(m, "t3")), F.col(stage(m, "final")))
        f = F.when(inp.isNotNull(), F.lit(FLAG_ORIGINAL))
        if m == "dew":
            f = f.when(t3.isNotNull() & fin.isNull(), F.lit(FLAG_ORIGINAL))
        f = f.when(t2.isNull() & t3.isNotNull(), F.lit(FLAG_RULE))
        if m in CARRY_MEASURES:
            f = f.when(t1.isNull(), F.lit(FLAG_CARRIED))
        flags[f"{m}_imputed"] = f.otherwise(F.lit(FLAG_INTERPOLATED)).cast("tinyint")
    d = d.withColumns(flags)
    if keep_stages:
        return d
    others = [c for c in df.columns if c not in measures]
    return d.select(*others, *[F.col(stage(m, "final")).alias(m) for m in measures], *flags.keys())
