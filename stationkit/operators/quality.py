"""Per-station and network-wide quality reports of the measure columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.config import ALL_STATIONS, MEASURES
from stationkit.functions.numeric import round2
from stationkit.session import written

QUALITY_COLUMNS = (
    "scope", "station", "column", "total_rows", "missing_count", "missing_percent",
    "original_data_count", "interpolated_count", "forward_backward_filled_count",
    "calculated_count", "total_imputed_count", "imputation_percent",
    "mean", "median", "min", "max", "q1", "q3", "iqr",
)


def measures_long(df: DataFrame, measures: Sequence[str] = MEASURES, with_flags: bool = True) -> DataFrame:
    """Unpivot to (station, column, value, flag).  A measure without a ``<m>_imputed``
    column gets flag 0 for present values and NULL for missing ones, so it reports
    every present value as original and nothing as imputed."""
    items = []
    for m in measures:
        fc = f"{m}_imputed"
        flag = F.col(fc).cast("int") if with_flags and fc in df.columns else F.when(F.col(m).isNotNull(), F.lit(0))
        items.append(F.struct(F.lit(m).alias("column"), F.col(m).alias("value"), flag.alias("flag")))
    return df.select("station", F.explode(F.array(*items)).alias("x")).select("station", "x.column", "x.value", "x.flag")


def exact_quantiles(counted: DataFrame, shares: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quantiles per ``column`` of values counted in ``n``, linear between order statistics,
    as an array ``q``.

    The distinct values are sorted over many tasks, each part learns how many values come before
    it from the parts' totals, and only the values at the wanted ranks are picked.  So no task
    holds all distinct values of a measure.
    """
    values = counted.filter("value is not null").groupBy("column", "value").agg(F.sum("n").alias("n"))
    parts = values.repartitionByRange("column", "value").withColumn("part", F.spark_partition_id())
    parts = written(counted.sparkSession, parts, "sorted-values")
    totals = parts.groupBy("column", "part").agg(F.sum("n").alias("held"))
    upto = Window.partitionBy("column").orderBy("part")
    size = Window.partitionBy("column")
    totals = totals.select("column", "part", (F.sum("held").over(upto) - F.col("held")).alias("before"), F.sum("held").over(size).alias("size"))
    own = Window.partitionBy("column", "part").orderBy("value")
    ranked = parts.withColumn("upto", F.sum("n").over(own)).join(totals, ["column", "part"]).withColumn("upto", F.col("before") + F.col("upto"))
    picks = []
    for k, share in enumerate(shares):
        at = F.lit(share) * (F.col("size") - 1)  # counted from 0
        low, high = F.floor(at), F.ceil(at)
        holds = [(F.col("upto") - F.col("n") <= rank) & (F.col("upto") > rank) for rank in (low, high)]
        picks += [F.max(F.when(h, F.col("value"))).alias(f"{end}{k}") for h, end in zip(holds, ("low", "high"))]
        picks.append(F.max(at - low).alias(f"rest{k}"))
    found = ranked.groupBy("column").agg(*picks)
    between = [F.col(f"low{k}") + (F.col(f"high{k}") - F.col(f"low{k}")) * F.col(f"rest{k}") for k in range(len(shares))]
    return found.select("column", F.array(*between).alias("q"))


def quality_report(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rows, missing share, counts by provenance flag, imputed share and exact
    mean/median/min/max/quartiles/IQR per (station, measure), plus an
    ``ALL_STATIONS`` row per measure.  Shares and statistics are rounded to 2
    decimals; the IQR is taken before rounding.

    Rows are first counted per (station, measure, value, flag), a plain
    aggregate with map-side combine; the report then works on those counts,
    with Spark's exact frequency-weighted ``percentile`` (linear between order
    statistics) per station.  The network-wide quantiles come from
    :func:`exact_quantiles`, which spreads a measure's values over many tasks.
    :func:`approx_quantiles` is the fixed-memory alternative.
    """
    long = measures_long(df, measures)
    counted = long.groupBy("station", "column", "value", "flag").agg(F.count(F.lit(1)).alias("n"))
    counted = written(df.sparkSession, counted, "value-counts")
    v, f, n = F.col("value"), F.col("flag"), F.col("n")
    present = F.when(v.isNotNull(), n)
    aggs = [
        F.sum(n).alias("total_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).alias("missing_count"),
        *[F.coalesce(F.sum(F.when(f == k, n)), F.lit(0)).alias(name) for k, name in enumerate(
            ("original_data_count", "interpolated_count", "forward_backward_filled_count", "calculated_count"))],
        (F.sum(v * n) / F.sum(present)).alias("_mean"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
    ]
    per_station = counted.groupBy("column", "station").agg(*aggs, F.percentile(v, [0.25, 0.5, 0.75], n).alias("_q"))
    overall = counted.groupBy("column").agg(*aggs).join(exact_quantiles(counted).withColumnRenamed("q", "_q"), "column", "left")
    overall = overall.withColumns({"scope": F.lit("all"), "station": F.lit(ALL_STATIONS)})
    g = per_station.withColumn("scope", F.lit("station")).unionByName(overall)
    imputed = F.col("interpolated_count") + F.col("forward_backward_filled_count") + F.col("calculated_count")
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    g = g.withColumns(
        {
            "missing_percent": round2(F.lit(100.0) * F.col("missing_count") / F.col("total_rows")),
            "total_imputed_count": imputed,
            "imputation_percent": round2(F.lit(100.0) * imputed / F.col("total_rows")),
            "mean": round2(F.col("_mean")),
            "median": round2(med),
            "min": round2(F.col("_min")),
            "max": round2(F.col("_max")),
            "q1": round2(q1),
            "q3": round2(q3),
            "iqr": round2(q3 - q1),
        }
    )
    return g.select(*QUALITY_COLUMNS)


def approx_quantiles(df: DataFrame, measures: Sequence[str] = MEASURES, accuracy: int = 10000) -> DataFrame:
    """Approximate q1, median, q3 and exact non-NULL count per (station, measure) and
    over all stations, with a fixed-size sketch per group (rank error ~ n/accuracy).

    Each reading stays one row with all its measures: with many stations, Spark sorts the rows
    before it sketches them, and a row per measure and scope would make that many times larger.
    """
    sketches = F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            F.count(m).alias("n"),
            F.percentile_approx(m, [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
        for m in measures
    ]).alias("_x")
    per_station = df.groupBy("station").agg(sketches).select(F.lit("station").alias("scope"), "station", F.explode("_x").alias("x"))
    overall = df.agg(sketches).select(F.lit("all").alias("scope"), F.lit(ALL_STATIONS).alias("station"), F.explode("_x").alias("x"))
    return per_station.unionByName(overall).filter("x.n > 0").select(
        "scope",
        "station",
        "x.measure",
        "x.n",
        F.col("x.q")[0].alias("q1"),
        F.col("x.q")[1].alias("median"),
        F.col("x.q")[2].alias("q3"),
    )
