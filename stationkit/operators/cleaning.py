"""Row and value cleaning: empty rows, physical bounds, duplicates, constant columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.config import BOUNDS, DEW_BOUNDS, MEASURES, RH_BOUNDS, TEMPERATURE_BOUNDS
from stationkit.functions.numeric import clip

DUPLICATE_KEY = ("station", "datetime_utc", *MEASURES)


def any_measure(measures: Sequence[str] = MEASURES):
    """True when at least one measure is non-NULL."""
    cond = F.lit(False)
    for m in measures:
        cond = cond | F.col(m).isNotNull()
    return cond


def drop_empty_rows(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Drop rows whose measures are all NULL; keys may be NULL and still survive."""
    return df.filter(any_measure([m for m in measures if m in df.columns]))


def bound_temperature(df: DataFrame, lo: float = TEMPERATURE_BOUNDS[0], hi: float = TEMPERATURE_BOUNDS[1]) -> DataFrame:
    """Temperatures outside [lo, hi] become NULL."""
    c = F.col("temperature")
    return df.withColumn("temperature", F.when(c.between(lo, hi), c))


def bound_dew(df: DataFrame, lo: float = DEW_BOUNDS[0], hi: float = DEW_BOUNDS[1]) -> DataFrame:
    """Dew points outside [lo, hi] become NULL."""
    c = F.col("dew")
    return df.withColumn("dew", F.when(c.between(lo, hi), c))


def clip_humidity(df: DataFrame, lo: float = RH_BOUNDS[0], hi: float = RH_BOUNDS[1]) -> DataFrame:
    """Humidity is clipped into [lo, hi]; NULL stays NULL."""
    return df.withColumn("rh", clip("rh", lo, hi))


def apply_physical_bounds(df: DataFrame) -> DataFrame:
    """Null out-of-range temperature and dew point, clip humidity, in one projection."""
    return df.transform(bound_temperature).transform(bound_dew).transform(clip_humidity)


def bounds_changes(df: DataFrame) -> DataFrame:
    """One row: how many values :func:`apply_physical_bounds` changes per measure."""
    return df.agg(
        *[
            F.count_if((F.col(m) < lo) | (F.col(m) > hi)).alias(m)
            for m, (lo, hi) in BOUNDS.items()
        ]
    )


def bounds_violations(df: DataFrame) -> DataFrame:
    """Per (station, measure) with a value outside its bounds: counts below and above,
    and the measure's min and max at that station."""
    facts = [
        F.struct(
            F.lit(m).alias("measure"), F.count_if(F.col(m) < lo).alias("below"), F.count_if(F.col(m) > hi).alias("above"),
            F.min(m).alias("min_value"), F.max(m).alias("max_value"),
        )
        for m, (lo, hi) in BOUNDS.items()
    ]
    per_station = df.groupBy("station").agg(F.array(*facts).alias("measures"))
    return per_station.select("station", F.inline("measures")).filter((F.col("below") > 0) | (F.col("above") > 0))


def duplicate_groups(df: DataFrame, key: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Groups of rows equal in every compared column (NULL equals NULL): size and
    smallest reading_id.  A plain group-by, so it pre-aggregates before the shuffle."""
    aggs = [F.count(F.lit(1)).alias("copies")]
    if "reading_id" in df.columns:
        aggs.append(F.min("reading_id").alias("first_reading_id"))
    return df.groupBy(*key).agg(*aggs)


def drop_duplicate_rows(df: DataFrame, key: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Keep one row per set of copies: the smallest reading_id, with the set's size."""
    g = duplicate_groups(df, key)
    return g.select("first_reading_id", *key, "copies")


def constant_measures(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per measure: non-NULL count, distinct non-NULL values (0.0 equals -0.0), and
    whether cleaning drops it (at most one distinct value).

    Values are unpivoted and de-duplicated with a group-by, then counted, so no
    single task holds every distinct value of a column.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("column"), (F.col(m) + F.lit(0.0)).alias("v")) for m in measures])
        ).alias("x")
    ).select("x.column", "x.v")
    per_value = long.filter(F.col("v").isNotNull()).groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("column").agg(F.sum("n").alias("non_null"), F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(m, i) for i, m in enumerate(measures)], "column string, _ord int")
    return (
        names.join(stats, "column", "left")
        .select(
            "column",
            F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        )
        .withColumn("dropped", F.col("distinct_values") <= 1)
    )


def varying_measures(df: DataFrame, measures: Sequence[str] = MEASURES) -> list[str]:
    """Measures with at least two distinct non-NULL values over the whole table.

    One aggregate row (min and max per measure) is collected to settle the output
    schema; no data rows reach the driver.
    """
    row = df.agg(
        *[(F.min(m) < F.max(m)).alias(m) for m in measures]
    ).first()
    return [m for m in measures if row[m]]


def clean_readings(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """NaN already NULL: drop all-empty rows, keys first, drop constant or empty measures."""
    kept = drop_empty_rows(df, measures)
    keep = varying_measures(kept, measures)
    return kept.select("reading_id", "datetime_utc", "station", *keep)
