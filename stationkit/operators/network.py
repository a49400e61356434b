"""Network views: stations compared with each other hour by hour or day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.operators.components import connected_components
from stationkit.operators.rollup import hourly_rollup
from stationkit.operators.station_pairs import paired_stations
from stationkit.session import written


def hourly_temperature(readings: DataFrame) -> DataFrame:
    """x(station, hour): the hourly rollup's rounded temperature, where present."""
    h = hourly_rollup(readings, measures=("temperature",))
    return h.filter(F.col("temperature").isNotNull()).select("station", "datetime_utc", F.col("temperature").alias("x"))


def network_hourly_summary(readings: DataFrame) -> DataFrame:
    """Per hour: reporting stations and the mean, min, max and spread of their temperatures."""
    x = hourly_temperature(readings)
    return (
        x.groupBy("datetime_utc")
        .agg(F.count(F.lit(1)).alias("stations"), F.avg("x").alias("mean_temp"), F.min("x").alias("min_temp"), F.max("x").alias("max_temp"))
        .withColumn("spread", F.col("max_temp") - F.col("min_temp"))
    )


def deviation_from_network(readings: DataFrame) -> DataFrame:
    """Per (station, UTC day): the station's mean temperature, the mean of the other
    stations' daily means, and the difference.  The others' mean comes from the
    day's sum and count minus the station's own, so no pairs are formed."""
    t = F.col("datetime_utc")
    per = (
        readings.filter(t.isNotNull() & F.col("temperature").isNotNull())
        .groupBy("station", F.to_date(t).alias("day"))
        .agg(F.avg("temperature").alias("station_mean"))
    )
    day = per.groupBy("day").agg(F.count(F.lit(1)).alias("_n"), F.sum("station_mean").alias("_s"))
    j = per.join(day, "day")
    others = F.col("_n") - 1
    mean_others = F.when(others > 0, (F.col("_s") - F.col("station_mean")) / others)
    return j.select(
        "station",
        "day",
        "station_mean",
        others.cast("bigint").alias("others"),
        mean_others.alias("others_mean"),
        (F.col("station_mean") - mean_others).alias("deviation"),
    )


def station_similarity(readings: DataFrame, min_hours: int = 168) -> DataFrame:
    """How alike every station pair is: :func:`paired_stations` over hourly temperatures."""
    x = written(readings.sparkSession, hourly_temperature(readings), "hourly-temperature")
    return paired_stations(x, min_hours).drop("mean_diff")


def similar_groups(spark: SparkSession, similarity: DataFrame, min_corr: float = 0.98, max_abs_diff: float = 0.5) -> DataFrame:
    """Stations linked by very high similarity, grouped into connected components:
    (station, group_id = smallest station of the group, group_size)."""
    links = similarity.filter((F.col("correlation") >= min_corr) & (F.col("mean_abs_diff") <= max_abs_diff)).select(
        F.col("station_a").alias("src"), F.col("station_b").alias("dst")
    )
    comp = connected_components(spark, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(F.col("vertex").alias("station"), F.col("component").alias("group_id"), "group_size")
