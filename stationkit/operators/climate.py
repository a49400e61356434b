"""Monthly and yearly climate from hourly states that can be combined.

A state holds counts, sums, extremes and a quantile sketch of one station and hour.  States of
the same hour add up to one, and those of a month or year to its report, so old readings are
never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.functions.numeric import round2
from stationkit.functions.timestamps import hour_bucket
from stationkit.functions.weather import round_direction

#: Size of the quantile sketches; ranks err by about 0.3 % of the values.
SKETCH_SIZE = 1000
MEANS = ("temperature", "rh", "wind_speed")
SUMS = ("readings", *(f"{m}_{s}" for m in MEANS for s in ("n", "sum")), "rain", "wind_n", "wind_sin", "wind_cos")


def hourly_states(readings: DataFrame) -> DataFrame:
    """The state of every station and UTC hour with a reading."""
    t, direction = F.col("datetime_utc"), F.radians("wind_direction")
    sums = {"readings": F.count(F.lit(1)), "rain": F.sum("rain"), "wind_n": F.count("wind_direction"), "wind_sin": F.sum(F.sin(direction)), "wind_cos": F.sum(F.cos(direction))}
    sums |= {f"{m}_n": F.count(m) for m in MEANS} | {f"{m}_sum": F.sum(m) for m in MEANS}
    return readings.filter(t.isNotNull()).groupBy("station", hour_bucket(t).alias("hour")).agg(
        *[sums[name].alias(name) for name in SUMS],
        F.min("temperature").alias("temperature_min"), F.max("temperature").alias("temperature_max"), F.max("wind_gust_speed").alias("wind_gust_speed"),
        F.when(F.count("temperature") > 0, F.kll_sketch_agg_double("temperature", SKETCH_SIZE)).alias("temperature_sketch"),
    )


def combined(states: DataFrame, *keys: Column | str) -> DataFrame:
    """States added up per ``keys``."""
    return states.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in SUMS],
        F.min("temperature_min").alias("temperature_min"), F.max("temperature_max").alias("temperature_max"), F.max("wind_gust_speed").alias("wind_gust_speed"),
        F.when(F.sum("temperature_n") > 0, F.kll_merge_agg_double("temperature_sketch", SKETCH_SIZE)).alias("temperature_sketch"),
    )


def climate_report(states: DataFrame) -> DataFrame:
    """One row per station and UTC month and per station and UTC year, aggregated over readings
    and rounded as in the daily rollup.  The temperature percentiles are approximate; each is a
    temperature of the period."""
    # Days first: their number is then a plain count.
    days = combined(states, "station", F.to_date("hour").alias("day"))
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start")) for p in ("month", "year")]
    keys = ["station", "period", "start"]
    spread = days.select("*", F.explode(F.array(*starts)).alias("p")).select("*", "p.*")
    total = combined(spread, *keys).join(spread.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("days_with_data")), keys)
    quantiles = F.kll_sketch_get_quantile_double("temperature_sketch", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))
    total = total.withColumn("q", F.when(F.col("temperature_n") > 0, quantiles))
    mean = {m: round2(F.try_divide(f"{m}_sum", f"{m}_n")) for m in MEANS}
    direction = F.pmod(F.degrees(F.atan2(F.try_divide("wind_sin", "wind_n"), F.try_divide("wind_cos", "wind_n"))), F.lit(360.0))
    return total.select(
        *keys, "readings", "days_with_data", mean["temperature"].alias("temperature_mean"),
        round2("temperature_min").alias("temperature_min"), round2("temperature_max").alias("temperature_max"),
        *[F.col("q")[n].alias(f"temperature_p{p}") for n, p in enumerate((10, 50, 90))],
        mean["rh"].alias("rh_mean"), mean["wind_speed"].alias("wind_speed_mean"), round2("wind_gust_speed").alias("wind_gust_speed"),
        round_direction(direction).alias("wind_direction"), round2(F.coalesce("rain", F.lit(0.0))).alias("rain"),
    )
