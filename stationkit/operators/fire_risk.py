"""Daily fire weather index per station (Fosberg Fire Weather Index).

The Fosberg index (Fosberg 1978) combines the equilibrium moisture content of
fine fuels, from temperature and relative humidity, with wind speed.  It is
computed per station and UTC day from the day's peak conditions: highest
temperature, lowest humidity and highest wind speed.  A day with at least
``wet_day_mm`` of rain is reported with index 0, as wetted fuels do not burn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equilibrium_moisture(temp_f: Column, rh: Column) -> Column:
    """Equilibrium moisture content (%) of fine fuels; temperature in °F, humidity in %."""
    return (
        F.when(rh < 10, F.lit(0.03229) + F.lit(0.281073) * rh - F.lit(0.000578) * rh * temp_f)
        .when(rh <= 50, F.lit(2.22749) + F.lit(0.160107) * rh - F.lit(0.01478) * temp_f)
        .otherwise(F.lit(21.0606) + F.lit(0.005565) * rh * rh - F.lit(0.00035) * rh * temp_f - F.lit(0.483199) * rh)
    )


def fosberg_index(temp_c: Column, rh: Column, wind_kmh: Column) -> Column:
    """Fosberg Fire Weather Index from °C, % and km/h (converted to °F and mph)."""
    temp_f = temp_c * F.lit(9.0 / 5.0) + F.lit(32.0)
    wind_mph = wind_kmh / F.lit(1.609344)
    m = equilibrium_moisture(temp_f, rh) / F.lit(30.0)
    eta = F.lit(1.0) - F.lit(2.0) * m + F.lit(1.5) * m * m - F.lit(0.5) * m * m * m
    return eta * F.sqrt(F.lit(1.0) + wind_mph * wind_mph) / F.lit(0.3002)


def daily_fire_risk(readings: DataFrame, wet_day_mm: float = 2.5) -> DataFrame:
    """Per (station, UTC day): peak conditions, rain total, the Fosberg index and the
    fire risk index (0 on wet days).  NULL when temperature, humidity or wind is missing."""
    t = F.col("datetime_utc")
    day = readings.filter(t.isNotNull()).groupBy("station", F.to_date(t).alias("day")).agg(
        F.max("temperature").alias("max_temperature"),
        F.min("rh").alias("min_rh"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.coalesce(F.sum("rain"), F.lit(0.0)).alias("rain_total"),
    )
    ffwi = fosberg_index(F.col("max_temperature"), F.least(F.greatest(F.col("min_rh"), F.lit(0.0)), F.lit(100.0)), F.col("max_wind_speed"))
    wet = F.col("rain_total") >= wet_day_mm
    return day.withColumns(
        {
            "fosberg_index": ffwi,
            "wet_day": wet,
            "fire_risk_index": F.when(ffwi.isNotNull(), F.when(wet, F.lit(0.0)).otherwise(ffwi)),
        }
    )
