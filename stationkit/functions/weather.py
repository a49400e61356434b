"""Weather formulas as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationkit.config import MAGNUS_A, MAGNUS_B, RH_BOUNDS
from stationkit.functions.numeric import clip, round2


def circular_mean(c: Column | str) -> Column:
    """Aggregate: unweighted vector mean of angles in degrees, in [0, 360).

    NULLs are ignored and an all-NULL group gives NULL.  Built from ``avg`` so it
    gets partial (map-side) aggregation like any other mean.
    """
    c = F.col(c) if isinstance(c, str) else c
    r = F.radians(c)
    return F.pmod(F.degrees(F.atan2(F.avg(F.sin(r)), F.avg(F.cos(r)))), F.lit(360.0))


def round_direction(c: Column | str) -> Column:
    """Round a direction to 2 decimals, then wrap 360.0 back to 0."""
    return round2(c) % F.lit(360.0)


def relative_humidity(temp: Column | str, dew: Column | str) -> Column:
    """Relative humidity (%) from temperature and dew point by the Magnus formula.

    ``100 * exp(a*D/(b+D)) / exp(a*T/(b+T))``, clipped to [0, 100]; NULL when an
    input is NULL or a denominator is 0.
    """
    t = F.col(temp) if isinstance(temp, str) else temp
    d = F.col(dew) if isinstance(dew, str) else dew
    a, b = F.lit(MAGNUS_A), F.lit(MAGNUS_B)
    num = F.exp(F.try_divide(a * d, b + d))
    den = F.exp(F.try_divide(a * t, b + t))
    return clip(F.try_divide(F.lit(100.0) * num, den), *RH_BOUNDS)
