"""Column expressions: rounding, circular mean, humidity, timestamps and CSV fields.

All are built from Spark's own functions so they stay inside whole-stage codegen.
"""

from stationkit.functions.numeric import clip, nan_to_null, round2
from stationkit.functions.weather import circular_mean, relative_humidity
from stationkit.functions.timestamps import hour_bucket, in_first_half_hour, day_bucket

__all__ = [
    "clip",
    "nan_to_null",
    "round2",
    "circular_mean",
    "relative_humidity",
    "hour_bucket",
    "in_first_half_hour",
    "day_bucket",
]
