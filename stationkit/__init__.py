"""stationkit: Spark jobs that harmonise, clean, gap-fill, roll up and profile
weather-station time series.

Every operator is a plain function over DataFrames (use with ``df.transform``)
or returns a ``Column``; jobs in :mod:`stationkit.plans` read the landed tables
from a folder and return the result DataFrame.
"""

from stationkit.config import MEASURES

__all__ = ["MEASURES"]
