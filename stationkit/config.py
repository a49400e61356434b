"""Settings shared by the jobs: measure names, roles, bounds and limits.

The values are the cleaning rules of the station network, kept as data so a
caller can pass different ones as keyword arguments.
"""

from __future__ import annotations

# The seven canonical measures, in output column order.
MEASURES: tuple[str, ...] = (
    "temperature",
    "rh",
    "dew",
    "rain",
    "wind_direction",
    "wind_speed",
    "wind_gust_speed",
)

# Key columns of an observation table.
TIME_COL = "datetime_utc"
STATION_COL = "station"

# Physical bounds: values outside are nulled (temperature, dew) or clipped (rh).
TEMPERATURE_BOUNDS = (-40.0, 40.0)
DEW_BOUNDS = (-100.0, 100.0)
RH_BOUNDS = (0.0, 100.0)
BOUNDS = {
    "temperature": TEMPERATURE_BOUNDS,
    "dew": DEW_BOUNDS,
    "rh": RH_BOUNDS,
}

# Gap filling limits, counted in series rows (not hours).
INTERPOLATE_LIMIT_ROWS = 3
FORWARD_FILL_ROWS = 6
BACKWARD_FILL_ROWS = 3
# A station-measure is filled only when strictly under this share is missing.
MISSING_GATE_PERCENT = 25.0
# Measures that get the tier-2 bounded carry.
CARRY_MEASURES: tuple[str, ...] = ("temperature", "dew", "rh", "wind_speed")

# Magnus formula coefficients for relative humidity from temperature and dew point.
MAGNUS_A = 17.625
MAGNUS_B = 243.04

# Provenance flag values of <measure>_imputed.
FLAG_ORIGINAL = 0
FLAG_INTERPOLATED = 1
FLAG_CARRIED = 2
FLAG_RULE = 3

# Hourly rollups keep readings up to this many minutes past the top of the hour.
HOURLY_MAX_OFFSET_MINUTES = 30

# Label of the network-wide rows of the quality reports.
ALL_STATIONS = "ALL_STATIONS"

# Missing-value tokens read as empty in logger CSV cells.
MISSING_TOKENS: tuple[str, ...] = (
    "NaN", "N/A", "null", "NA", "#N/A", "NULL", "nan", "n/a", "None",
)

# The sentinel a logger writes into a cell when a sensor read failed.
ERROR_SENTINEL = "ERROR"

# Header aliases: lower-cased header (after cutting units and serials) to canonical name.
HEADER_ALIASES: dict[str, str] = {
    "wind gust speed": "Wind Gust Speed",
    "wind gust  speed": "Wind Gust Speed",
    "gust speed": "Wind Gust Speed",
    "avg wind speed": "Wind Speed",
    "average wind speed": "Wind Speed",
    "wind spd": "Wind Speed",
    "windspd": "Wind Speed",
    "accumulated rain": "Rain",
    "precip. amount": "Rain",
    "temp": "Temperature",
    "wind dir": "Wind Direction",
    "rel hum": "Rh",
    "date/time": "Date/Time",
}
# Header substrings (any case) that mark logger housekeeping columns.
JUNK_HEADER_PARTS: tuple[str, ...] = ("serial", "battery")
# The cut header (any case) of the column that holds the logger's serial number.
SERIAL_HEADER = "serial number"
# The timestamp header that keeps its full name when headers are cut.
UTC_HEADER = "Datetime_UTC"

# Columns the full cleaning drops by exact canonical name.
DROPPED_NAMED_COLUMNS: tuple[str, ...] = (
    "Hmdx", "Wind Chill", "Day", "Water Pressure", "Diff Pressure",
    "Barometric Pressure", "Water Temperature", "Water Level", "Solar Radiation",
)
# Extra header substrings the light cleaning drops.
LIGHT_DROP_PARTS: tuple[str, ...] = ("serial", "battery", "solar") + tuple(
    n.lower() for n in DROPPED_NAMED_COLUMNS
)

# Header of the monthly archive files and the columns read from them.
ARCHIVE_FIRST_HEADER = "Longitude (x)"
ARCHIVE_TIME_HEADER = "Date/Time (UTC)"
ARCHIVE_COLUMNS: dict[str, str] = {
    "temperature": "Temp (°C)",
    "dew": "Dew Point Temp (°C)",
    "rh": "Rel Hum (%)",
    "rain": "Precip. Amount (mm)",
    "wind_direction": "Wind Dir (deg)",
    "wind_speed": "Wind Spd (km/h)",
}
