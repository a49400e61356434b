"""Time buckets and timestamp parsing.  All assume a UTC session (see ``use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationkit.config import HOURLY_MAX_OFFSET_MINUTES

#: Put before years of two digits.
CENTURY = "20"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_bucket(ts: Column | str) -> Column:
    """Start of the UTC hour."""
    return F.date_trunc("hour", _col(ts))


def day_bucket(ts: Column | str) -> Column:
    """UTC calendar day as a date."""
    return F.to_date(_col(ts))


def in_first_half_hour(ts: Column | str, max_offset_minutes: int = HOURLY_MAX_OFFSET_MINUTES) -> Column:
    """True when the reading lies at most ``max_offset_minutes`` after the top of its hour.

    Compared on the full timestamp, so 10:30:00 is kept and 10:30:01 is not
    (``minute(ts) <= 30`` would keep both).
    """
    t = _col(ts)
    return t <= F.date_trunc("hour", t) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(max_offset_minutes))


def _normalized(text: Column) -> Column:
    t = F.upper(F.trim(text))
    t = F.regexp_replace(t, r"^(\d{4}-\d{1,2}-\d{1,2})T", "$1 ")
    t = F.regexp_replace(t, r"^(\d{1,2}/\d{1,2}/)(\d{2} )", "$1" + CENTURY + "$2")
    t = F.regexp_replace(t, r"(\d)Z$", "$1 +0000")
    t = F.regexp_replace(t, r"([+-]\d{2}):(\d{2})$", "$1$2")
    t = F.regexp_replace(t, r"(\d)\s*([AP]M)", "$1 $2")
    return F.regexp_replace(t, r"(:\d{2}|:\d{2}\.\d+|[AP]M)\s*([+-]\d{4})$", "$1 $2")


def _with_offset(t: Column) -> Column:
    return F.when(t.rlike(r" [+-]\d{4}$"), t).otherwise(F.concat(t, F.lit(" +0000")))


def _parse_full(full: Column) -> Column:
    found = F
    for date, date_format in ((r"\d{1,2}/\d{1,2}/\d{4}", "M/d/yyyy"), (r"\d{4}-\d{1,2}-\d{1,2}", "yyyy-M-d")):
        for half, time_format in (("", "H:mm[:ss][.SSSSSSSSS]"), (" [AP]M", "h:mm[:ss][.SSSSSSSSS] a")):
            shape = rf"^{date} \d{{1,2}}:\d{{2}}(:\d{{2}}(\.\d{{1,9}})?)?{half} [+-]\d{{4}}$"
            found = found.when(full.rlike(shape), F.try_to_timestamp(full, F.lit(f"{date_format} {time_format} Z")))
    return found


def parse_utc(text: Column | str) -> Column:
    """Parse timestamp text to a UTC instant; unparseable or empty text gives NULL.

    Accepted: month-first dates (``07/01/2023``, ``7/1/23``) or ISO dates (``2023-07-01``,
    optionally with ``T``), a time with or without seconds and their fractions, on 24 hours
    or with AM or PM, and an optional UTC offset (``-0300``, ``-03:00``, ``Z``).  Text with
    an offset is converted to UTC; text without one is taken as UTC, whatever the session
    zone.  Years of two digits lie in this century.  The text's shape picks one pattern, so each value is parsed once.  Over many rows prefer
    :func:`with_utc_time`, which computes the normalised text once per row.
    """
    return _parse_full(_with_offset(_normalized(_col(text))))


def with_utc_time(df, text: Column, out: str):
    """Add column ``out``: ``text`` parsed as by :func:`parse_utc`, in staged
    projections so the normalised text is computed once per row and the
    generated code stays small."""
    d = df.withColumn("_ts_norm", _normalized(text))
    d = d.withColumn("_ts_full", _with_offset(F.col("_ts_norm")))
    return d.withColumn(out, _parse_full(F.col("_ts_full"))).drop("_ts_norm", "_ts_full")
