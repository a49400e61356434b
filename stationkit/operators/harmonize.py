"""Harmonise logger and archive files into one open schema of text columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.config import LIGHT_DROP_PARTS
from stationkit.functions.text import canonical_header, cut_header, explode_carrying, is_junk_header, is_missing
from stationkit.functions.timestamps import with_utc_time
from stationkit.sources.logger_files import time_text

# Header names that hold the timestamp; they are parsed into datetime_utc and not kept.
TIME_NAMES = ("Date", "Time", "Date/Time", "Datetime_UTC", "Datetime_Utc")


def open_rows(
    parsed: DataFrame,
    rows_col: str,
    name_of: Callable[[Column], Column],
    keep_column: Callable[[Column, Column, Column], Column],
    keys: Sequence[str],
    time: Column,
) -> DataFrame:
    # ``time`` is the timestamp text of a line; it is parsed into ``datetime_utc``.
    """One row per loaded line of each parsed logger file, with one text column per
    kept header name.

    ``name_of(raw_header)`` names each header position; ``keep_column(name, raw,
    cells)`` decides per file and position whether its values are kept.  Of equal
    names the leftmost position wins.  Missing-value tokens become NULL.  The set
    of header names is a small distinct list collected to fix the schema; names
    differing only by case share one spelling.  Headers that hold the timestamp, or are
    named like a column of the result itself, are left out.  Lines never leave the executors.
    """
    reserved = sorted({n.lower() for n in (*TIME_NAMES, *keys, "line_no", "datetime_utc")})
    raw_names = parsed.select(F.explode(F.transform("hdr", name_of))).distinct().collect()
    # Spark resolves names without regard to case, so case variants share one spelling.
    spelling: dict[str, str] = {}
    for (n,) in sorted(raw_names, key=lambda r: r[0] or ""):
        if n is not None:
            spelling.setdefault(n.lower(), n)
    lookup = F.create_map(*[F.lit(x) for kv in spelling.items() for x in kv]) if spelling else F.create_map().cast("map<string,string>")
    d = parsed.withColumn("_names", F.transform("hdr", lambda h: F.element_at(lookup, F.lower(name_of(h)))))

    def keep(h, i):
        cells = F.filter(F.transform(rows_col, lambda x: F.get(x["f"], i)), lambda c: ~is_missing(c))
        first = F.array_position(F.col("_names"), F.get(F.col("_names"), i)) == i + 1
        return first & ~F.lower(F.get(F.col("_names"), i)).isin(*reserved) & keep_column(F.get(F.col("_names"), i), h, cells)

    keep_mask = F.transform("hdr", keep)
    # arrays_zip evaluates the mask once per file; referencing it inside a lambda
    # would re-evaluate it for every header position.
    pairs = F.arrays_zip(F.col("_names").alias("n"), keep_mask.alias("k"))
    kept = F.transform(F.filter(pairs, lambda z: z["k"]), lambda z: z["n"])
    names = [r[0] for r in d.select(F.explode(kept)).distinct().orderBy(1).collect()]
    rows = explode_carrying(d, rows_col, "x", [*keys, "canon", "_names"], {"_keep": keep_mask})
    cells = F.col("x.f")

    def cell(name: str) -> Column:
        pos = (F.array_position(F.col("_names"), F.lit(name)) - 1).cast("int")
        v = F.get(cells, pos)
        return F.when((pos >= 0) & F.get(F.col("_keep"), pos) & ~is_missing(v), v)

    rows = rows.withColumn("_tt", time)
    rows = with_utc_time(rows, F.when(F.length("_tt") > 0, F.col("_tt")), "datetime_utc")
    return rows.select(
        *keys, F.col("x.line_no").alias("line_no"), "datetime_utc", *[cell(n).alias(n) for n in names if n not in keys]
    )


def _varies(cells: Column) -> Column:
    return F.coalesce(F.array_min(cells) < F.array_max(cells), F.lit(False))


def harmonize_files(parsed: DataFrame) -> DataFrame:
    """Logger lines in one open schema: canonical header names, junk columns (serial,
    battery) and a file's constant columns dropped, station tagged, unknown columns
    kept as text, the timestamp parsed to ``datetime_utc``."""
    tt = time_text()
    return open_rows(
        parsed,
        "loaded",
        lambda h: canonical_header(cut_header(h)),
        lambda name, h, cells: ~is_junk_header(cut_header(h)) & _varies(cells),
        ["file_id", "station"],
        tt,
    )


def light_drop(name: Column, parts: Sequence[str] = LIGHT_DROP_PARTS) -> Column:
    """True for header names the light cleaning drops (by substring, any case)."""
    low = F.lower(name)
    cond = F.lit(False)
    for p in parts:
        cond = cond | low.contains(p)
    return cond


def light_logger_rows(parsed: DataFrame) -> DataFrame:
    """Logger lines with headers cut (units and serials removed, no aliases), unwanted
    columns and timestamp parts dropped, and the timestamp parsed."""
    tt = time_text()
    return open_rows(
        parsed,
        "loaded",
        cut_header,
        lambda name, h, cells: ~light_drop(name),
        ["file_id", "station"],
        tt,
    )
