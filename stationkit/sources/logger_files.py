"""Logger CSV exports landed as a file table (path, bytes): discovery and parsing.

Each file is one row.  It is decoded, split into lines and fields, and its
per-column statistics are computed with Spark's array functions while the file
is still one row; only then are lines exploded into rows.  Files are independent,
so this needs no shuffle, and the work grows with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.config import ERROR_SENTINEL, MEASURES
from stationkit.functions.text import (
    canonical_header,
    csv_fields,
    cut_header,
    decoded_text,
    encoding_name,
    explode_carrying,
    is_blank,
    is_junk_header,
    is_missing,
    snake_name,
    text_lines,
    to_number,
)
from stationkit.functions.timestamps import with_utc_time
from stationkit.sources.readings import spread


def station_from_path(path: Column) -> Column:
    """First '/'-separated segment, or the whole name for a file in the root."""
    return F.when(F.instr(path, "/") > 0, F.substring_index(path, "/", 1)).otherwise(path)


def is_csv_path(path: Column) -> Column:
    return F.lower(path).endswith(".csv")


def manifest(files: DataFrame) -> DataFrame:
    """One row per file: station, CSV or not, encoding, header line, data line count."""
    content = F.col("content")
    lines = text_lines(decoded_text(content))
    empty = F.coalesce(F.length(content), F.lit(0)) == 0
    return files.select(
        "file_id",
        "path",
        station_from_path(F.col("path")).alias("station"),
        is_csv_path(F.col("path")).alias("is_csv"),
        encoding_name(content).alias("encoding"),
        F.when(~empty, F.get(lines, 0)).alias("header"),
        F.when(empty, F.lit(0))
        .otherwise(F.size(F.filter(F.slice(lines, 2, 1 << 30), lambda ln: ~is_blank(ln))))
        .cast("bigint")
        .alias("line_count"),
    )


def parsed_files(files: DataFrame) -> DataFrame:
    """CSV files with their header and lines parsed, one row per file.

    Adds: ``station``, ``hdr`` (raw header fields), ``canon`` (observation column
    name per header position), ``loaded`` and ``malformed`` (arrays of
    ``(line_no, fields, line)`` for non-blank data lines with at most / more fields
    than the header).
    """
    named = files.filter(is_csv_path(F.col("path"))).withColumn("station", station_from_path(F.col("path")))
    return parsed_texts(named)


def parsed_texts(files: DataFrame) -> DataFrame:
    """:func:`parsed_files` for any CSV files with ``file_id``, ``path``, ``station`` and ``content``."""
    content = F.col("content")
    d = spread(files).select(
        "file_id",
        "path",
        "station",
        F.when(F.coalesce(F.length(content), F.lit(0)) > 0, text_lines(decoded_text(content))).otherwise(F.array().cast("array<string>")).alias("_lines"),
    )
    numbered = F.transform(F.col("_lines"), lambda ln, i: F.struct((i + 1).cast("int").alias("line_no"), ln.alias("line")))
    data = F.filter(numbered, lambda x: (x["line_no"] > 1) & ~is_blank(x["line"]))
    d = d.select(
        "file_id",
        "path",
        "station",
        F.when(F.size("_lines") > 0, csv_fields(F.get(F.col("_lines"), 0))).otherwise(F.array().cast("array<string>")).alias("hdr"),
        F.transform(data, lambda x: F.struct(x["line_no"].alias("line_no"), csv_fields(x["line"]).alias("f"), x["line"].alias("line"))).alias("_data"),
    )
    hsize = F.size("hdr")
    parts = F.struct(
        "hdr",
        F.transform("hdr", lambda h: snake_name(canonical_header(cut_header(h)))).alias("canon"),
        F.filter("_data", lambda x: F.size(x["f"]) <= hsize).alias("loaded"),
        F.filter("_data", lambda x: F.size(x["f"]) > hsize).alias("malformed"),
    )
    # A generator keeps later filters on these columns above it.  Pushed below the parsing,
    # they would parse the whole file again for each of its lines.
    return d.select("file_id", "path", "station", F.explode(F.array(parts)).alias("p")).select("file_id", "path", "station", "p.*")


def load_report(parsed: DataFrame) -> DataFrame:
    """Per CSV file: loaded or empty, rows loaded and malformed lines skipped."""
    n = F.size("loaded").cast("bigint")
    return parsed.select(
        "file_id",
        "path",
        F.when(n == 0, F.lit("empty")).otherwise(F.lit("loaded")).alias("status"),
        n.alias("rows_loaded"),
        F.size("malformed").cast("bigint").alias("malformed_lines"),
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Lines with more fields than their file's header."""
    return parsed.select("file_id", F.size("hdr").alias("header_fields"), F.explode("malformed").alias("x")).select(
        "file_id",
        F.col("x.line_no").alias("line_no"),
        F.size("x.f").alias("field_count"),
        "header_fields",
        F.col("x.line").alias("line"),
    )


def _position_cells(p: Column) -> Column:
    """Cells of header position ``p`` (0-based) over the loaded lines (short lines give NULL)."""
    return F.transform("loaded", lambda x: F.get(x["f"], p))


def error_cells(parsed: DataFrame) -> DataFrame:
    """Per (file, header position): cells exactly equal to the ERROR sentinel."""
    per_pos = F.transform(
        F.col("hdr"),
        lambda h, i: F.struct(
            h.alias("column"),
            F.size(F.filter(_position_cells(i), lambda c: c == ERROR_SENTINEL)).cast("bigint").alias("error_count"),
        ),
    )
    return (
        parsed.select("file_id", F.explode(per_pos).alias("x"))
        .select("file_id", "x.column", "x.error_count")
        .filter(F.col("error_count") > 0)
    )


def constant_columns(parsed: DataFrame) -> DataFrame:
    """Per (file, header position) with at most one distinct non-missing value.

    Cells compare as numbers when all non-missing cells of the column are numeric
    (so 0.0 equals 0), else as trimmed text; ERROR counts as a value.
    """
    def stats(h, i):
        present = F.filter(_position_cells(i), lambda c: ~is_missing(c))
        numeric = F.forall(present, lambda c: to_number(c).isNotNull())
        as_num = F.size(F.array_distinct(F.transform(present, lambda c: to_number(c) + F.lit(0.0))))
        as_text = F.size(F.array_distinct(F.transform(present, lambda c: F.trim(c))))
        return F.struct(h.alias("column"), F.when(numeric, as_num).otherwise(as_text).alias("distinct_values"))

    return (
        parsed.filter(F.size("loaded") > 0)
        .select("file_id", F.explode(F.transform(F.col("hdr"), stats)).alias("x"))
        .select("file_id", "x.column", F.col("x.distinct_values").cast("int").alias("distinct_values"))
        .filter(F.col("distinct_values") <= 1)
    )


def header_map(parsed: DataFrame) -> DataFrame:
    """Every distinct raw header field: cut, canonical name, junk flag, files using it."""
    fields = parsed.select("file_id", F.explode(F.array_distinct("hdr")).alias("raw_name"))
    per = fields.groupBy("raw_name").agg(F.count(F.lit(1)).alias("file_count"))
    cut = cut_header(F.col("raw_name"))
    return per.select(
        "raw_name",
        cut.alias("cut"),
        canonical_header(cut).alias("canonical_name"),
        is_junk_header(cut).alias("junk"),
        "file_count",
    )


def line_field(name: str) -> Column:
    """Text of the leftmost header position named ``name`` in the current line ``x``."""
    pos = F.array_position(F.col("canon"), F.lit(name))
    return F.when(pos > 0, F.get(F.col("x.f"), (pos - 1).cast("int")))


def time_text() -> Column:
    """The text a line's timestamp is parsed from: the UTC column, else Date/Time,
    else Date and Time joined by a space (a missing part counts as empty); trimmed."""
    def has(n: str) -> Column:
        return F.array_contains(F.col("canon"), F.lit(n))

    joined = F.concat(F.coalesce(line_field("date"), F.lit("")), F.lit(" "), F.coalesce(line_field("time"), F.lit("")))
    t = F.when(has("datetime_utc"), line_field("datetime_utc")).when(has("date/time"), line_field("date/time")).otherwise(joined)
    return F.trim(t)


def canonical_observations(parsed: DataFrame, measures=MEASURES, with_time_text: bool = False) -> DataFrame:
    """One row per loaded line: file_id, line_no, UTC timestamp, station, measures.

    A measure whose column holds under two distinct non-missing texts in the file
    (ERROR counting as one) is NULL for the whole file; the test runs on the file's
    row, before lines are exploded.
    """
    varies = {}
    for m in measures:
        pos = F.array_position(F.col("canon"), F.lit(m))
        cells = F.filter(F.transform("loaded", lambda x: F.get(x["f"], (pos - 1).cast("int"))), lambda c: ~is_missing(c))
        varies[f"_v_{m}"] = (pos > 0) & F.coalesce(F.array_min(cells) < F.array_max(cells), F.lit(False))
    d = explode_carrying(parsed, "loaded", "x", ["file_id", "station", "canon"], varies)
    return measured_lines(d, measures, with_time_text)


def measured_lines(d: DataFrame, measures=MEASURES, with_time_text: bool = False) -> DataFrame:
    """Observations of parsed lines: ``x`` holds a line's number and fields (``line_no``, ``f``),
    ``canon`` its file's column names and ``_v_<measure>`` whether the measure varies in the file."""
    d = d.withColumn("_tt", time_text())
    d = with_utc_time(d, F.when(F.length("_tt") > 0, F.col("_tt")), "datetime_utc")
    cols = [
        "file_id",
        F.col("x.line_no").alias("line_no"),
        "datetime_utc",
        "station",
        *[F.when(F.col(f"_v_{m}"), to_number(line_field(m))).alias(m) for m in measures],
    ]
    if with_time_text:
        cols.append(F.col("_tt").alias("time_text"))
    return d.select(*cols)
