"""Logger files that lie outside the station folders, or in a misspelled one, and whose they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.config import ERROR_SENTINEL, SERIAL_HEADER
from stationkit.functions.text import cut_header, explode_carrying, is_missing, strip_ws
from stationkit.sources.logger_files import station_from_path

#: Most characters to insert, delete or replace between a misspelled folder and the right one.
MAX_EDITS = 2


def file_serials(parsed: DataFrame) -> DataFrame:
    """(file_id, path, serial) per parsed file with loaded lines.

    The serial is the commonest text in the file's serial number columns; failed reads and
    missing values don't count.  Files without any take the number after the first ``_`` of
    their leftmost header that has one there (``Temperature_20000200``), else NULL.
    """
    numbered = F.transform("hdr", lambda h, i: F.struct(i.alias("at"), (F.lower(cut_header(h)) == SERIAL_HEADER).alias("serial")))
    places = F.transform(F.filter(numbered, lambda h: h["serial"]), lambda h: h["at"])
    tails = F.transform("hdr", lambda h: F.regexp_extract(h, r"^[^_]*_([0-9]+)$", 1))
    per_file = {"places": places, "in_header": F.get(F.filter(tails, lambda s: s != ""), F.lit(0))}
    lines = explode_carrying(parsed, "loaded", "x", ["file_id", "path"], per_file)
    cells = lines.select("file_id", "path", "in_header", F.explode_outer(F.transform("places", lambda p: strip_ws(F.get(F.col("x.f"), p)))).alias("cell"))
    counts = cells.groupBy("file_id", "path", "in_header", "cell").agg(F.count(F.lit(1)).alias("n"))
    usable = ~is_missing(F.col("cell")) & (F.col("cell") != ERROR_SENTINEL)
    commonest = F.min(F.when(usable, F.struct(-F.col("n"), "cell")))["cell"]
    return counts.groupBy("file_id", "path", "in_header").agg(commonest.alias("cell")).select("file_id", "path", F.coalesce("cell", "in_header").alias("serial"))


def _pieces(name: Column) -> Column:
    """``name`` in MAX_EDITS + 1 pieces, as (length of the name, number of the piece, text).
    Names within MAX_EDITS edits share at least one piece that no edit touches."""
    n, parts = F.length(name), MAX_EDITS + 1
    start = [F.floor(n * i / parts).cast("int") for i in range(parts + 1)]
    return F.array(*[F.struct(n.alias("n"), F.lit(i).alias("i"), F.substr(name, start[i] + 1, start[i + 1] - start[i]).alias("text")) for i in range(parts)])


def _places(name: Column) -> Column:
    """Every text that can stand in ``name`` for a piece of a name within MAX_EDITS edits."""
    found, parts = [], MAX_EDITS + 1
    for longer in range(-MAX_EDITS, MAX_EDITS + 1):
        n = F.length(name) + longer
        for i in range(parts):
            a, b = F.floor(n * i / parts).cast("int"), F.floor(n * (i + 1) / parts).cast("int")
            for moved in range(-MAX_EDITS, MAX_EDITS + 1):
                text = F.substr(name, F.greatest(a + moved, F.lit(0)) + 1, b - a)
                found.append(F.when((n >= 0) & (a + moved >= 0), F.struct(n.alias("n"), F.lit(i).alias("i"), text.alias("text"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def similar_names(names: DataFrame) -> DataFrame:
    """(name, near) for all pairs of the distinct ``name`` values at most MAX_EDITS edits apart,
    each name with itself too.  Names meet by a shared piece, so not every name meets every other."""
    a = names.select("name", F.explode(_places(F.col("name"))).alias("piece"))
    b = names.select(F.col("name").alias("near"), F.explode(_pieces(F.col("name"))).alias("piece"))
    return a.join(b, "piece").filter(F.levenshtein("name", "near") <= MAX_EDITS).select("name", "near").distinct()


def owning_stations(serials: DataFrame) -> DataFrame:
    """The station of every file in ``serials`` (file_id, path, serial), by its logger's serial.

    A file directly in the root goes to the folder that holds most files of its logger.  A file in
    a folder only moves to one that holds more of them and has nearly the same name, ignoring
    case and outer white space: a logger may really have moved to another station.  Ties go to the
    smaller name.  ``corrected`` tells whether there was such a folder; if not, ``station`` is
    the first part of the path.
    """
    path = F.col("path")
    files = serials.withColumn("folder", F.when(F.instr(path, "/") > 0, F.substring_index(path, "/", 1)))
    held = files.filter("serial IS NOT NULL AND folder IS NOT NULL").groupBy("serial", "folder").agg(F.count(F.lit(1)).alias("n"))
    held = held.withColumn("name", F.lower(strip_ws(F.col("folder"))))
    best = F.min(F.struct(-F.col("n"), "folder"))["folder"]
    fullest = held.groupBy("serial").agg(best.alias("for_root"))

    other = held.select("serial", F.col("name").alias("near"), F.col("n").alias("more"), F.col("folder").alias("better"))
    near = held.join(similar_names(held.select("name").distinct()), "name").join(other, ["serial", "near"]).filter("more > n")
    respelled = near.groupBy("serial", "folder").agg(F.min(F.struct(-F.col("more"), "better"))["better"].alias("for_folder"))

    found = files.join(respelled, ["serial", "folder"], "left").join(fullest, "serial", "left")
    owner = F.when(F.col("folder").isNull(), F.col("for_root")).otherwise(F.col("for_folder"))
    return found.select("file_id", "path", "serial", "folder", F.coalesce(owner, station_from_path(path)).alias("station"), owner.isNotNull().alias("corrected"))
