"""Logger exports of any size: files are read in splits, so no file has to fit one row or task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationkit.config import MEASURES
from stationkit.functions.text import canonical_header, csv_fields, cut_header, is_blank, is_missing, snake_name
from stationkit.session import written
from stationkit.sources.file_tree import relative_path
from stationkit.sources.logger_files import line_field, measured_lines, station_from_path

#: A split of a file: the file and the byte where the split begins.
SPLIT = ["file_id", "start"]


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """(file_id, path, start, at, line) for all lines of the CSV files below ``root``, as bytes were.

    ``at`` rises along a split without gaps.  The rows are written once: another scan could
    number them differently.
    """
    text = spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.[cC][sS][vV]", lineSep="\n").text(root)
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))  # a plus sign stands for itself there
    path = relative_path(spark, root, F.url_decode(encoded))
    lines = text.select(path.alias("path"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    return written(spark, lines.select(F.xxhash64("path").alias("file_id"), "*"), "logger-lines")


def file_splits(lines: DataFrame) -> DataFrame:
    """Per split what its lines need to know of their file: the number of the line before the
    split, whether the whole file is UTF-8, its header fields and their canonical names."""
    splits = lines.groupBy(*SPLIT, "path").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.bool_and(F.is_valid_utf8("line")).alias("utf8"), F.min_by("line", "at").alias("header")
    )
    file = Window.partitionBy("file_id")
    earlier = file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumns({
        "before": F.coalesce(F.sum("n").over(earlier), F.lit(0)),
        "utf8": F.bool_and("utf8").over(file),
        "header": F.min_by("header", "start").over(file),
    })
    header = F.regexp_replace(F.regexp_replace(decoded("header"), "^\ufeff", ""), "\r$", "")
    splits = splits.withColumn("hdr", csv_fields(header))
    canon = F.transform("hdr", lambda h: snake_name(canonical_header(cut_header(h))))
    return splits.select(*SPLIT, station_from_path(F.col("path")).alias("station"), "first", "before", "utf8", F.size("hdr").alias("width"), canon.alias("canon"))


def decoded(line: str) -> Column:
    """A line as text, by the encoding of its whole file."""
    return F.when(F.col("utf8"), F.col(line)).otherwise(F.decode(F.col(line).cast("binary"), "ISO-8859-1"))


def split_observations(spark: SparkSession, root: str, measures=MEASURES) -> DataFrame:
    """The same rows as ``canonical_observations`` gives for the files below ``root``.

    Everything that depends on a whole file (line numbers, encoding, header, measures that never
    vary) is first reduced to a row per split and reaches the lines by split, never by file, so
    a file of any size spreads over as many tasks as it has splits.
    """
    raw = raw_lines(spark, root)
    splits = written(spark, file_splits(raw), "logger-splits")
    number = (F.col("at") - F.col("first") + F.col("before") + 1).cast("int")
    lines = raw.drop("path").join(splits, SPLIT).select(*SPLIT, "station", "canon", "width", number.alias("line_no"), F.regexp_replace(decoded("line"), "\r$", "").alias("line"))
    lines = lines.filter((F.col("line_no") > 1) & ~is_blank(F.col("line")))
    parsed = lines.select(*SPLIT, "station", "canon", "width", F.struct("line_no", csv_fields(F.col("line")).alias("f")).alias("x"))
    parsed = written(spark, parsed.filter(F.size("x.f") <= F.col("width")).drop("width"), "logger-fields")

    cells = {m: F.when(~is_missing(line_field(m)), line_field(m)) for m in measures}
    varies = parsed.groupBy("file_id").agg(*[F.coalesce(F.min(c) < F.max(c), F.lit(False)).alias(f"_v_{m}") for m, c in cells.items()])
    return measured_lines(parsed.join(splits.select(*SPLIT).join(varies, "file_id"), SPLIT), measures)
