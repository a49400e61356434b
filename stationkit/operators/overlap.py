"""Files of one station whose time ranges overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_files(obs: DataFrame, bin_unit: str = "day") -> DataFrame:
    """Pairs (file_a < file_b) of the same station whose [first, last] time ranges
    share an instant: overlap bounds and the number of distinct shared instants.

    Candidate pairs come from an equi-join on (station, time bin) over the bins
    each range covers, so only files close in time meet; a station with many
    files never forms all its pairs.  Shared instants come from a join on
    (station, instant) of the distinct instants of each file.
    """
    t = F.col("datetime_utc")
    inst = obs.filter(t.isNotNull()).select("station", "file_id", "datetime_utc").distinct()
    ranges = inst.groupBy("station", "file_id").agg(F.min(t).alias("first"), F.max(t).alias("last"))
    step = F.expr(f"INTERVAL 1 {bin_unit.upper()}")
    binned = ranges.withColumn(
        "_bin",
        F.explode(F.sequence(F.date_trunc(bin_unit, "first"), F.date_trunc(bin_unit, "last"), step)),
    )
    a, b = binned.alias("a"), binned.alias("b")
    pairs = (
        a.join(b, (F.col("a.station") == F.col("b.station")) & (F.col("a._bin") == F.col("b._bin")) & (F.col("a.file_id") < F.col("b.file_id")))
        .filter((F.col("a.first") <= F.col("b.last")) & (F.col("b.first") <= F.col("a.last")))
        .select(
            F.col("a.station").alias("station"),
            F.col("a.file_id").alias("file_a"),
            F.col("b.file_id").alias("file_b"),
            F.greatest("a.first", "b.first").alias("overlap_start"),
            F.least("a.last", "b.last").alias("overlap_end"),
        )
        .distinct()
    )
    ia, ib = inst.alias("ia"), inst.alias("ib")
    shared = (
        ia.join(ib, (F.col("ia.station") == F.col("ib.station")) & (F.col("ia.datetime_utc") == F.col("ib.datetime_utc")) & (F.col("ia.file_id") < F.col("ib.file_id")))
        .groupBy(F.col("ia.file_id").alias("file_a"), F.col("ib.file_id").alias("file_b"))
        .agg(F.count(F.lit(1)).alias("shared_times"))
    )
    return pairs.join(shared, ["file_a", "file_b"], "left").select(
        "station", "file_a", "file_b", "overlap_start", "overlap_end", F.coalesce("shared_times", F.lit(0)).cast("bigint").alias("shared_times")
    )
