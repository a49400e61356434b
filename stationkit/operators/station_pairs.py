"""Compare the hourly series of all pairs of stations.

The number of pairs grows with the square of the number of stations, so no row is formed for a
pair's single hours.  Stations are put into blocks, a task takes the series of two blocks, and
sums over common hours come from products of matrices.  What leaves a task is one row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.session import written

#: Hours of a series that are kept in one row.
PERIOD = 256
#: Stations in a block, about, and the number of blocks that a small network is still cut into.
BLOCK, FEWEST_BLOCKS = 1000, 8

SCHEMA = "station_a string, station_b string, common_hours bigint, correlation double, mean_abs_diff double, mean_diff double"


def hour_number(c: str) -> F.col:
    """Hours since 1970."""
    return F.floor(F.unix_seconds(F.col(c).cast("timestamp")) / 3600)


def station_periods(x: DataFrame) -> DataFrame:
    """The series ``x`` (station, datetime_utc, x) with one row per station and period of hours:
    ``hours`` (counted within the period) and their ``values``."""
    hour = hour_number("datetime_utc")
    held = x.groupBy("station", F.floor(hour / PERIOD).alias("period")).agg(
        F.collect_list(F.struct(F.pmod(hour, F.lit(PERIOD)).cast("int").alias("hour"), "x")).alias("v")
    )
    return held.select("station", "period", F.col("v.hour").alias("hours"), F.col("v.x").alias("values"))


def common_sums(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums over the common hours of each row of ``a`` with each row of ``b`` (NaN: no value):
    their number, a, b, a², b², ab and |a - b|."""
    in_a, in_b = (~np.isnan(m) for m in (a, b))
    wild = [np.isinf(m).astype(float) for m in (a, b)]
    a, b = (np.where(np.isfinite(m), m, 0.0) for m in (a, b))
    has_a, has_b = in_a.astype(float), in_b.astype(float)
    n, sum_a, sum_b = has_a @ has_b.T, a @ has_b.T, has_a @ b.T
    # |a - b| = a + b - 2 min(a, b).  Above a common floor, an hour that one side lacks has the minimum 0.
    floor = min(a.min(), b.min())
    up_a, up_b, ones = (a - floor) * has_a, (b - floor) * has_b, np.ones(a.shape[1])
    lesser, room = np.empty_like(n), np.empty_like(up_b)
    for i, row in enumerate(up_a):
        lesser[i] = np.minimum(up_b, row, out=room) @ ones
    out = np.stack([n, sum_a, sum_b, (a * a) @ has_b.T, has_a @ (b * b).T, a @ b.T, sum_a + sum_b - 2 * floor * n - 2 * lesser])
    if wild[0].any() or wild[1].any():  # infinite values leave a pair without a correlation
        out[1:, (wild[0] @ has_b.T + has_a @ wild[1].T) > 0] = np.nan
    return out


def _matrix(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows' stations, and their values in hundredths, NaN where an hour is absent."""
    out = np.full((len(rows), PERIOD), np.nan)
    for line, r in zip(out, rows):
        line[r.hours] = np.rint(r.values * 100)
    return np.array([r.place for r in rows], int), out


def paired_stations(x: DataFrame, min_hours: int = 168) -> DataFrame:
    """Per unordered station pair with at least ``min_hours`` shared hours of ``x`` (station,
    datetime_utc, x; two decimals): shared hours, Pearson correlation (NULL if either side is
    constant), mean absolute difference and the mean of the first minus the second.

    ``x`` is read more than once, so it should be stored.  Values are summed as whole
    hundredths, which keeps the sums exact.
    """
    names = written(x.sparkSession, x.filter("station is not null").select("station").distinct(), "stations")
    blocks = max(FEWEST_BLOCKS, -(-names.count() // BLOCK))
    own = Window.partitionBy("block").orderBy("station")
    placed = names.withColumn("block", F.pmod(F.xxhash64("station"), F.lit(blocks)).cast("int"))
    placed = placed.withColumn("place", F.row_number().over(own) - 1)
    width = (placed.agg(F.max("place")).first()[0] or 0) + 1

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, known, same = None, np.full((2, width), None, object), False
        rows = (r for batch in batches for r in batch.itertuples(index=False))
        for _, held in groupby(rows, lambda r: r.period):
            sides: tuple[list, list] = ([], [])
            for r in held:
                same = r.block == r.other
                for side in (0, 1) if same else (int(r.block > r.other),):
                    sides[side].append(r)
                    known[side, r.place] = r.station
            if sums is None:
                sums = np.zeros((7, width, width))
            if sides[0] and sides[1]:
                (at_a, a), (at_b, b) = map(_matrix, sides)
                sums[:, at_a[:, None], at_b] += common_sums(a, b)
        if sums is None:
            return
        for i in range(width):
            n = sums[0, i]
            found = np.nonzero(n >= max(min_hours, 1))[0]
            found = found[found > i] if same else found
            if not len(found):
                continue
            # Products of sums can pass the 53 bits of a double.
            n, a, b, aa, bb, ab, apart = sums[:, i, found].astype(np.longdouble)
            var_a, var_b = n * aa - a * a, n * bb - b * b
            varies = ~((var_a <= 0) | (var_b <= 0))
            corr = np.full(len(found), np.nan)
            corr[varies] = (n * ab - a * b)[varies] / (np.sqrt(var_a[varies]) * np.sqrt(var_b[varies]))
            first, second = np.full(len(found), known[0, i], object), known[1, found]
            turned = (first > second).astype(bool)
            yield pd.DataFrame({
                "station_a": np.where(turned, second, first),
                "station_b": np.where(turned, first, second),
                "common_hours": n.astype(np.int64),
                "correlation": corr,
                "mean_abs_diff": (apart / n / 100).astype(float),
                "mean_diff": (np.where(turned, b - a, a - b) / n / 100).astype(float),
            })

    low, high = F.least("block", "other"), F.greatest("block", "other")
    both = station_periods(x).join(placed, "station").withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tasks = both.withColumn("pair", (high * (high + 1) / 2 + low).cast("int")).repartitionById(blocks * (blocks + 1) // 2, "pair")
    return tasks.sortWithinPartitions("period").mapInPandas(compare, SCHEMA)
