"""Ordered-series building blocks that scale past one task per station.

A station's series is ordered by (time, reading_id).  Instead of one window
partition per station, which puts a station holding a third of the rows in one
task, rows are windowed per (station, time chunk).  A small per-chunk summary
(one row per station and chunk) carries positions and the nearest non-NULL
values across chunk borders; it is joined back on (station, chunk), which keeps
the big side's partitioning, so each pass costs one sort and no extra shuffle of
the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
POS = "_pos"
LPOS = "_lpos"
CSIZE = "_csize"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _over(partition: Sequence[str], order: Sequence[str]) -> str:
    return "OVER (PARTITION BY {} ORDER BY {})".format(
        ", ".join(_q(c) for c in partition), ", ".join(_q(c) for c in order)
    )


def with_chunk(df: DataFrame, time_col: str, unit: str = "day") -> DataFrame:
    """Tag each row with the start of its time chunk (``date_trunc`` unit)."""
    return df.withColumn(CHUNK, F.date_trunc(unit, F.col(time_col)))


def with_key_values(df: DataFrame, values: DataFrame, key: Sequence[str], time_col: str, unit: str = "day") -> DataFrame:
    """Join a small table with one row per key through the key's time chunks, so that the rows
    of a key with a large share of the table don't meet in one task."""
    d = with_chunk(df, time_col, unit)
    return d.join(d.select(*key, CHUNK).distinct().join(values, list(key)), [*key, CHUNK]).drop(CHUNK)


def add_positions(df: DataFrame, key: Sequence[str], order: Sequence[str], unit: str = "day") -> DataFrame:
    """Add ``_chunk``, ``_pos`` (the 1-based position of the row in its key's
    series), ``_lpos`` (position inside the chunk) and ``_csize`` (rows in the chunk).

    Positions are a row number inside (key, chunk) plus the row count of the
    key's earlier chunks.  The counts come from a plain aggregate of the input
    (not of the windowed rows), and the small offset table is joined back on
    (key, chunk), which keeps the windowed side's partitioning and order.
    """
    d = with_chunk(df, order[0], unit)
    local = F.row_number().over(Window.partitionBy(*key, CHUNK).orderBy(*order))
    counts = d.groupBy(*key, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*key, CHUNK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    d = d.withColumn(LPOS, local)
    offsets = offsets.join(counts.select(*key, CHUNK, F.col("_n").alias(CSIZE)), [*key, CHUNK])
    return d.join(offsets, [*key, CHUNK]).withColumn(POS, F.col("_off") + F.col(LPOS)).drop("_off")


Anchor = tuple[Column, Mapping[str, Column]]


def anchor_struct(anchor: Anchor) -> Column:
    """The anchor as a struct (NULL where the row is not an anchor)."""
    cond, fields = anchor
    return F.when(cond, F.struct(*[c.alias(k) for k, c in fields.items()]))


def nearest_anchors(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    anchors: Mapping[str, Anchor],
) -> DataFrame:
    """For each named anchor, add ``<name>_prev`` and ``<name>_next``: the anchor
    struct of the nearest earlier and later row where it exists.

    An anchor is ``(condition, fields)``: rows where ``condition`` holds are
    anchors, and ``fields`` (the first one ``_pos``, the series position) make up
    its struct.  ``df`` must carry ``_chunk`` (see :func:`add_positions`).

    One windowed pass over (key, chunk) finds neighbours inside a chunk.  Each
    chunk's first and last anchor comes from the input rows with ``min_by`` /
    ``max_by`` on the position (scalar aggregates, so hash aggregation applies);
    a window over this small per-chunk table finds neighbours in earlier and
    later chunks, and is joined back on (key, chunk).  Give it an input that is
    cheap to read twice (a written table, or a plan ending in a shuffle).
    """
    tmp = {n: f"_a_{i}" for i, n in enumerate(anchors)}
    part = [*key, CHUNK]
    aggs = []
    for n, a in tmp.items():
        cond, fields = anchors[n]
        at = F.when(cond, fields[POS])
        aggs += [F.max_by(c, at).alias(f"_cl_{a}_{k}") for k, c in fields.items()]
        aggs += [F.min_by(c, at).alias(f"_cf_{a}_{k}") for k, c in fields.items()]
    flat = df.groupBy(*part).agg(*aggs)

    def rebuild(prefix: str, n: str, a: str) -> Column:
        fields = anchors[n][1]
        first = F.col(f"{prefix}{a}_{POS}")
        return F.when(first.isNotNull(), F.struct(*[F.col(f"{prefix}{a}_{k}").alias(k) for k in fields]))

    summary = flat.select(
        *part,
        *[rebuild("_cl_", n, a).alias(f"_cl_{a}") for n, a in tmp.items()],
        *[rebuild("_cf_", n, a).alias(f"_cf_{a}") for n, a in tmp.items()],
    )
    d = df.withColumns({tmp[n]: anchor_struct(e) for n, e in anchors.items()})
    cols = {}
    for a in tmp.values():
        cols[f"_pi_{a}"] = F.expr(f"lag({_q(a)}) IGNORE NULLS {_over(part, order)}")
        cols[f"_ni_{a}"] = F.expr(f"lead({_q(a)}) IGNORE NULLS {_over(part, order)}")
    d = d.withColumns(cols).drop(*tmp.values())
    across = summary.select(
        *part,
        *[F.expr(f"lag({_q('_cl_' + a)}) IGNORE NULLS {_over(key, [CHUNK])}").alias(f"_pc_{a}") for a in tmp.values()],
        *[F.expr(f"lead({_q('_cf_' + a)}) IGNORE NULLS {_over(key, [CHUNK])}").alias(f"_nc_{a}") for a in tmp.values()],
    )
    d = d.join(across, part, "left")
    out = {}
    for n, a in tmp.items():
        out[f"{n}_prev"] = F.coalesce(F.col(f"_pi_{a}"), F.col(f"_pc_{a}"))
        out[f"{n}_next"] = F.coalesce(F.col(f"_ni_{a}"), F.col(f"_nc_{a}"))
    drop = [c for a in tmp.values() for c in (f"_pi_{a}", f"_ni_{a}", f"_pc_{a}", f"_nc_{a}")]
    return d.withColumns(out).drop(*drop)


def previous_across_chunks(df: DataFrame, key: str, time_col: str, unit: str = "day") -> DataFrame:
    """Add ``_prev``: the previous ``time_col`` value of the same key (rows distinct per time)."""
    d = with_chunk(df, time_col, unit)
    w = Window.partitionBy(key, CHUNK).orderBy(time_col)
    d = d.withColumn("_prev_in", F.lag(time_col).over(w))
    last = d.groupBy(key, CHUNK).agg(F.max(time_col).alias("_last"))
    last = last.select(key, CHUNK, F.lag("_last").over(Window.partitionBy(key).orderBy(CHUNK)).alias("_prev_chunk"))
    return (
        d.join(last, [key, CHUNK], "left")
        .withColumn("_prev", F.coalesce("_prev_in", "_prev_chunk"))
        .drop("_prev_in", "_prev_chunk", CHUNK)
    )
