"""Fill the gaps of ordered series from the values around them, a stretch of a series at a time.

A series can be long, so it is cut at time chunks, and tasks work through whole chunks.  What a
chunk needs from the rest of its series fits one row, its surroundings: for each measure the
nearest value before and after the chunk, and the times of the few rows next to it.  One pass
finds what each chunk has at its ends, and a second one fills the gaps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructType

from stationkit.operators.series import CHUNK, with_chunk

AROUND = "_around"


def _whole_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted ``batches`` in tables that end where a chunk of a station ends."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        if not b.num_rows:
            continue
        last, cut = held[-1].slice(held[-1].num_rows - 1) if held else b.slice(0, 1), np.zeros(b.num_rows, bool)
        for c in ("station", CHUNK):
            x = pa.chunked_array([last[c], b[c]]).combine_chunks()
            cut |= pc.not_equal(x[1:], x[:-1]).to_numpy(zero_copy_only=False)
        if cut.any():
            at = int(np.flatnonzero(cut)[-1])
            yield pa.Table.from_batches([*held, b.slice(0, at)]).combine_chunks()
            held = []
            b = b.slice(at)
        held.append(b)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _numbers(t: pa.Table, name: str) -> np.ndarray:
    """A column as doubles, NaN for NULL."""
    return pc.cast(t[name], pa.float64(), safe=False).to_numpy()


def _times(t: pa.Table, name: str) -> np.ndarray:
    """Microseconds since 1970, NaN for NULL."""
    return pc.cast(pc.cast(t[name], pa.int64()), pa.float64(), safe=False).to_numpy()


def _chunk_ends(d: DataFrame, order: Sequence[str], measures: Sequence[str], back: int, ahead: int) -> DataFrame:
    """One row per station and chunk: ``rows``, the times of its first ``ahead`` rows (``head``) and
    last ``back`` rows (``tail``, latest first), and for each measure the first and last value as
    (rows from that end, time, value), NaN if it has none."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _whole_chunks(batches):
            new = np.zeros(len(t), bool)
            new[0] = True
            for c in ("station", CHUNK):
                x = t[c].combine_chunks()
                new[1:] |= pc.not_equal(x[1:], x[:-1]).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(new)
            stops = np.append(starts[1:], len(t))
            time = _times(t, order[0])
            head = [np.where(starts + k < stops, time[np.minimum(starts + k, len(t) - 1)], np.nan) for k in range(ahead)]
            tail = [np.where(stops - 1 - k >= starts, time[np.maximum(stops - 1 - k, 0)], np.nan) for k in range(back)]
            first, last = [], []
            for m in measures:
                v = _numbers(t, m)
                has, at = ~np.isnan(v), np.arange(len(t))
                low = np.minimum.reduceat(np.where(has, at, len(t)), starts)
                high = np.maximum.reduceat(np.where(has, at, -1), starts)
                some = high >= 0
                first += [np.where(some, x, np.nan) for x in (low - starts + 1, time[low * some], v[low * some])]
                last += [np.where(some, x, np.nan) for x in (stops - 1 - high, time[high * some], v[high * some])]
            yield pa.RecordBatch.from_arrays(
                [t["station"].combine_chunks().take(pa.array(starts)), t[CHUNK].combine_chunks().take(pa.array(starts)), pa.array(stops - starts)]
                + [pa.array(list(np.stack(x, axis=1)), pa.list_(pa.float64())) for x in (head, tail, first, last)],
                names=["station", CHUNK, "rows", "head", "tail", "first", "last"],
            )

    schema = f"station string, {CHUNK} timestamp, rows bigint, head array<double>, tail array<double>, first array<double>, last array<double>"
    narrow = d.select("station", CHUNK, *order, *measures).repartition("station", CHUNK)
    return narrow.sortWithinPartitions("station", CHUNK, *order).mapInArrow(ends, schema)


def _surroundings(ends: DataFrame, n_measures: int, back: int, ahead: int) -> DataFrame:
    """Per station and chunk, one array: times of the ``back`` rows before it (latest first) and of
    the ``ahead`` rows after it, then the nearest values before and after, as in
    :func:`_chunk_ends`.  Rows are counted from the chunk's border."""

    def passed(rows: np.ndarray, times: list, values: list, keep: int) -> list[np.ndarray]:
        near, found, out = np.full(keep, np.nan), np.full((n_measures, 3), np.nan), []
        for n, t, v in zip(rows, times, values):
            out.append((near, found))
            own = np.reshape(v, (n_measures, 3))
            farther = found + [n, 0, 0]
            found = np.where(np.isnan(own[:, :1]), farther, own)
            near = np.concatenate([t[: min(n, keep)], near])[:keep]
        return out

    def around(chunks: pd.DataFrame) -> pd.DataFrame:
        c = chunks.sort_values(CHUNK)
        before = passed(c["rows"].to_numpy(), list(c["tail"]), list(c["last"]), back)
        after = passed(c["rows"].to_numpy()[::-1], list(c["head"])[::-1], list(c["first"])[::-1], ahead)[::-1]
        rows = [np.concatenate([b[0], a[0], b[1].ravel(), a[1].ravel()]) for b, a in zip(before, after)]
        return pd.DataFrame({"station": c["station"], CHUNK: c[CHUNK], AROUND: rows})

    return ends.groupBy("station").applyInPandas(around, f"station string, {CHUNK} timestamp, {AROUND} array<double>")


def with_gap_values(
    series: DataFrame,
    gate: DataFrame,
    order: Sequence[str],
    measures: Sequence[str],
    carried: Sequence[str],
    *,
    limit: int,
    forward: int,
    backward: int,
    unit: str,
) -> DataFrame:
    """Add ``<m>__t1``, each measure interpolated over time within ``limit`` rows of a value, and for
    the ``carried`` ones ``<m>__t2``, where the interpolated values go on for ``forward`` rows, or
    back for ``backward`` rows.  ``gate`` holds ``_ok_<m>`` per station, which is added as well:
    only measures that pass are filled."""
    d = with_chunk(series.filter("station is not null"), order[0], unit)
    oks = [f"_ok_{m}" for m in measures]
    around = _surroundings(_chunk_ends(d, order, measures, forward, backward), len(measures), forward, backward)
    passes = gate.select("station", F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in oks]).alias("_pass"))
    none = F.array(*[F.lit(0.0)] * len(measures))
    around = around.join(passes, "station", "left").select("station", CHUNK, F.concat(AROUND, F.coalesce("_pass", none)).alias(AROUND))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _whole_chunks(batches):
            # A chunk begins with its surroundings, which stand for a row before its first one.
            border = pc.greater(pc.list_value_length(t[AROUND]), 0).to_numpy()
            starts = np.flatnonzero(border)
            known = t[AROUND].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(starts), -1)
            near_before, near_after, before, after, ok = np.split(
                known, np.cumsum([forward, backward, 3 * len(measures), 3 * len(measures)]), axis=1
            )
            size, at = np.append(starts[1:], len(t)) - starts - 1, np.arange(len(t))
            chunk = np.cumsum(border) - 1
            time, new = _times(t, order[0]), {}
            for j, m in enumerate(measures):
                v = _numbers(t, m)
                gap = np.isnan(v)
                rows = np.flatnonzero(gap & ~border & (ok[chunk, j] > 0))
                stop = ~gap | border
                c, place = chunk[rows], rows - starts[chunk[rows]]
                p = np.maximum.accumulate(np.where(stop, at, 0))[rows]
                n = np.append(np.minimum.accumulate(np.where(stop, at, len(t))[::-1])[::-1], len(t))[rows]
                own_p, own_n = ~border[p], ~np.append(border, True)[n]
                n = np.minimum(n, len(t) - 1)
                far_p, far_n = before[c, 3 * j : 3 * j + 3].T, after[c, 3 * j : 3 * j + 3].T
                back, p_time, p_value = np.where(own_p, (rows - p, time[p], v[p]), (place + far_p[0], *far_p[1:]))
                ahead, n_time, n_value = np.where(own_n, (n - rows, time[n], v[n]), (size[c] - place + far_n[0], *far_n[1:]))

                def value_at(when: np.ndarray, of: np.ndarray) -> np.ndarray:
                    pt, pv, nt, nv = p_time[of], p_value[of], n_time[of], n_value[of]
                    with np.errstate(divide="ignore", invalid="ignore"):
                        between = np.where(nt == pt, nv, pv + (nv - pv) * (when - pt) / (nt - pt))
                    return np.where(np.isnan(back[of]), nv, np.where(np.isnan(ahead[of]), pv, between))

                out = v.copy()
                near = (back <= limit) | (ahead <= limit)
                out[rows[near]] = value_at(time[rows[near]], near)
                new[f"{m}__t1"] = pa.array(out, from_pandas=True)
                new[f"_ok_{m}"] = pa.array(ok[chunk, j] > 0)
                if m not in carried:
                    continue
                # The nearest interpolated value lies ``limit`` rows inside the gap.
                out = out.copy()
                on = ~near & (back <= limit + forward)
                k = (back[on] - limit).astype(int)
                inside = place[on] > k
                when = np.where(inside, time[np.maximum(rows[on] - k, 0)], near_before[c[on], np.where(inside, 0, k - place[on])])
                out[rows[on]] = value_at(when, on)
                on = ~near & ~on & (ahead <= limit + backward)
                k = (ahead[on] - limit).astype(int)
                past = place[on] + k - size[c[on]] - 1
                when = np.where(past < 0, time[np.minimum(rows[on] + k, len(t) - 1)], near_after[c[on], np.maximum(past, 0)])
                out[rows[on]] = value_at(when, on)
                new[f"{m}__t2"] = pa.array(out, from_pandas=True)
            for name in added:
                t = t.append_column(name, new[name])
            yield from t.drop_columns([AROUND, CHUNK]).filter(pa.array(~border)).combine_chunks().to_batches()

    added = [f"{m}__t1" for m in measures] + [f"{m}__t2" for m in measures if m in carried] + oks
    rows = d.unionByName(around, allowMissingColumns=True).repartition("station", CHUNK)
    rows = rows.sortWithinPartitions("station", CHUNK, F.col(AROUND).isNull(), *order)
    # Empty, not NULL: on the way to Arrow, a row goes through all NULL arrays in front of it.
    rows = rows.withColumn(AROUND, F.coalesce(AROUND, F.array().cast("array<double>")))
    schema = StructType([f for f in rows.schema if f.name not in (AROUND, CHUNK)])
    for name in added:
        schema = schema.add(name, BooleanType() if name in oks else DoubleType())
    return rows.mapInArrow(fill, schema)
