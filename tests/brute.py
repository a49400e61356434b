"""Straightforward single-process versions of the series jobs, row by row, used
only to check the Spark jobs on small inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

M = ["temperature", "rh", "dew", "rain", "wind_direction", "wind_speed", "wind_gust_speed"]
CARRY = {"temperature", "dew", "rh", "wind_speed"}
BOUNDS = {"temperature": (-40, 40), "dew": (-100, 100), "rh": (0, 100)}


def magnus(t, d):
    if t is None or d is None or np.isnan(t) or np.isnan(d) or 243.04 + d == 0 or 243.04 + t == 0:
        return np.nan
    x = 100 * math.exp(17.625 * d / (243.04 + d)) / math.exp(17.625 * t / (243.04 + t))
    return min(max(x, 0.0), 100.0)


def _t1(v, secs, ok):
    out = v.copy()
    if not ok:
        return out
    n = len(v)
    for i in range(n):
        if not np.isnan(v[i]):
            continue
        p = next((j for j in range(i - 1, -1, -1) if not np.isnan(v[j])), None)
        q = next((j for j in range(i + 1, n) if not np.isnan(v[j])), None)
        near = (p is not None and i - p <= 3) or (q is not None and q - i <= 3)
        if not near:
            continue
        if p is not None and q is not None:
            out[i] = v[q] if secs[q] == secs[p] else v[p] + (v[q] - v[p]) * (secs[i] - secs[p]) / (secs[q] - secs[p])
        else:
            out[i] = v[p] if p is not None else v[q]
    return out


def _t2(v1, ok):
    out = v1.copy()
    if not ok:
        return out
    n = len(v1)
    for i in range(n):
        if not np.isnan(v1[i]):
            continue
        p = next((j for j in range(i - 1, -1, -1) if not np.isnan(v1[j])), None)
        q = next((j for j in range(i + 1, n) if not np.isnan(v1[j])), None)
        if p is not None and i - p <= 6:
            out[i] = v1[p]
        elif q is not None and q - i <= 3:
            out[i] = v1[q]
    return out


def stages(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per timed row: input, t1, t2, t3 for every measure, plus the gate."""
    parts = []
    timed = pdf[pdf["datetime_utc"].notna()]
    for _, g in timed.groupby("station", sort=False):
        g = g.sort_values(["datetime_utc", "reading_id"]).copy()
        secs = (g["datetime_utc"].astype("int64") // 1000).to_numpy().astype(float)
        n = len(g)
        for m in M:
            v = g[m].to_numpy(dtype=float)
            ok = np.isnan(v).sum() * 100 < 25 * n
            g[f"_ok_{m}"] = ok
            g[f"{m}__t1"] = _t1(v, secs, ok)
            g[f"{m}__t2"] = _t2(g[f"{m}__t1"].to_numpy(), ok) if m in CARRY else g[f"{m}__t1"]
        for m in M:
            t2 = g[f"{m}__t2"].to_numpy(dtype=float).copy()
            ok = g[f"_ok_{m}"].iloc[0]
            if ok:
                for i in range(n):
                    if np.isnan(t2[i]):
                        if m == "rain":
                            t2[i] = 0.0
                        elif m == "wind_gust_speed":
                            t2[i] = g["wind_speed__t2"].iloc[i]
                        elif m == "rh":
                            t2[i] = magnus(g["temperature__t2"].iloc[i], g["dew__t2"].iloc[i])
            g[f"{m}__t3"] = t2
        parts.append(g)
    return pd.concat(parts) if parts else timed


def impute(pdf: pd.DataFrame) -> pd.DataFrame:
    flagged = [m for m in M if pdf[m].isna().any()]
    s = stages(pdf)
    un = pdf[pdf["datetime_utc"].isna()].copy()
    for m in M:
        for k in ("t1", "t2", "t3"):
            un[f"{m}__{k}"] = un[m]
    d = pd.concat([s, un])
    out = d[["reading_id", "station", "datetime_utc"]].copy()
    for m in M:
        t3 = d[f"{m}__t3"].astype(float)
        fin = t3.copy()
        if m in flagged and m in BOUNDS:
            lo, hi = BOUNDS[m]
            fin = t3.clip(lo, hi) if m == "rh" else t3.where((t3 >= lo) & (t3 <= hi))
        out[m] = fin
        if m in flagged:
            inp, t1, t2 = d[m], d[f"{m}__t1"], d[f"{m}__t2"]
            flag = np.where(
                inp.notna(), 0,
                np.where((m == "dew") & t3.notna() & fin.isna(), 0,
                         np.where(t2.isna() & t3.notna(), 3,
                                  np.where((m in CARRY) & t1.isna(), 2, 1))))
            out[f"{m}_imputed"] = flag.astype("int64")
    return out
