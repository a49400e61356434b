"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """Floating NaN becomes NULL; Spark would otherwise order NaN above every number."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def round2(c: Column | str) -> Column:
    """Round to 2 decimals the way the cleaning reports do.

    ``v*100`` is first rounded to 6 decimals (removing summation noise), then to
    an integer with halves to even, then divided by 100; adding 0.0 turns -0 into 0.
    Plain ``round`` rounds halves up and ``bround`` works on the decimal value, so
    neither gives the same result on ties.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(F.round(c * F.lit(100.0), 6)) / F.lit(100.0) + F.lit(0.0)


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Clip into [lo, hi]; NULL stays NULL (``least``/``greatest`` would skip it)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)
