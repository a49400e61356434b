"""Schema steps for open observation tables: duplicate names, named drops, key
order, sentinels, numeric coercion, zero-variance columns and type narrowing."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType, StringType

from stationkit.config import DROPPED_NAMED_COLUMNS, ERROR_SENTINEL, MEASURES
from stationkit.functions.text import to_number

KEYS = ("datetime_utc", "station")
#: What tells an observation apart and where it came from; everything else is a cell.
OBSERVATION_KEYS = (*KEYS, "source", "source_id", "line_no")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def coalesce_duplicate_columns(df: DataFrame) -> DataFrame:
    """Merge columns sharing a name (any case): first non-NULL value from the left.
    Columns are addressed by position, so duplicates are never ambiguous."""
    names = df.columns
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    groups: dict[str, list[int]] = {}
    for i, n in enumerate(names):
        groups.setdefault(n.lower(), []).append(i)
    cols = []
    for idxs in groups.values():
        c = F.coalesce(*[F.col(f"_c{i}") for i in idxs]) if len(idxs) > 1 else F.col(f"_c{idxs[0]}")
        cols.append(c.alias(names[idxs[0]]))
    return positional.select(*cols)


def drop_named_columns(df: DataFrame, names: Sequence[str] = DROPPED_NAMED_COLUMNS) -> DataFrame:
    """Drop columns by exact name (water-logger and derived channels by default)."""
    drop = set(names)
    return df.select(*[F.col(_q(c)) for c in df.columns if c not in drop])


def keys_first(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Move the key columns to the front; the others keep their order."""
    front = [k for k in keys if k in df.columns]
    return df.select(*[F.col(_q(c)) for c in front + [c for c in df.columns if c not in front]])


def measure_columns(df: DataFrame, keys: Sequence[str] = (*KEYS, "reading_id", "received_at"), numeric_only: bool = False) -> list[str]:
    """Measure columns: everything except keys and ``*_imputed`` flags (numeric only on request)."""
    out = []
    for f in df.schema.fields:
        if f.name in keys or f.name.endswith("_imputed"):
            continue
        if numeric_only and not isinstance(f.dataType, NumericType):
            continue
        out.append(f.name)
    return out


def null_sentinels(df: DataFrame, sentinel: str = ERROR_SENTINEL) -> tuple[DataFrame, DataFrame]:
    """Text cells equal to the sentinel become NULL.  Also returns one row counting
    the sentinels per column, as cleaning reports them."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in KEYS]
    counts = df.agg(*[F.count_if(F.col(_q(c)) == sentinel).alias(c) for c in text]) if text else df.limit(0)
    out = df.withColumns({c: F.when(F.col(_q(c)) != sentinel, F.col(_q(c))) for c in text}) if text else df
    return out, counts


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Text measures to doubles; anything that is not a plain number becomes NULL."""
    return df.withColumns({c: to_number(F.col(_q(c))) for c in columns})


def drop_zero_variance(df: DataFrame, keep: Sequence[str] = (*KEYS, "reading_id")) -> DataFrame:
    """Drop columns that are all NULL or hold one distinct non-NULL value (keys are
    protected).  One aggregate row (min and max per column) is collected."""
    cand = [c for c in df.columns if c not in keep]
    if not cand:
        return df
    row = df.agg(*[(F.min(_q(c)) < F.max(_q(c))).alias(f"_{i}") for i, c in enumerate(cand)]).first()
    varying = {c for i, c in enumerate(cand) if row[f"_{i}"]}
    return df.select(*[F.col(_q(c)) for c in df.columns if c not in cand or c in varying])


def narrow_types(df: DataFrame) -> DataFrame:
    """Cast integer columns to the smallest integer type holding their range and
    doubles to float, for compact output files.  One aggregate row is collected."""
    ints = [f.name for f in df.schema.fields if isinstance(f.dataType, IntegralType)]
    casts = {f.name: F.col(_q(f.name)).cast(FloatType()) for f in df.schema.fields if isinstance(f.dataType, DoubleType)}
    if ints:
        row = df.agg(*[F.min(_q(c)).alias(f"lo{i}") for i, c in enumerate(ints)], *[F.max(_q(c)).alias(f"hi{i}") for i, c in enumerate(ints)]).first()
        for i, c in enumerate(ints):
            lo, hi = row[f"lo{i}"], row[f"hi{i}"]
            if lo is None:
                continue
            for t, bound in (("tinyint", 2**7), ("smallint", 2**15), ("int", 2**31)):
                if -bound <= lo and hi < bound:
                    casts[c] = F.col(_q(c)).cast(t)
                    break
    return df.withColumns(casts)


def column_name(header: str) -> str:
    """The name of a table column for a header: lower case, one underscore between words."""
    return re.sub(r"\W+", "_", header.lower()).strip("_") or "unnamed"


def clean_observations(
    df: DataFrame, measures: Sequence[str] = MEASURES, keys: Sequence[str] = OBSERVATION_KEYS
) -> tuple[DataFrame, dict[str, int]]:
    """Clean an open table of text cells and settle its schema from the data.

    Columns of equal names are merged, named channels dropped, and so are rows without any
    cell and columns with under two distinct values.  Then the ERROR sentinel becomes NULL;
    until then it counts as a value, so a row of errors stays.  ``measures`` become numbers,
    whatever else they hold NULL.  Any other column becomes numbers if it holds nothing else,
    so sensors that nobody listed come out as measures too.

    Also returns how many ERROR cells became NULL per column.  The columns' types, variance and
    errors come from one pass over the rows, which brings one row to the driver.
    """
    d = drop_named_columns(coalesce_duplicate_columns(df), [*DROPPED_NAMED_COLUMNS, *map(column_name, DROPPED_NAMED_COLUMNS)])
    cells = [c for c in d.columns if c not in keys]
    if not cells:
        return keys_first(d.limit(0)), {}
    d = d.filter(F.coalesce(*[F.col(_q(c)) for c in cells]).isNotNull())

    def facts(c: str) -> F.col:
        v = F.col(_q(c))
        error = v == ERROR_SENTINEL
        numbers = F.coalesce(F.bool_and(F.when(~error, to_number(v).isNotNull())), F.lit(False))
        return F.struct((F.min(v) < F.max(v)).alias("varies"), numbers.alias("numbers"), F.count_if(error).alias("errors"))

    found = d.agg(*[facts(c).alias(f"_{i}") for i, c in enumerate(cells)]).first()
    known = {c: found[i] for i, c in enumerate(cells) if found[i].varies}
    others = sorted((c for c in known if c not in measures), key=lambda c: not known[c].numbers)
    order = [m for m in measures if m in known] + others

    def value(c: str) -> F.col:
        v = F.col(_q(c))
        return to_number(v) if c in measures or known[c].numbers else F.when(v != ERROR_SENTINEL, v)

    front = [c for c in keys if c in d.columns]
    return d.select(*front, *[value(c).alias(c) for c in order]), {c: known[c].errors for c in order}
