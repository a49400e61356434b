"""Text helpers: decoding file bytes, splitting lines and CSV fields, header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationkit.config import HEADER_ALIASES, JUNK_HEADER_PARTS, MISSING_TOKENS, UTC_HEADER

# One CSV field after a separator: a double-quoted field ("" escapes a quote) or
# anything up to the next comma.  Prefixing the line with a comma makes every
# match start at a separator, so empty fields are found without empty matches.
# Possessive repeats keep the matcher's stack flat, however long a field is.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def decoded_text(content: Column) -> Column:
    """Bytes as text: UTF-8 when the bytes are valid UTF-8, else Latin-1.  A leading
    byte-order mark is removed."""
    raw = content.cast("string")
    text = F.when(F.is_valid_utf8(raw), raw).otherwise(F.decode(content, "ISO-8859-1"))
    return F.regexp_replace(text, "^\ufeff", "")


def encoding_name(content: Column) -> Column:
    return F.when(F.is_valid_utf8(content.cast("string")), F.lit("utf-8")).otherwise(F.lit("latin-1"))


def text_lines(text: Column) -> Column:
    """Lines of a text, without their line ends (LF or CRLF)."""
    return F.transform(F.split(text, "\n", -1), lambda ln: F.regexp_replace(ln, "\r$", ""))


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line, comma separated with double-quote quoting, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'^".*"$') & (F.length(f) >= 2),
            F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def is_missing(cell: Column) -> Column:
    """NULL, empty, or a missing-value token such as NaN or N/A."""
    return cell.isNull() | (cell == "") | cell.isin(*MISSING_TOKENS)


def to_number(cell: Column) -> Column:
    """A cell as a double; missing, ERROR and non-numeric text give NULL."""
    return F.when(cell.rlike(NUMBER_PATTERN), F.trim(cell).try_cast("double"))


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def cut_header(name: Column) -> Column:
    """Header text before the first '(' or '_', trimmed; the UTC timestamp header
    keeps its full name."""
    n = strip_ws(name)
    return F.when(n == UTC_HEADER, n).otherwise(strip_ws(F.regexp_extract(n, r"^[^(_]*", 0)))


def title_case(s: Column) -> Column:
    """Each letter after a non-letter upper case, every other letter lower case."""
    chars = F.split(s, "", -1)
    return F.array_join(
        F.transform(
            chars,
            lambda ch, i: F.when(
                F.coalesce(F.get(chars, i - 1).rlike(r"\p{L}"), F.lit(False)), F.lower(ch)
            ).otherwise(F.upper(ch)),
        ),
        "",
    )


def canonical_header(cut: Column) -> Column:
    """Canonical column name of a cut header: the UTC timestamp header as it is, Dew for
    any dew header, then the alias table, otherwise title case."""
    low = F.lower(cut)
    alias = F.element_at(F.create_map(*[F.lit(x) for kv in HEADER_ALIASES.items() for x in kv]), low)
    return F.when(cut == UTC_HEADER, cut).when(low.contains("dew"), F.lit("Dew")).otherwise(F.coalesce(alias, title_case(cut)))


def is_junk_header(cut: Column) -> Column:
    low = F.lower(cut)
    cond = F.lit(False)
    for part in JUNK_HEADER_PARTS:
        cond = cond | low.contains(part)
    return cond


def snake_name(canonical: Column) -> Column:
    """Observation column name: lower case, spaces as underscores."""
    return F.replace(F.lower(canonical), F.lit(" "), F.lit("_"))


def explode_carrying(df, items: str, alias: str, keep: list[str], per_row: dict[str, Column]):
    """Explode array column ``items`` into rows named ``alias``, carrying values
    computed once per input row (``per_row``) to every output row.

    The per-row values travel inside the generator's input, so the optimizer
    cannot move them above the explode, where they would be re-evaluated for
    every output row (a per-file statistic would then cost lines squared).
    """
    meta = F.struct(*[v.alias(k) for k, v in per_row.items()])
    zipped = F.arrays_zip(F.col(items).alias("item"), F.array_repeat(meta, F.size(items)).alias("meta"))
    out = df.select(*keep, F.explode(zipped).alias("_z"))
    return out.select(*keep, F.col("_z.item").alias(alias), *[F.col(f"_z.meta.{k}").alias(k) for k in per_row])
