"""What each of several filters removes, in every order in which they can run.

Every text gets a mask with one bit per filter that it fails.  Spark counts the texts of each
mask and part of the table; with five filters that is at most 32 cells a part, however many
texts there are.  A filter's place in an order matters only through the set of filters before
it, so 32 states hold the answers for all 120 orders.  They are visited in Gray-code order:
each state switches one filter on or off, every cell counts its active failures, and a cell
whose count leaves or reaches zero is taken from or given back to the survivors.  A step of an
order is the difference of two states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.session import written
from stationkit.sources.readings import read_table

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
MARKUP = b"#$%&*|"


def text_failures(text: str) -> int:
    """Bits of the filters that a text fails by itself.

    A: under 200 words.  B: under half of its words are distinct.  C: over 2 % of its characters
    are capitals A-Z.  D: it holds a character of markup.  Words end at spaces and at the control
    characters from tab to carriage return, which is how bytes split.
    """
    data = text.encode()
    words = data.split()
    fails = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > 2 * len(text),
        len(data) > len(data.translate(None, MARKUP)),
    )
    return sum(failed << n for n, failed in enumerate(fails))


def _checked(texts: pd.Series) -> pd.DataFrame:
    texts = texts.fillna("")
    return pd.DataFrame({"fails": texts.map(text_failures), "text_key": texts.map(lambda t: hashlib.blake2b(t.encode(), digest_size=16).digest())})


def failure_cells(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts, good texts and toxic texts per ``part`` (the source, '' for NULL) and failure mask.

    Filter E fails texts that equal one with a smaller ``doc_id`` anywhere in the table.  NULL
    texts are empty.  Of rows that share text and smallest id none fails; rows without an id fail
    if any row with an id has their text.  Labels repeated for a document count if any has the mark.
    """
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.pandas_udf(_checked, "fails int, text_key binary")("text").alias("c"))
    rows = rows.select("doc_id", "part", "c.*").join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    rows = written(spark, rows, "filter-failures")
    counts = [F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    # Copies share all other bits, so only the first of each text is looked up; the rest are what remains.
    first = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    originals = rows.join(first, (rows.text_key == first.text_key) & rows.doc_id.eqNullSafe(first.doc_id), "left_semi")
    cell = ["part", "fails"]
    totals = rows.groupBy(*cell).agg(*counts)
    kept = originals.groupBy(*cell).agg(*counts)
    k = kept.select(*cell, *[F.col(c).alias(f"first_{c}") for c in ("n", "good", "toxic")])
    both = totals.join(k, cell, "left").na.fill(0)
    values = ("n", "good", "toxic")
    pair = F.array(
        F.struct("fails", *[F.col(f"first_{c}").alias(c) for c in values]),
        F.struct(F.col("fails").bitwiseOR(F.lit(COPY)).alias("fails"), *[(F.col(c) - F.col(f"first_{c}")).alias(c) for c in values]),
    )
    return both.select("part", F.explode(pair).alias("x")).select("part", "x.*").filter("n > 0")


def survivors_by_state(counts: np.ndarray, filters: int) -> np.ndarray:
    """Survivors for every set of active filters, from ``counts[mask]`` (one column per figure)."""
    masks = np.arange(1 << filters)
    failures = np.zeros(len(masks), np.int64)
    alive = counts.sum(axis=0)
    states = np.empty((len(masks), counts.shape[1]), np.int64)
    states[0] = alive
    active = 0
    for step in range(1, len(masks)):
        bit = (step & -step).bit_length() - 1
        active ^= 1 << bit
        cells = masks[masks >> bit & 1 == 1]
        if active >> bit & 1:
            alive = alive - counts[cells[failures[cells] == 0]].sum(axis=0)
            failures[cells] += 1
        else:
            failures[cells] -= 1
            alive = alive + counts[cells[failures[cells] == 0]].sum(axis=0)
        states[active] = alive
    return states


def audit_rows(counts: np.ndarray, names: str = FILTERS) -> pd.DataFrame:
    """One row per order of the filters and step, from ``counts[mask]`` of all, good and toxic texts."""
    states = survivors_by_state(counts, len(names))
    fails = [int(counts[np.arange(len(counts)) >> n & 1 == 1, 0].sum()) for n in range(len(names))]
    rows = []
    shapley = dict.fromkeys(range(len(names)), 0)
    for order in permutations(range(len(names))):
        active = 0
        for step, n in enumerate(order, 1):
            after = states[active | 1 << n]
            removed, good, toxic = (states[active] - after).tolist()
            shapley[n] += removed
            rows.append(("".join(names[i] for i in order), step, int(after[0]), removed, fails[n] - removed, int(counts[1 << n, 0]), good, toxic, n))
            active |= 1 << n
    out = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])
    return out.assign(shapley=out["shapley"].map(shapley))


def audit(cells: DataFrame) -> DataFrame:
    """All orders and steps for every part of :func:`failure_cells`; an empty table gives no rows."""
    schema = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, cell_list in zip(batch["part"], batch["cells"]):
                counts = np.zeros((1 << len(FILTERS), 3), np.int64)
                for c in cell_list:
                    counts[c["fails"]] = c["n"], c["good"], c["toxic"]
                rows = audit_rows(counts)
                rows.insert(0, "part", part)
                yield rows

    parts = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    return parts.mapInPandas(run, schema)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by source, with the labels that cover some of them."""
    cells = failure_cells(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return audit(cells)
