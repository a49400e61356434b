"""Near-duplicate documents by SimHash fingerprints, found with a ring of segments.

A 64-bit fingerprint is split into ``k + 1`` segments set in a ring, ``k`` being the
largest allowed number of differing bits.  Two fingerprints within ``k`` bits always
have a segment from which every chain of ``l`` consecutive segments differs in at most
``l - 1`` bits: if every start broke its budget somewhere, the whole ring would hold
more than ``k`` differing bits.  The first two lengths of that chain make an exact join
key (one segment equal, the next with at most one flipped bit), the others filter the
joined pairs, and only what is left gets the full bit count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.operators.components import connected_components
from stationkit.session import written
from stationkit.sources.readings import read_table

BITS = 64


def text_fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    A bit is set if it is set in over half of the XXH64 hashes of the word shingles,
    repeats included.  A text with fewer words than a shingle is one shingle; one
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, n)
    # Bits are counted in blocks, so a very long text needs little memory.
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 65536):
        block = hashes[i : i + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """Column of SimHash fingerprints (bigint) of a text column; NULL text counts as empty."""

    @F.pandas_udf("bigint")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return prints(text)


def _segments(k: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the ``k + 1`` segments of a fingerprint."""
    cuts = [BITS * i // (k + 1) for i in range(k + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _chunk(fp: Column, segment: tuple[int, int]) -> Column:
    low, width = segment
    return F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << width) - 1))


def linked_fingerprints(prints: DataFrame, k: int = 4) -> DataFrame:
    """Pairs ``(src, dst)`` of ids whose fingerprints differ in 1 to ``k`` bits.

    ``prints`` has one row (``id``, ``fp``) per distinct fingerprint.  Each is indexed
    once per segment and looked up with each possible flip in the following segment.
    Only flips from 0 to 1 are looked up, so a pair meets once per segment that starts
    a chain within budget.
    """
    if not 2 <= k <= 30:
        raise ValueError("between 2 and 30 differing bits can be searched for")
    segs = _segments(k)
    ring = len(segs)
    fp = F.col("fp")

    def key(i: int, flip: int = 0) -> Column:
        nxt = segs[(i + 1) % ring]
        second = _chunk(fp, nxt).bitwiseOR(F.lit(flip))
        return F.shiftleft(F.shiftleft(_chunk(fp, segs[i]), nxt[1]).bitwiseOR(second), 5).bitwiseOR(F.lit(i))

    keys, probes = [], []
    for i in range(ring):
        nxt = segs[(i + 1) % ring]
        keys.append(key(i))
        probes.append(key(i))
        for b in range(nxt[1]):
            free = _chunk(fp, (nxt[0] + b, 1)) == 0
            probes.append(F.when(free, key(i, 1 << b)))
    index = prints.select(F.col("id").alias("dst"), F.col("fp").alias("fp_b"), F.explode(F.array(*keys)).alias("key"))
    probe = prints.select(F.col("id").alias("src"), F.col("fp").alias("fp_a"), F.explode(F.array_compact(F.array(*probes))).alias("key"))

    diff = F.col("fp_a").bitwiseXOR(F.col("fp_b"))
    start = F.col("key").bitwiseAND(F.lit(31))
    chains = F.lit(False)
    for i in range(ring):
        within = start == i
        total = F.lit(0)
        for length in range(ring):
            total = total + F.bit_count(_chunk(diff, segs[(i + length) % ring]))
            if length >= 2:
                within = within & (total <= length)
        chains = chains | within
    # Without a flip both sides look each other up; the order of the prints keeps one.
    same_second = F.lit(False)
    for i in range(ring):
        same_second = same_second | ((start == i) & (_chunk(diff, segs[(i + 1) % ring]) == 0))
    once = ~same_second | (F.col("fp_a") < F.col("fp_b"))
    pairs = probe.join(index, "key").filter((F.col("fp_a") != F.col("fp_b")) & once & chains)
    return pairs.filter(F.bit_count(diff) <= k).select("src", "dst")


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fp`` (bigint) and ``component_id``, the
    smallest id reachable through fingerprints that differ in at most ``max_bits`` bits.

    Documents with equal fingerprints form one class, so a group of copies of any size
    is one vertex of the graph.  Repeated rows stay repeated.  Empty and NULL texts
    have fingerprint 0 and are linked like any other.  A row without an id gets the
    component of its fingerprint's class, NULL if no row of the class has an id.
    """
    own = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp"))
    own = written(spark, own, "fingerprints")
    classes = own.filter("id is not null").groupBy("fp").agg(F.min("id").alias("id"))
    groups = connected_components(spark, linked_fingerprints(classes, max_bits))
    named = classes.join(groups, classes.id == groups.vertex, "left").select(
        F.col("fp").alias("class_fp"), F.coalesce("component", "id").alias("component_id")
    )
    return own.join(named, own.fp == named.class_fp, "left").select(F.col("id").alias(id_col), "fp", "component_id")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark, read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(spark: SparkSession, docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ...) with one row of each near-duplicate group: the
    one with the smallest ``doc_id``.  Rows without a ``doc_id`` are kept as they are, and of rows
    that share one only those with the same fingerprint replace each other.
    """
    groups = written(spark, near_duplicate_groups(spark, docs, shingle=shingle, max_bits=max_bits), "groups")
    heads = groups.filter("doc_id = component_id").groupBy("doc_id").count()
    single = docs.join(heads.filter("count = 1").select("doc_id"), "doc_id", "left_semi")
    # Only ids that occur more than once go through a shuffle of whole rows.
    repeated = docs.join(heads.filter("count > 1").select("doc_id"), "doc_id", "left_semi")
    rows = repeated.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", fingerprint(F.col("text"), shingle).alias("fp"))
    repeated = rows.dropDuplicates(["doc_id", "fp"]).select("row.*")
    return single.unionByName(repeated).unionByName(docs.filter("doc_id is null"))
