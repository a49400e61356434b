"""Near-duplicate embeddings from randomly rotated binary codes.

Every vector is scaled to length 1, rotated at random and reduced to the signs of its
coordinates plus one stored number, the length of the rotated vector's projection on its
own signs.  Dividing a product with the signs by that number estimates the cosine without
bias, and the number also bounds the estimate's error.  Only pairs whose upper bound
reaches the threshold are compared again, exactly and in double precision.

Pairs meet in buckets: the signs of further random directions, in as many tables as the
wanted recall needs at the threshold itself (closer pairs are found more surely).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationkit.operators.components import connected_components
from stationkit.session import written
from stationkit.sources.readings import read_table

#: Vectors that a bucket holds on average, and the most that one side of a comparison holds.
BUCKET_SIZE = 512
BLOCK_SIZE = 2048


@lru_cache(maxsize=8)
def rotation(dims: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng([seed, dims]).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def table_plan(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """(bits per bucket key, tables): keys grow with the number of vectors so that buckets
    don't, and tables follow from the chance that a pair at the threshold shares a key."""
    bits = max(1, round(math.log2(max(2, vectors) / BUCKET_SIZE)))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same)))


def bucket_keys(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Bucket of every vector (rows of ``unit``) in every table."""
    dims = unit.shape[1]
    turns = -(-bits * tables // dims)
    signs = np.hstack([unit @ rotation(dims, 1 + t).T > 0 for t in range(turns)])[:, : bits * tables]
    return signs.reshape(-1, tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def binary_codes(unit: np.ndarray, code_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rotated vectors, their signs / sqrt(bits), correction factors).

    Vectors shorter than ``code_bits`` are padded with zeros first: more bits, tighter bounds.
    """
    bits = max(code_bits, unit.shape[1])
    turned = unit @ rotation(bits, 0)[:, : unit.shape[1]].T
    signs = np.where(turned > 0, 1.0, -1.0) / math.sqrt(bits)
    return turned, signs, np.einsum("ij,ij->i", turned, signs)


def close_pairs(
    x: np.ndarray, y: np.ndarray, threshold: float, code_bits: int = 128, confidence: float = 4.0
) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of unit vectors with cosine at or over ``threshold``.

    The estimate errs by ``sqrt((1 - f^2) / f^2 / (bits - 1))`` times a number that is
    spread about like a normal one; ``confidence`` is how many such units the bound allows.
    """
    turned, _, _ = binary_codes(x, code_bits)
    _, signs, factor = binary_codes(y, code_bits)
    slack = confidence * np.sqrt((1 - np.minimum(factor, 1) ** 2) / (signs.shape[1] - 1)) / factor
    estimate = (turned.astype(np.float32) @ signs.astype(np.float32).T) / factor.astype(np.float32)
    i, j = np.nonzero(estimate + slack.astype(np.float32) >= threshold)
    sure = np.zeros(len(i), bool)
    for a in range(0, len(i), 1 << 16):
        s = slice(a, a + (1 << 16))
        sure[s] = np.einsum("ij,ij->i", x[i[s]], y[j[s]]) >= threshold
    return i[sure], j[sure]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    # Dividing by the largest component first keeps very small and very large vectors exact.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _cell_links(ids: np.ndarray, size: np.ndarray, side: np.ndarray, split: bool, table: int, keys: np.ndarray, x: np.ndarray, threshold: float):
    """Links within one cell: (id, linked vectors, smallest linked id in the cell) per vector."""
    a, b = (np.nonzero(side == 0)[0], np.nonzero(side == 1)[0]) if split else (np.arange(len(ids)),) * 2
    if not len(a) or not len(b):
        return None
    i, j = close_pairs(x[a], x[b], threshold)
    i, j = a[i], b[j]
    new = np.ones(len(i), bool) if split else i < j
    for t in range(table):  # a pair counts in the first table where it shares a bucket
        new &= keys[i, t] != keys[j, t]
    i, j = i[new], j[new]
    if not len(i):
        return None
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, i, size[j])
    np.add.at(links, j, size[i])
    root = ids.copy()
    while True:  # the smallest id travels along the links
        last = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        if (root == last).all():
            break
    hit = links > 0
    return pa.record_batch([pa.array(ids[hit]), pa.array(links[hit]), pa.array(root[hit])], ["src", "links", "dst"])


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def cell() -> Iterator[pa.RecordBatch]:
            t = pa.Table.from_batches(held).combine_chunks()
            if t.num_rows > 1:
                c = {n: t[n].combine_chunks() if t[n].num_chunks != 1 else t[n].chunk(0) for n in t.column_names}
                x = _unit(_matrix(c["embedding"]))
                n = {k: c[k].to_numpy(zero_copy_only=False) for k in ("id", "copies", "side", "split", "tab")}
                out = _cell_links(n["id"], n["copies"], n["side"], bool(n["split"][0]), int(n["tab"][0]), _matrix(c["keys"]).astype(np.int64), x, threshold)
                if out is not None:
                    yield out

        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch.column(batch.schema.get_field_index("cell")).to_numpy(zero_copy_only=False)
            cuts = np.concatenate(([0], np.nonzero(cells[1:] != cells[:-1])[0] + 1, [len(cells)]))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if held and cells[a] != last:
                    yield from cell()
                    held.clear()
                held.append(batch.slice(a, b - a))
                last = cells[a]
        if held:
            yield from cell()

    return run


def near_duplicate_vectors(
    spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9, recall: float = 0.999
) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` (other vectors at or over the
    cosine ``threshold``) and ``component_id`` (smallest id reachable by links).

    Equal vectors are one class and are compared once.  A bucket with more vectors than a
    comparison may hold is dealt into blocks, and each pair of blocks is a cell of its own,
    so no task holds a whole hot bucket; tasks return counts and one link per vector, never
    all pairs.  Vectors that are NULL, empty or all zero, or that hold NULL or non-finite
    components, link with nothing, nor do rows without an id, and vectors of different
    lengths don't link.  Repeated rows are separate vectors.
    """
    v = F.col(vector_col)
    good = F.coalesce(
        F.col(id_col).isNotNull()
        & (F.size(v) > 0)
        & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(v, lambda x: x != 0),
        F.lit(False),
    )
    clean = F.transform(v, lambda x: x + F.lit(0).cast("float"))  # -0.0 becomes 0.0
    mark = F.when(good, F.struct(F.xxhash64(clean), F.xxhash64(F.lit(1), clean), F.size(v)))
    rows = vectors.select(F.col(id_col).alias("id"), mark.alias("mark"), F.when(good, v).alias("embedding"))
    classes = (
        rows.filter("mark is not null")
        .groupBy("mark")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding"))
    )
    classes = written(spark, classes, "vector-classes")
    bits, tables = table_plan(classes.count(), threshold, recall)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            t = pa.table(batch)
            dims = np.asarray(t["dims"])
            for d in np.unique(dims):
                part = t.filter(pa.array(dims == d)).combine_chunks()
                if part.num_rows:
                    col = part["embedding"].combine_chunks()
                    keys = bucket_keys(_unit(_matrix(col.chunk(0) if isinstance(col, pa.ChunkedArray) else col)), bits, tables)
                    keys = pa.array(list(keys.astype(np.int64)), pa.list_(pa.int64()))
                    yield from part.append_column("keys", keys).to_batches()

    with_dims = classes.select("id", "copies", "embedding", F.size("embedding").alias("dims"))
    coded = with_dims.mapInArrow(keyed, T.StructType([*with_dims.schema, T.StructField("keys", T.ArrayType(T.LongType()))]))
    placed = coded.select("*", F.posexplode("keys").alias("tab", "bucket"))
    bucket = ["dims", "tab", "bucket"]
    sizes = placed.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK_SIZE).cast("int").alias("blocks")).filter("blocks > 1")
    placed = placed.join(sizes, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # The other block of each cell: a vector is on side 0 of later blocks and on side 1 of earlier ones.
    placed = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other"))
    cells = placed.select("id", "copies", "keys", "tab", "embedding", (F.col("own") > F.col("other")).cast("int").alias("side"), (F.col("own") != F.col("other")).alias("split"), cell.alias("cell"))
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare(threshold), "src bigint, links bigint, dst bigint")
    links = written(spark, links, "vector-links")

    groups = connected_components(spark, links)
    counts = links.groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links"))
    found = (
        classes.select("mark", "id", "copies")
        .join(counts, "id", "left")
        .join(groups, F.col("id") == groups.vertex, "left")
        .select(
            F.col("mark").alias("class_mark"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    joined = rows.select("id", "mark").join(found, F.col("mark") == F.col("class_mark"), "left")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and the kept representative for every stored embedding."""
    groups = near_duplicate_vectors(spark, read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
