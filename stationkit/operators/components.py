"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.session import run_dir
from stationkit.sources.stored import remove_own


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (hi, lo) with hi > lo.

    Large star: every larger neighbour of a vertex moves to the smallest vertex the
    vertex knows.  Small star: a vertex and its smaller neighbours move to the
    smallest of them.  Both keep the components as they are.
    """
    known = edges.select(F.col("lo").alias("v"), F.col("lo").alias("m")).unionByName(edges.select(F.col("hi").alias("v"), F.col("lo").alias("m")))
    least = known.groupBy("v").agg(F.min("m").alias("m"))
    large = edges.join(least, edges.lo == least.v).select("hi", F.col("m").alias("lo")).distinct()
    root = large.groupBy(F.col("hi").alias("v")).agg(F.min("lo").alias("m"))
    moved = large.join(root, large.hi == root.v).select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("m").alias("lo"))
    return moved.filter("hi > lo").distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of ``edges`` (columns ``src`` and ``dst``
    of one orderable type); the component is its smallest vertex.

    Edges are rewired towards the smallest vertex of their component until every
    component is a star, which takes a number of rounds that grows with the
    logarithm of its size, not with its diameter.  Each round is a few joins and
    group-bys over the edges and is written to the shared folder, so no vertex set
    is gathered in one task and a lost executor costs one round at most.  Edges
    with a NULL end and loops are ignored, repeated edges count once.
    """

    def store(df: DataFrame) -> tuple[str, DataFrame, tuple]:
        path = run_dir(spark, "components")
        df.write.parquet(path)
        df = spark.read.parquet(path)
        return path, df, tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())

    path, now, mark = store(
        edges.filter("src <> dst").select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct()
    )
    while True:
        before, last = mark, path
        path, now, mark = store(_star_round(now))
        remove_own(spark, last)
        if mark == before:
            break
    roots = now.select(F.col("lo").alias("vertex"), F.col("lo").alias("component")).distinct()
    return now.select(F.col("hi").alias("vertex"), F.col("lo").alias("component")).unionByName(roots)
