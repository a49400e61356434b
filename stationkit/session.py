"""Session settings the jobs rely on, and the shared folder for stored tables."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("stationkit")


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session read and bucket timestamps in UTC.

    Hour and day buckets (``date_trunc``) and text without an offset go through
    the session time zone, so every job pins it to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for stored tables, checkpoints and quarantine output.

    It is the cluster's ``spark.checkpoint.dir`` (shared by all executors).  Only
    when that is unset on a local master do we make a private folder and register
    it, so small local runs and tests work; a cluster without it is an error.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "stored tables and stream checkpoints live there"
        )
    d = tempfile.mkdtemp(prefix="stationkit-")
    sc.setCheckpointDir(d)
    log.warning("spark.checkpoint.dir unset on a local master; using %s", d)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """The path of a new sub-folder of :func:`shared_dir` for one run of a job.

    Spark's writers create it, through whatever file system the shared folder is on.
    """
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(spark: SparkSession, df, name: str):
    """Write ``df`` once as Parquet to a fresh folder of the shared folder and read
    it back, cutting the lineage: later steps that use it twice read the files
    instead of recomputing the plan.  It survives the loss of executors, unlike a
    cache, because the files live on shared storage."""
    path = run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
