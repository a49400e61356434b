"""Streaming versions of the landing jobs: upsert, dedup, alerts, counts, hourly
rollup, logger file ingest and archive upsert.

Each ``*_stream`` function runs one available-now stream from a landing folder
into stored tables under ``out``; calling it again with the same ``out`` resumes
from the checkpoint and processes only files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from stationkit.config import BOUNDS, MEASURES
from stationkit.functions.numeric import nan_to_null, round2
from stationkit.functions.timestamps import hour_bucket, in_first_half_hour
from stationkit.functions.weather import round_direction
from stationkit.operators.cleaning import DUPLICATE_KEY
from stationkit.sources import logger_files as lf
from stationkit.sources import stored
from stationkit.streaming.landing import batch_folder, run_batches

UPSERT_COLUMNS = ["station", "datetime_utc", *MEASURES, "reading_id", "received_at"]
READING_COLUMNS = ["reading_id", "station", "datetime_utc", *MEASURES, "received_at"]


def _clean(df: DataFrame) -> DataFrame:
    return df.withColumns({m: nan_to_null(m) for m in MEASURES})


def _read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All rows written under ``folder`` by finished batches (empty if none yet)."""
    if not stored.exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


# ------------------------------------------------------------------ readings

def readings_upsert_stream(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Merge each batch into the table keyed by (station, time): the latest landed
    reading wins (ties: larger reading_id), NULLs included.  Untimed rows go to a
    quarantine folder per batch.  Replaying a batch changes nothing."""
    table, quarantine = f"{out}/table", f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = _clean(batch)
        t = F.col("datetime_utc")
        b.filter(t.isNull()).select(*READING_COLUMNS).write.mode("overwrite").parquet(batch_folder(quarantine, batch_id))
        rows = b.filter(t.isNotNull()).select(*UPSERT_COLUMNS).withColumn("_month", F.date_format(t, "yyyy-MM"))
        stored.merge_latest(spark, table, rows, ["station", "datetime_utc"], ["received_at", "reading_id"], "_month")

    run_batches(stream, handle, f"{out}/checkpoint")
    return stored.read(spark, table).select(*UPSERT_COLUMNS)


def dedup_stream(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Append each set of copies once, as its first-landed row (smallest reading_id).

    Rows already emitted are the seen keys: each batch keeps its smallest row per
    key, drops keys present in earlier batches' output (a null-safe anti-join),
    and writes its own folder, so a retried batch replaces rather than repeats.
    """
    clean = f"{out}/clean"

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = _clean(batch).select(*READING_COLUMNS)
        first = stored.latest_per_key(b.withColumn("_neg", -F.col("reading_id")), list(DUPLICATE_KEY), ["_neg"]).drop("_neg")
        seen = _read_batches(spark, clean, StructType(b.schema.fields + [StructField("batch_id", IntegerType())]))
        seen = seen.filter(F.col("batch_id") < batch_id)
        seen = seen.select(*DUPLICATE_KEY)
        cond = [first[c].eqNullSafe(seen[c]) for c in DUPLICATE_KEY]
        new = first.join(seen, cond, "left_anti")
        new.write.mode("overwrite").parquet(batch_folder(clean, batch_id))

    run_batches(stream, handle, f"{out}/checkpoint")
    return spark.read.parquet(clean).select(*READING_COLUMNS)


def bounds_alerts_stream(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """One alert per (reading, measure) outside its bounds; the file sink's commit
    log makes the output exactly-once across restarts."""
    s = _clean(stream)
    items = [
        F.when(
            (F.col(m) < lo) | (F.col(m) > hi),
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.when(F.col(m) < lo, "low").otherwise("high").alias("side")),
        )
        for m, (lo, hi) in BOUNDS.items()
    ]
    alerts = s.select("reading_id", "station", "datetime_utc", "received_at", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("a"))
    alerts = alerts.select("reading_id", "a.measure", "station", "datetime_utc", "a.value", "a.side", "received_at")
    q = (
        alerts.writeStream.format("parquet")
        .option("path", f"{out}/alerts")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out}/alerts")


def missing_counts_stream(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Running per-station rows, missing values per measure and latest landing.

    A streaming aggregation keeps one state row per station; each batch rewrites
    the small result table from the complete aggregate."""
    agg = stream.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("received_at").alias("last_received"),
        *[F.count_if(F.col(m).isNull() | F.isnan(m)).alias(m) for m in MEASURES],
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts")

    run_batches(agg, handle, f"{out}/checkpoint", output_mode="complete")
    c = spark.read.parquet(f"{out}/counts")
    long = c.select(
        "station", "rows", "last_received",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("missing")) for m in MEASURES])).alias("x"),
    )
    return long.select(
        "station", "x.measure", "rows", "x.missing",
        (F.lit(100.0) * F.col("x.missing") / F.col("rows")).alias("missing_percent"), "last_received",
    )


def hourly_rollup_stream(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Hourly station weather kept up to date as readings land, late ones included.

    A streaming aggregation per (station, hour) holds sums and counts in the state
    store; each batch's updated hours replace their stored rows, ordered by batch
    id, which makes a retried batch harmless.  No watermark is set, so every hour
    stays open for late readings and the state keeps one row per station-hour.
    """
    s = _clean(stream).filter(F.col("datetime_utc").isNotNull() & in_first_half_hour("datetime_utc"))
    r = F.radians("wind_direction")
    agg = s.groupBy(hour_bucket("datetime_utc").alias("datetime_utc"), "station").agg(
        F.avg("temperature").alias("temperature"),
        F.avg("rh").alias("rh"),
        F.avg("dew").alias("dew"),
        F.coalesce(F.sum("rain"), F.lit(0.0)).alias("rain"),
        F.avg(F.sin(r)).alias("_sin"),
        F.avg(F.cos(r)).alias("_cos"),
        F.avg("wind_speed").alias("wind_speed"),
        F.max("wind_gust_speed").alias("wind_gust_speed"),
    )
    table = f"{out}/hourly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        direction = F.pmod(F.degrees(F.atan2("_sin", "_cos")), F.lit(360.0))
        rows = batch.select(
            "datetime_utc", "station",
            *[round2(m).alias(m) for m in ("temperature", "rh", "dew", "rain")],
            round_direction(direction).alias("wind_direction"),
            *[round2(m).alias(m) for m in ("wind_speed", "wind_gust_speed")],
        ).withColumns({"_batch": F.lit(batch_id), "_month": F.date_format("datetime_utc", "yyyy-MM")})
        stored.merge_latest(spark, table, rows, ["station", "datetime_utc"], ["_batch"], "_month")

    run_batches(agg, handle, f"{out}/checkpoint", output_mode="update")
    return stored.read(spark, table).select("datetime_utc", "station", *MEASURES)


# ------------------------------------------------------------------ files

def logger_ingest_stream(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Canonical observations of each newly landed logger file, appended once.
    A file_id already ingested by an earlier batch is not read again."""
    obs = f"{out}/observations"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["file_id"])
        if stored.exists(spark, obs):
            done = spark.read.parquet(obs).filter(F.col("batch_id") < batch_id).select("file_id").distinct()
            fresh = fresh.join(done, "file_id", "left_anti")
        rows = lf.canonical_observations(lf.parsed_files(fresh))
        rows.write.mode("overwrite").parquet(batch_folder(obs, batch_id))

    run_batches(stream, handle, f"{out}/checkpoint")
    return spark.read.parquet(obs).drop("batch_id")


def archive_upsert_stream(spark: SparkSession, stream: DataFrame, stations: DataFrame, out: str) -> DataFrame:
    """Merge each batch of archive fetches into the stored hourly archive (newest
    fetch per hour wins); failed fetches are reported per batch."""
    from stationkit.plans import archive_jobs as aj
    from stationkit.sources import archive as ar

    table, failed = f"{out}/table", f"{out}/failed"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rep = ar.fetch_report(ar.parsed_fetches(batch)).filter(F.col("status") != "ok")
        rep.write.mode("overwrite").parquet(batch_folder(failed, batch_id))
        aj.merge_archive(spark, table, batch, stations)

    run_batches(stream, handle, f"{out}/checkpoint")
    return aj.read_archive_table(spark, table)
