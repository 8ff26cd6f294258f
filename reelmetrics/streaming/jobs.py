"""Structured Streaming jobs over the viewing and recommendation feeds.

Sources are folders where new Parquet files land; each job reads them with
``readStream`` (oldest files first, a bounded number per micro-batch) and
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off without losing or repeating rows.

Sinks are either Spark's file sink (exactly-once through its commit log) or
``foreachBatch`` writers that overwrite one folder per batch id, which makes
a replayed batch rewrite the same rows instead of adding them twice.
Aggregated results are read back as "latest value per key over all batches".
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelmetrics.contracts import DEFAULT_AS_OF
from reelmetrics.functions.expressions import instant_to_ntz, ntz_to_instant, ts_literal
from reelmetrics.sources.sinks import delete_own, exists, table_names


def landing_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """New Parquet files under ``landing`` as a stream, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(landing)
    )


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


#: State on the executors' disks, with a fixed share of memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start_stateful(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that remembers ids or counts, with its state on disk.

    By default every id stays in the executors' heaps, which a large feed fills. A
    checkpoint that began with another kind of state goes on with that one.
    """
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    try:
        for name, value in DISK_STATE.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Bronze ingest -------------------------------------------------------------


def ingest_watch_bronze(stream: DataFrame, bronze_path: str, checkpoint: str) -> None:
    """Append every viewing row to bronze exactly once; runs until the landed files are consumed."""
    rows = stream.select(
        "session_id", "user_id", "movie_id", "watch_date",
        F.col("watch_duration_minutes").alias("watch_duration"),
        *[c for c in stream.columns if c not in ("session_id", "user_id", "movie_id", "watch_date", "watch_duration_minutes")],
    )
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(bronze_path)
    )
    _run(query)


# Per-batch writers ---------------------------------------------------------


def _batch_writer(path: str):
    """A foreachBatch writer that overwrites one folder per batch id (replays are idempotent)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last emitted value per key over all batches (keys may be null)."""
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v").getField(v).alias(v) for v in values])


# Hourly viewing counts -----------------------------------------------------


def hourly_watch_counts(
    stream: DataFrame,
    out_path: str,
    quarantine_path: str,
    checkpoint: str,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    lateness: str = "22 days",
) -> None:
    """Hourly watches and distinct viewers, tolerant of late rows.

    Undated or future-dated rows go to a quarantine sink before the
    watermark is taken, so they can neither be counted nor drag the
    watermark forward. Copies (same session_id) are dropped within the
    watermark; window state older than the watermark is released.
    """
    ok = F.col("watch_date").isNotNull() & (F.col("watch_date") < ts_literal(as_of))
    bad = stream.where(~F.coalesce(ok, F.lit(False)))
    good = stream.where(ok)
    timed = good.withColumn("_event", ntz_to_instant("watch_date"))
    deduped = timed.withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["session_id"])
    counts = deduped.groupBy(F.window("_event", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("watches"),
        F.collect_set("user_id").alias("_users"),
    ).select(
        instant_to_ntz(F.col("w.start")).alias("window_start"),
        "watches",
        F.size("_users").cast("bigint").alias("viewers"),
    )
    q1 = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start(quarantine_path)
    )
    q2 = _start_stateful(
        stream.sparkSession,
        counts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(out_path))
        .option("checkpointLocation", f"{checkpoint}/counts")
        .trigger(availableNow=True),
    )
    _run(q1)
    _run(q2)


def read_hourly_watch_counts(spark: SparkSession, out_path: str) -> DataFrame:
    changes = spark.read.parquet(out_path)
    return latest_per_key(changes, ["window_start"], ["watches", "viewers"])


# Daily recommendation CTR --------------------------------------------------


def daily_recommendation_ctr(stream: DataFrame, out_path: str, checkpoint: str, lateness: str = "9 days") -> None:
    """Daily impressions, clicks and known-click counts per algorithm version; copies count once."""
    timed = stream.withColumn("_event", ntz_to_instant("recommendation_date"))
    deduped = timed.withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["recommendation_id"])
    counts = deduped.groupBy(F.window("_event", "1 day").alias("w"), "algorithm_version").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col("was_clicked")).alias("clicks"),
        F.count("was_clicked").alias("known"),
    ).select(
        F.to_date(instant_to_ntz(F.col("w.start"))).alias("day"), "algorithm_version", "impressions", "clicks", "known"
    )
    q = _start_stateful(
        stream.sparkSession,
        counts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(out_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True),
    )
    _run(q)


def read_daily_recommendation_ctr(spark: SparkSession, out_path: str) -> DataFrame:
    latest = latest_per_key(spark.read.parquet(out_path), ["day", "algorithm_version"], ["impressions", "clicks", "known"])
    return latest.select(
        "day",
        "algorithm_version",
        F.col("impressions").cast("bigint"),
        F.col("clicks").cast("bigint"),
        F.try_divide(F.col("clicks").cast("double"), F.col("known")).alias("ctr"),
    )


# Per-account totals merged into gold ---------------------------------------


def upsert_user_totals(stream: DataFrame, gold_path: str, checkpoint: str, copies_within: str = "30 days") -> None:
    """Merge each micro-batch of sessions into a gold table with the totals of every account.

    The table is right after every batch. A batch writes the merged table as a
    version of its own, numbered like the batch and based on the version before, so a
    batch that is repeated after a crash replaces its own version instead of counting twice.
    Readers take the last complete version; the job deletes versions that it wrote itself and no longer needs.

    Copies of a session are dropped when they arrive ``copies_within`` of the first one;
    older session ids leave the state, which stays bounded. Rows without account are ignored.
    """
    spark = stream.sparkSession
    arrived = stream.where(F.col("user_id").isNotNull()).withColumn("_arrived", F.current_timestamp())
    sessions = arrived.withWatermark("_arrived", copies_within).dropDuplicatesWithinWatermark(["session_id"])
    own_versions: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select("user_id", F.lit(1).cast("bigint").alias("total_watches"), F.col("watch_duration_minutes").alias("total_duration"), F.col("watch_date").alias("last_watch"))
        before = [v for v in complete_versions(spark, gold_path) if v < batch_id]
        if before:
            changes = changes.unionByName(spark.read.parquet(f"{gold_path}/version={before[-1]}"))
        merged = changes.groupBy("user_id").agg(
            F.sum("total_watches").alias("total_watches"),
            F.coalesce(F.sum("total_duration"), F.lit(0.0)).alias("total_duration"),
            F.max("last_watch").alias("last_watch"),
        )
        merged.write.mode("overwrite").parquet(f"{gold_path}/version={batch_id}")
        # The version before stays for those who are reading it.
        for old in own_versions[:-1]:
            delete_own(spark, f"{gold_path}/version={old}")
        own_versions[:] = [*own_versions[-1:], batch_id]

    _run(_start_stateful(spark, sessions.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True)))


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions of a table that were written to the end, ascending."""
    names = [n for n in table_names(spark, path) if n.startswith("version=")]
    return sorted(int(n.partition("=")[2]) for n in names if exists(spark, f"{path}/{n}/_SUCCESS"))


def read_user_totals(spark: SparkSession, gold_path: str) -> DataFrame:
    """The account totals as of the last complete batch."""
    return spark.read.parquet(f"{gold_path}/version={complete_versions(spark, gold_path)[-1]}")


# Batch upsert of accounts --------------------------------------------------


def merge_first_seen(
    spark: SparkSession, target_path: str, batch: DataFrame, key: str, order, batch_id: int
) -> None:
    """Insert the batch's first row per new key into a table partitioned by batch id.

    Keys already present in earlier batches are left unchanged; rerunning a
    batch id rewrites its own partition with the same rows, and merging the
    same rows under a later id inserts nothing.
    """
    rows = batch.where(F.col(key).isNotNull())
    cols = [c for c in rows.columns if c not in ("_file_path", "_row_index")]
    firsts = rows.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in cols if c != key]), order).alias("_r"))
    firsts = firsts.select(key, *[F.col("_r").getField(c).alias(c) for c in cols if c != key])
    try:
        existing = spark.read.parquet(target_path).where(F.col("batch_id") != batch_id).select(key).distinct()
        firsts = firsts.join(existing, key, "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
    firsts.write.mode("overwrite").parquet(f"{target_path}/batch_id={batch_id}")


def read_merged(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.parquet(target_path).drop("batch_id")
