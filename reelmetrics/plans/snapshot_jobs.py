"""What was known about each account at the start of every month, for models that look ahead."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics.contracts import DEFAULT_AS_OF
from reelmetrics.functions.expressions import nan_to_null, ts_literal
from reelmetrics.sources import sinks
from reelmetrics.sources.tables import read_plain

#: Days of recent viewing before a snapshot, and days to look ahead after it.
SPAN_DAYS = 30
#: The first snapshot: the month after viewing began.
FIRST_SNAPSHOT = _dt.date(2024, 2, 1)


def _monthly_parts(sessions: DataFrame, first: _dt.date) -> DataFrame:
    """What each session adds to the snapshots around it, summed per account, snapshot and title.

    A session is new to the snapshot after it, recent to those at most ``SPAN_DAYS`` later and
    ahead of those at most ``SPAN_DAYS`` earlier. Short months make that two snapshots either way.
    """
    date, month = F.col("watch_date"), F.trunc(F.to_date("watch_date"), "month")
    start = lambda snapshot: snapshot.cast("timestamp_ntz")
    span = F.make_dt_interval(F.lit(SPAN_DAYS))
    no = F.lit(False)

    def part(snapshot, new, recent, ahead):
        return F.struct(snapshot.alias("snapshot_date"), new.alias("new"), recent.alias("recent"), ahead.alias("ahead"))

    after = [F.add_months(month, i) for i in (1, 2)]
    before = [month, F.add_months(month, -1)]
    parts = [part(F.greatest(after[0], F.lit(first)), F.lit(True), no, no)]
    parts += [part(s, no, date >= start(s) - span, no) for s in after]
    parts += [part(s, no, no, date < start(s) + span) for s in before]
    told = F.filter(F.array(*parts), lambda p: p["new"] | p["recent"] | p["ahead"])
    return (
        sessions.select("user_id", "movie_id", "watch_date", nan_to_null("watch_duration_minutes").alias("minutes"), F.explode(told).alias("p"))
        .groupBy("user_id", "p.snapshot_date", "movie_id")
        .agg(
            F.count_if("p.new").alias("new"),
            F.max(F.when(F.col("p.new"), date)).alias("last"),
            F.count_if("p.recent").alias("recent"),
            F.sum(F.when(F.col("p.recent"), F.col("minutes"))).alias("minutes"),
            F.bool_or("p.ahead").alias("ahead"),
        )
    )


def account_snapshots(sessions: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, first: _dt.date = FIRST_SNAPSHOT) -> DataFrame:
    """One row per month start and account that had watched before it, with features of that moment and ``watched_next``.

    The last snapshot is the latest whose days ahead are over by ``as_of``. Sessions are
    reduced to one row per account and month before anything is carried
    forward, so a busy account costs no more than any other.
    """
    by_month = _monthly_parts(sessions, first).groupBy("user_id", "snapshot_date").agg(
        F.sum("new").alias("new"),
        F.max("last").alias("last"),
        F.sum("recent").alias("recent"),
        F.count_if(F.col("recent") > 0).alias("titles"),
        F.sum("minutes").alias("minutes"),
        F.bool_or("ahead").alias("ahead"),
    )
    last = (as_of - _dt.timedelta(days=SPAN_DAYS)).date().replace(day=1)
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    # Every account gets every month; those before its first session go at the end.
    grid = by_month.select("user_id").distinct().select("user_id", F.explode(months).alias("snapshot_date"))
    so_far = Window.partitionBy("user_id").orderBy("snapshot_date")
    carried = grid.join(by_month, ["user_id", "snapshot_date"], "left").withColumns({"total": F.sum("new").over(so_far), "latest": F.max("last").over(so_far)})
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return carried.where("total > 0").select(
        "snapshot_date",
        "user_id",
        F.col("total").cast("bigint").alias("sessions_total"),
        F.timestamp_diff("DAY", F.col("latest"), F.col("snapshot_date").cast("timestamp_ntz")).cast("int").alias("days_since_last"),
        count("recent").alias("sessions_30d"),
        count("titles").alias("titles_30d"),
        F.coalesce("minutes", F.lit(0.0)).alias("minutes_30d"),
        F.coalesce("ahead", F.lit(False)).alias("watched_next"),
    )


def retention_training_set(spark: SparkSession, source_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly account snapshots for retention models, saved by snapshot date.

    Sessions of unknown accounts or titles, without a date or dated from ``as_of`` on, don't count; copies count once.
    """
    watch = read_plain(spark, source_dir, "watch_history")
    rows = watch.count()
    dated = watch.where(F.col("watch_date") < ts_literal(as_of)).select("session_id", "user_id", "movie_id", "watch_date", "watch_duration_minutes")
    # Hardly any session has a copy: looking for copies before the shuffle would only hold a whole file split in memory.
    sessions = dated.repartition("session_id").dropDuplicates(["session_id"])
    for table, key in (("users", "user_id"), ("movies", "movie_id")):
        sessions = sessions.join(read_plain(spark, source_dir, table).select(key), key, "left_semi")
    path = f"{sinks.lake_root(spark, root)}/training/retention/run_id={sinks.run_id(as_of)}"
    with sinks.bounded_tasks(spark, rows):
        return sinks.write_and_keep(account_snapshots(sessions, as_of), path, ("snapshot_date",))
