"""What leads to viewing: recommendations and searches followed to the sessions after them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics.contracts import DEFAULT_AS_OF
from reelmetrics.functions.expressions import nan_to_null, normalized_text, ts_literal
from reelmetrics.sources.tables import read_plain


def credited_sessions(recommendations: DataFrame, watch: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """``(recommendation_id, algorithm_version, minutes)`` of every session that a recommendation preceded.

    The latest recommendation of the same title to the same account counts, among
    equal dates the greatest id. Both kinds of events are laid in one timeline
    per account and title, along which the last recommendation is carried forward, so
    sessions never meet all recommendations of their account. One shuffle serves
    the removal of copies and the timeline.
    """
    keys = ["user_id", "movie_id"]
    shown = recommendations.select(
        *keys, F.col("recommendation_date").alias("at"), F.lit(0).alias("kind"), F.col("recommendation_id").alias("id"),
        F.struct("recommendation_id", "algorithm_version").alias("recommendation"), F.lit(None).cast("double").alias("minutes"),
    )
    watched = watch.where(F.col("watch_date") < ts_literal(as_of)).select(
        *keys, F.col("watch_date").alias("at"), F.lit(1).alias("kind"), F.col("session_id").alias("id"),
        F.lit(None).cast(shown.schema["recommendation"].dataType).alias("recommendation"), nan_to_null("watch_duration_minutes").alias("minutes"),
    )
    events = shown.union(watched).where("user_id IS NOT NULL AND movie_id IS NOT NULL AND at IS NOT NULL")
    timeline = Window.partitionBy(*keys).orderBy("at", "kind", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = events.repartition(*keys).dropDuplicates([*keys, "kind", "id"]).withColumn("credited", F.last("recommendation", ignorenulls=True).over(timeline))
    return placed.where("kind = 1 AND credited IS NOT NULL").select("credited.*", "minutes")


def recommendation_attribution(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per recommendation algorithm: impressions, clicks, and the viewing that followed them."""
    recommendations = read_plain(spark, source_dir, "recommendation_logs").select(
        "recommendation_id", "user_id", "movie_id", "recommendation_date", "algorithm_version", "was_clicked"
    )
    shown = recommendations.select("recommendation_id", "algorithm_version", "was_clicked").dropDuplicates(["recommendation_id"])
    totals = shown.groupBy("algorithm_version").agg(F.count("*").alias("impressions"), F.count_if("was_clicked").alias("clicks"))
    credited = (
        credited_sessions(recommendations, read_plain(spark, source_dir, "watch_history"), as_of)
        .groupBy("recommendation_id", "algorithm_version")
        .agg(F.count("*").alias("sessions"), F.sum("minutes").alias("minutes"))
        .groupBy(F.col("algorithm_version").alias("version"))
        .agg(F.sum("sessions").alias("sessions"), F.sum("minutes").alias("minutes"), F.count("*").alias("followed"))
    )
    return totals.join(credited, F.col("algorithm_version").eqNullSafe(F.col("version")), "left").select(
        "algorithm_version",
        "impressions",
        "clicks",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("credited_sessions"),
        F.coalesce("minutes", F.lit(0.0)).alias("credited_minutes"),
        (F.coalesce("followed", F.lit(0)) / F.col("impressions")).alias("watched_share"),
    )


def search_to_watch_funnel(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per search text: searches, those without results, with a click, and with a later viewing of the clicked title.

    A title was watched after a search if its last viewing by that account was,
    so searches join one row per account and title.
    """
    searches = (
        read_plain(spark, source_dir, "search_logs")
        .select("search_id", "user_id", "clicked_movie_id", "search_date", "results_returned", normalized_text("search_query").alias("query_key"))
        .where("query_key != ''")
        .dropDuplicates(["search_id"])
    )
    last = (
        read_plain(spark, source_dir, "watch_history")
        .where(F.col("watch_date") < ts_literal(as_of))
        .groupBy("user_id", F.col("movie_id").alias("clicked_movie_id"))
        .agg(F.max("watch_date").alias("last_watch"))
    )
    counts = searches.join(last, ["user_id", "clicked_movie_id"], "left").groupBy("query_key").agg(
        F.count("*").alias("searches"),
        F.count_if(F.col("results_returned") == 0).alias("no_results"),
        F.count("clicked_movie_id").alias("clicked"),
        F.count_if(F.col("last_watch") >= F.col("search_date")).alias("watched"),
    )
    return counts.withColumn("watch_rate", F.col("watched") / F.col("searches"))
