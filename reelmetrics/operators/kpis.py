"""The four gold KPI tables and their one-row summaries.

Each fact table is aggregated to one row per dimension key *before* it is
joined to the dimension, so the join moves one row per key instead of every
fact row, and the aggregation itself is combined map-side (a title holding a
tenth of all viewing is reduced inside each task). Table-wide maxima used for
normalisation come from one small aggregate over the aggregated table and enter
the projection as literals, with no single-task window.
The per-key table is checkpointed first (one row per key, small next to the
facts), so the maxima and every later use read it instead of re-running
the fact aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.contracts import (
    ACTIVE_WITHIN_DAYS,
    CONTENT_WEIGHTS,
    ENGAGEMENT_WEIGHTS,
    HIGH_CTR,
    HIGH_SCORE,
    RETENTION_WEIGHTS,
)
from reelmetrics.functions.expressions import clamp, floored_days, normalize_by, ts_literal
from reelmetrics.sources.sinks import materialize


def _maxima(df: DataFrame, cols: list[str]):
    """The table-wide maxima of ``cols`` as literals (one small aggregate over the checkpointed table)."""
    row = df.agg(*[F.max(c).alias(c) for c in cols]).first()
    return {c: F.lit(None if row is None or row[c] is None else float(row[c])).cast("double") for c in cols}


def user_engagement_kpis(users: DataFrame, watch: DataFrame) -> DataFrame:
    """Per user: volume, duration, completions, demographics and engagement score.

    ``users``: one row per user (silver). ``watch``: silver watches with
    ``user_id``, ``watch_duration`` and ``completed``. Users without watches
    get zeros.
    """
    per_user = watch.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_watches"),
        F.coalesce(F.sum("watch_duration"), F.lit(0.0)).alias("total_duration"),
        F.coalesce(F.avg("watch_duration"), F.lit(0.0)).alias("avg_duration"),
        F.coalesce(F.sum("completed"), F.lit(0)).cast("bigint").alias("completed_watches"),
    )
    attrs = [c for c in ("country", "age", "subscription_type") if c in users.columns]
    base = users.select("user_id", *attrs).join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("total_watches", F.lit(0)).cast("bigint").alias("total_watches"),
        F.coalesce("total_duration", F.lit(0.0)).alias("total_duration"),
        F.coalesce("avg_duration", F.lit(0.0)).alias("avg_duration"),
        F.coalesce("completed_watches", F.lit(0)).cast("bigint").alias("completed_watches"),
        *attrs,
    )
    base = materialize(base)
    mx = _maxima(base, ["total_watches", "avg_duration"])
    w = ENGAGEMENT_WEIGHTS
    score = (
        F.lit(w["watches"]) * normalize_by("total_watches", mx["total_watches"])
        + F.lit(w["completion"]) * (F.col("completed_watches") / F.greatest(F.col("total_watches"), F.lit(1)))
        + F.lit(w["duration"]) * normalize_by("avg_duration", mx["avg_duration"])
    )
    return base.withColumn("engagement_score", score.cast("double"))


def content_performance_kpis(movies: DataFrame, watch: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """Per movie: viewing volume, completion, ratings and engagement score.

    ``movies``: one row per movie (silver). ``watch``: silver watches.
    ``reviews``: all review rows, or None when absent (its columns and score
    term are then left out, with the other weights unchanged).
    """
    per_movie = watch.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("total_watches"),
        F.sum("watch_duration").alias("total_duration"),
        F.avg("watch_duration").alias("avg_duration"),
        F.sum("completed").alias("completed_watches"),
        F.avg("completed").alias("completion_rate"),
    )
    base = movies.select("movie_id", "title", "genre", "release_year").join(per_movie, "movie_id", "left")
    rating_cols = []
    if reviews is not None:
        per_review = (
            reviews.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.count("rating").alias("total_reviews"), F.avg("rating").alias("avg_rating"))
        )
        base = base.join(per_review, "movie_id", "left")
        rating_cols = [
            F.coalesce("total_reviews", F.lit(0)).cast("bigint").alias("total_reviews"),
            F.coalesce("avg_rating", F.lit(0.0)).cast("double").alias("avg_rating"),
        ]
    base = base.select(
        "movie_id",
        F.coalesce("total_watches", F.lit(0)).cast("bigint").alias("total_watches"),
        F.coalesce("total_duration", F.lit(0.0)).cast("double").alias("total_duration"),
        F.coalesce("avg_duration", F.lit(0.0)).cast("double").alias("avg_duration"),
        F.coalesce("completed_watches", F.lit(0)).cast("bigint").alias("completed_watches"),
        F.coalesce("completion_rate", F.lit(0.0)).cast("double").alias("completion_rate"),
        *rating_cols,
        "title",
        "genre",
        "release_year",
    )
    base = materialize(base)
    w = CONTENT_WEIGHTS
    cols = ["total_watches"] + (["avg_rating"] if rating_cols else [])
    mx = _maxima(base, cols)
    score = F.lit(w["watches"]) * normalize_by("total_watches", mx["total_watches"]) + F.lit(
        w["completion"]
    ) * F.col("completion_rate")
    if rating_cols:
        score = score + F.lit(w["rating"]) * normalize_by("avg_rating", mx["avg_rating"])
    return base.withColumn("engagement_score", score.cast("double"))


def recommendation_kpis(movies: DataFrame, recs: DataFrame) -> DataFrame:
    """Per movie: impressions, clicks, click-through rate and relevance.

    ``recs`` holds ``movie_id`` and, when known, ``clicked`` as 1/0 (null
    stays null). Without a click column the relevance is 0.
    """
    has_clicks = "clicked" in recs.columns
    aggs = [F.count(F.lit(1)).alias("times_recommended")]
    if has_clicks:
        aggs += [F.sum("clicked").alias("times_clicked"), F.avg("clicked").alias("click_through_rate")]
    per_movie = recs.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(*aggs)
    base = movies.select("movie_id", "title", "genre").join(per_movie, "movie_id", "left")
    click_cols = []
    if has_clicks:
        click_cols = [
            F.coalesce("times_clicked", F.lit(0)).cast("bigint").alias("times_clicked"),
            F.coalesce("click_through_rate", F.lit(0.0)).cast("double").alias("click_through_rate"),
        ]
    base = base.select(
        "movie_id",
        F.coalesce("times_recommended", F.lit(0)).cast("bigint").alias("times_recommended"),
        *click_cols,
        "title",
        "genre",
    )
    base = materialize(base)
    if has_clicks:
        mx = _maxima(base, ["times_recommended"])
        relevance = F.col("click_through_rate") * normalize_by("times_recommended", mx["times_recommended"])
    else:
        relevance = F.lit(0.0)
    out = base.withColumn("recommendation_relevance", relevance.cast("double"))
    order = ["movie_id", "times_recommended"] + (["times_clicked", "click_through_rate"] if has_clicks else [])
    return out.select(*order, "recommendation_relevance", "title", "genre")


def retention_raw(users: DataFrame, watch: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Retention columns plus ``raw_score``, the weighted sum before clamping.

    Only watches with a date count. ``users`` supplies ``join_date`` and
    ``subscription_type`` when it has them.
    """
    dated = watch.where(F.col("watch_date").isNotNull())
    per_user = dated.groupBy("user_id").agg(
        F.min("watch_date").alias("first_watch"),
        F.max("watch_date").alias("last_watch"),
        F.count(F.lit(1)).alias("_n"),
    )
    sub = F.coalesce(F.col("subscription_type"), F.lit("unknown")) if "subscription_type" in users.columns else F.lit("unknown")
    join = F.col("join_date") if "join_date" in users.columns else F.lit(None).cast("timestamp_ntz")
    now = ts_literal(as_of)
    base = users.select("user_id", sub.alias("subscription_type"), join.alias("join_date")).join(
        per_user, "user_id", "left"
    )
    has_watch = F.col("last_watch").isNotNull()
    span = F.coalesce(floored_days("first_watch", "last_watch"), F.lit(0)).cast("double")
    days_ago = floored_days("last_watch", now).cast("double")
    base = base.select(
        "user_id",
        "first_watch",
        "last_watch",
        F.coalesce(floored_days("join_date", "first_watch"), F.lit(0)).cast("double").alias("days_to_first_watch"),
        span.alias("days_between_watches"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("total_watches"),
        F.when(has_watch, days_ago <= ACTIVE_WITHIN_DAYS).otherwise(F.lit(False)).alias("is_active"),
        days_ago.alias("_days_ago"),
        "subscription_type",
        "join_date",
    )
    base = base.withColumn(
        "watch_frequency",
        F.when(F.col("days_between_watches") != 0, F.col("total_watches") * 30 / F.col("days_between_watches"))
        .otherwise(F.lit(0.0))
        .cast("double"),
    )
    base = materialize(base)
    mx = _maxima(base, ["_days_ago", "watch_frequency", "days_between_watches"])
    recency = F.when(
        F.col("last_watch").isNotNull() & (mx["_days_ago"] > 0), F.lit(1.0) - F.col("_days_ago") / mx["_days_ago"]
    ).otherwise(F.lit(0.0))
    w = RETENTION_WEIGHTS
    raw = (
        F.lit(w["recency"]) * recency
        + F.lit(w["frequency"]) * normalize_by("watch_frequency", mx["watch_frequency"])
        + F.lit(w["span"]) * normalize_by("days_between_watches", mx["days_between_watches"])
    )
    return base.withColumn("raw_score", raw.cast("double")).drop("_days_ago")


RETENTION_COLUMNS = (
    "user_id", "first_watch", "last_watch", "days_to_first_watch", "days_between_watches",
    "watch_frequency", "is_active", "subscription_type", "join_date", "total_watches", "retention_score",
)


def retention_kpis(users: DataFrame, watch: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per user: activation lag, span, frequency, activity status and clamped retention score."""
    raw = retention_raw(users, watch, as_of)
    return raw.withColumn("retention_score", clamp("raw_score", 0.0, 1.0)).select(*RETENTION_COLUMNS)


def kpi_audit(raw: DataFrame) -> DataFrame:
    """Audit a retention table before clamping: active users, mean score, nulls, out-of-range raw scores."""
    score = clamp("raw_score", 0.0, 1.0)
    nulls = sum(
        (F.count_if(F.col(c).isNull()) for c in RETENTION_COLUMNS if c != "retention_score"),
        F.count_if(score.isNull()),
    )
    return raw.agg(
        F.count_if(F.col("is_active")).alias("active_users"),
        F.avg(score).alias("avg_retention_score"),
        nulls.cast("bigint").alias("null_cells"),
        F.count_if(F.col("raw_score") < 0).alias("scores_below_0"),
        F.count_if(F.col("raw_score") > 1).alias("scores_above_1"),
    )


def engagement_summary(k1: DataFrame) -> DataFrame:
    return k1.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.avg("engagement_score").alias("avg_engagement_score"),
        F.count_if(F.col("engagement_score") > HIGH_SCORE).alias("highly_engaged_users"),
        F.avg("total_watches").cast("double").alias("avg_watches_per_user"),
    )


def content_summary(k2: DataFrame) -> DataFrame:
    return k2.agg(
        F.count(F.lit(1)).alias("total_movies"),
        F.avg("avg_duration").alias("avg_watch_duration"),
        F.count_if(F.col("engagement_score") > HIGH_SCORE).alias("top_performing_count"),
        F.avg("completion_rate").alias("avg_completion_rate"),
    )


def recommendation_summary(k3: DataFrame) -> DataFrame:
    ctr = F.col("click_through_rate") if "click_through_rate" in k3.columns else F.lit(0.0)
    return k3.agg(
        F.coalesce(F.sum("times_recommended"), F.lit(0)).cast("bigint").alias("total_recommendations"),
        F.avg(ctr).alias("avg_click_through_rate"),
        F.count_if(ctr > HIGH_CTR).alias("high_ctr_content_count"),
    )


def retention_summary(k4: DataFrame) -> DataFrame:
    return k4.agg(
        F.count_if(F.col("is_active")).alias("active_users"),
        F.avg("retention_score").alias("avg_retention_score"),
        F.avg("days_between_watches").alias("avg_days_between_watches"),
        F.count_if(F.col("retention_score") > HIGH_SCORE).alias("high_retention_users"),
    )


def headline_metrics(k1: DataFrame, k2: DataFrame, k4: DataFrame) -> DataFrame:
    """Six dashboard headline figures as (metric, value) rows."""
    a = k1.agg(
        F.avg("engagement_score").alias("avg_engagement_score"),
        (F.lit(100.0) * F.avg(F.when(F.col("engagement_score") > HIGH_SCORE, 1.0).otherwise(0.0))).alias(
            "pct_highly_engaged"
        ),
    )
    b = k2.agg(
        F.avg("avg_rating").alias("avg_rating"),
        (F.lit(100.0) * F.avg("completion_rate")).alias("avg_completion_pct"),
    )
    c = k4.agg(
        F.avg("retention_score").alias("avg_retention_score"),
        (F.lit(100.0) * F.avg(F.col("is_active").cast("double"))).alias("pct_active"),
    )

    def rows(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "metric", "value").select("metric", F.col("value").cast("double"))

    return rows(a).unionByName(rows(b)).unionByName(rows(c))
