"""Dashboard datasets: the data behind the demographic, viewing-pattern and
KPI charts, as DataFrames.

Account charts read silver accounts, viewing charts read viewing rows joined
to silver accounts and titles, and KPI charts read the gold KPI tables.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelmetrics.contracts import DEFAULT_AS_OF, KPI_TABLES
from reelmetrics.functions.expressions import nan_to_null
from reelmetrics.operators import charts, clean, kpis
from reelmetrics.plans import layers
from reelmetrics.sources import sinks
from reelmetrics.sources.tables import read_table

def _silver(spark, source_dir, names, as_of=DEFAULT_AS_OF):
    cols = {"users": layers.USER_KPI_COLUMNS, "movies": layers.MOVIE_KPI_COLUMNS}
    return layers.silver_from_source(spark, source_dir, names, as_of, cols)


def silver_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, ())["users"]


def watch_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewing rows with a known account and title, with plan, country, title and genre."""
    s = _silver(spark, source_dir, ())
    watch = read_table(spark, source_dir, "watch_history").select(
        "session_id", "user_id", "movie_id", "watch_date", "watch_duration_minutes"
    )
    users = s["users"].select("user_id", "subscription_type", "country")
    movies = s["movies"].select("movie_id", "title", "genre", "duration")
    return watch.join(users, "user_id", "inner").join(movies, "movie_id", "inner").select(
        "session_id", "user_id", "movie_id", "watch_date", "watch_duration_minutes",
        "subscription_type", "country", "title", "genre", "duration",
    )


def watch_enriched_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """``watch_enriched`` in its published columns."""
    return watch_enriched(spark, source_dir).drop("duration")


def _views(spark: SparkSession, source_dir: str) -> DataFrame:
    """``watch_enriched`` with the columns that silver viewing rows have."""
    duration = nan_to_null("watch_duration_minutes")
    return watch_enriched(spark, source_dir).withColumns({"watch_duration": duration, "completed": clean.completed_flag(duration, "duration")})


def age_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.age_histogram(silver_accounts(spark, source_dir))


def subscription_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.subscription_share(silver_accounts(spark, source_dir))


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.top_countries(silver_accounts(spark, source_dir))


def join_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.join_timeline(silver_accounts(spark, source_dir))


def avg_duration_by_subscription(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.avg_duration_by_subscription(_views(spark, source_dir))


def top_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.top_genres(_views(spark, source_dir))


def watches_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.watches_by_hour(_views(spark, source_dir))


def completion_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.completion_by_genre(_views(spark, source_dir))


def _k1(spark, source_dir):
    s = _silver(spark, source_dir, ("watch_history",))
    return kpis.user_engagement_kpis(s["users"], s["watch_history"])


def _k2(spark, source_dir):
    s = _silver(spark, source_dir, ("watch_history", "reviews"))
    return kpis.content_performance_kpis(s["movies"], s["watch_history"], s["reviews"])


def _k4(spark, source_dir, as_of):
    s = _silver(spark, source_dir, ("watch_history",), as_of)
    return kpis.retention_kpis(s["users"], s["watch_history"], as_of)


def engagement_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.engagement_histogram(_k1(spark, source_dir))


def engagement_by_subscription(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.engagement_by_subscription(_k1(spark, source_dir))


def top_content(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.top_content(_k2(spark, source_dir))


def rating_vs_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.rating_vs_completion(_k2(spark, source_dir))


def retention_histogram(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return charts.retention_histogram(_k4(spark, source_dir, as_of))


def retention_by_subscription(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return charts.retention_by_subscription(_k4(spark, source_dir, as_of))


class Refreshed(NamedTuple):
    """``charts``: rows of (chart, label, measure, value); ``skipped``: tables that could not be used, and why."""

    charts: DataFrame
    skipped: dict[str, str]


#: Charts with the saved tables they draw on and the column that labels their rows.
SAVED_CHARTS = {
    "age_histogram": (charts.age_histogram, ("silver/users_silver",), "bin"),
    "subscription_share": (charts.subscription_share, ("silver/users_silver",), "subscription_type"),
    "top_countries": (charts.top_countries, ("silver/users_silver",), "country"),
    "join_timeline": (charts.join_timeline, ("silver/users_silver",), "join_date"),
    "avg_duration_by_subscription": (charts.avg_duration_by_subscription, ("views",), "subscription_type"),
    "top_genres": (charts.top_genres, ("views",), "genre"),
    "watches_by_hour": (charts.watches_by_hour, ("views",), "hour"),
    "completion_by_genre": (charts.completion_by_genre, ("views",), "genre"),
    "engagement_histogram": (charts.engagement_histogram, ("gold/user_engagement_kpis",), "bin"),
    "engagement_by_subscription": (charts.engagement_by_subscription, ("gold/user_engagement_kpis",), "subscription_type"),
    "top_content": (charts.top_content, ("gold/content_performance_kpis",), "movie_id"),
    "rating_vs_completion": (charts.rating_vs_completion, ("gold/content_performance_kpis",), "movie_id"),
    "retention_histogram": (charts.retention_histogram, ("gold/retention_kpis",), "bin"),
    "retention_by_subscription": (charts.retention_by_subscription, ("gold/retention_kpis",), "subscription_type"),
    "headline_metrics": (kpis.headline_metrics, ("gold/user_engagement_kpis", "gold/content_performance_kpis", "gold/retention_kpis"), "metric"),
}


def refresh_dashboard(spark: SparkSession, root: str) -> Refreshed:
    """Every chart from the silver and gold tables that ``run_lake`` saved under ``root``; raw tables are not read.

    A table that is missing or unreadable leaves out the charts that need it, and
    is named in ``skipped``. Each number of a chart row is one row of the result.
    """
    found, skipped = {}, {}
    for layer, names in {"silver": ("users_silver", "movies_silver", "watch_history_silver"), "gold": KPI_TABLES}.items():
        tables, problems = sinks.load_layer(spark, root, layer, names)
        found |= {f"{layer}/{name}": table for name, table in tables.items()}
        skipped |= {f"{layer}/{name}": problem for name, problem in problems.items()}
    if {"silver/watch_history_silver", "silver/users_silver", "silver/movies_silver"} <= set(found):
        views = charts.enriched(*(found[f"silver/{t}_silver"] for t in ("watch_history", "users", "movies")))
        found["views"] = views.select("subscription_type", "genre", "watch_date", "watch_duration", "completed")

    rows = spark.createDataFrame([], "chart string, label string, measure string, value double")
    for name, (chart, needed, label) in SAVED_CHARTS.items():
        if not set(needed) <= set(found):
            continue
        data = chart(*(found[n] for n in needed))
        numbers = [f.name for f in data.schema if isinstance(f.dataType, NumericType) and f.name != label]
        text = F.date_format(label, "yyyy-MM-dd HH:mm:ss") if label == "join_date" else F.col(label).cast("string")
        measures = F.explode(F.array(*(F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers)))
        rows = rows.unionByName(data.select(F.lit(name).alias("chart"), text.alias("label"), measures.alias("m")).select("chart", "label", "m.*"))
    return Refreshed(rows, skipped)


def approx_unique_viewers_per_movie(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct viewers per title (HyperLogLog++) with the exact watch count.

    The sketch is merged map-side, so the hot title costs one sketch per
    task rather than its rows.
    """
    s = _silver(spark, source_dir, ("watch_history",))
    return s["watch_history"].groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("viewers_approx"),
        F.count(F.lit(1)).alias("watches"),
    )


def approx_duration_quartiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of watch duration per genre from mergeable quantile sketches."""
    s = _silver(spark, source_dir, ("watch_history",))
    w = s["watch_history"].join(s["movies"].select("movie_id", "genre"), "movie_id", "inner")
    w = w.where(F.col("watch_duration").isNotNull())
    q = F.percentile_approx("watch_duration", [0.25, 0.5, 0.75], accuracy)
    return w.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "genre", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )
