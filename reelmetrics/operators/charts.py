"""The data behind each dashboard chart, from the tables it draws on.

``users`` are silver accounts, ``views`` viewing rows joined to their account
and title (``enriched``), and the KPI charts take gold tables. Whether these tables were
just built or read back from a saved layer makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.contracts import AGE_MAX, AGE_MIN
from reelmetrics.functions.expressions import in_range_or_null
from reelmetrics.operators import analytics

HISTOGRAM_BINS = 30
TOP_N = 10


def enriched(watch: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Viewing rows with a known account and title, with plan, country, title and genre."""
    accounts = users.select("user_id", "subscription_type", "country")
    titles = movies.select("movie_id", "title", "genre")
    return watch.join(accounts, "user_id").join(titles, "movie_id")


def age_histogram(users: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Valid account ages in equal-width bins."""
    return analytics.equal_width_histogram(users.select(in_range_or_null("age", AGE_MIN, AGE_MAX).alias("age")), "age", bins, "user_count")


def subscription_share(users: DataFrame) -> DataFrame:
    """Accounts per plan (exact text) and their share of accounts with a plan."""
    return analytics.frequency_share(users, "subscription_type", "user_count", "share")


def top_countries(users: DataFrame, k: int = TOP_N) -> DataFrame:
    """Countries with the most accounts."""
    counts = analytics.value_counts(users, "country").withColumnRenamed("count", "user_count")
    return analytics.top_k(counts, k, [F.desc("user_count"), F.asc("country")]).select("rank", "country", "user_count")


def join_timeline(users: DataFrame) -> DataFrame:
    """Accounts per exact join timestamp, in date order."""
    return analytics.value_counts(users, "join_date").withColumnRenamed("count", "user_count").orderBy("join_date")


def avg_duration_by_subscription(views: DataFrame) -> DataFrame:
    """Mean watch duration and watch count per plan (a null plan is its own row)."""
    return views.groupBy("subscription_type").agg(F.avg("watch_duration").alias("avg_watch_duration"), F.count(F.lit(1)).alias("watch_count"))


def top_genres(views: DataFrame, k: int = TOP_N) -> DataFrame:
    """Genres with the most watches."""
    counts = analytics.value_counts(views, "genre").withColumnRenamed("count", "watch_count")
    return analytics.top_k(counts, k, [F.desc("watch_count"), F.asc("genre")]).select("rank", "genre", "watch_count")


def watches_by_hour(views: DataFrame) -> DataFrame:
    """Watches per hour of day 0..23, empty hours included."""
    counts = views.where(F.col("watch_date").isNotNull()).groupBy(F.hour("watch_date").alias("hour")).agg(F.count(F.lit(1)).alias("watch_count"))
    hours = views.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(counts, "hour", "left").select("hour", F.coalesce("watch_count", F.lit(0)).cast("bigint").alias("watch_count"))


def completion_by_genre(views: DataFrame, k: int = TOP_N) -> DataFrame:
    """Genres with the highest completion rate."""
    rates = views.where(F.col("genre").isNotNull()).groupBy("genre").agg(F.avg("completed").alias("completion_rate"))
    return analytics.top_k(rates, k, [F.desc("completion_rate"), F.asc("genre")]).select("rank", "genre", "completion_rate")


def engagement_histogram(engagement: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Engagement scores in equal-width bins."""
    return analytics.equal_width_histogram(engagement, "engagement_score", bins, "user_count")


def engagement_by_subscription(engagement: DataFrame) -> DataFrame:
    """Box-plot statistics of the engagement score per plan."""
    return analytics.box_stats(engagement, "subscription_type", "engagement_score")


def top_content(content: DataFrame, k: int = TOP_N) -> DataFrame:
    """Titles with the highest content engagement score."""
    return analytics.top_k(content, k, [F.desc("engagement_score"), F.asc("movie_id")]).select("rank", "movie_id", "title", "genre", "engagement_score")


def rating_vs_completion(content: DataFrame) -> DataFrame:
    """Per title: mean rating, completion rate and watch count."""
    return content.select("movie_id", "avg_rating", "completion_rate", "total_watches")


def retention_histogram(retention: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Retention scores in equal-width bins."""
    return analytics.equal_width_histogram(retention, "retention_score", bins, "user_count")


def retention_by_subscription(retention: DataFrame) -> DataFrame:
    """Mean retention score and account count per plan."""
    return retention.groupBy("subscription_type").agg(F.avg("retention_score").alias("avg_retention_score"), F.count(F.lit(1)).alias("user_count"))
