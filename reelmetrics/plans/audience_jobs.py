"""Who watches, month by month and by taste: active accounts, cohorts, and genres by age, gender and country."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics.contracts import AGE_MAX, AGE_MIN, DEFAULT_AS_OF
from reelmetrics.functions.expressions import normalized_text, trimmed, ts_literal
from reelmetrics.plans import layers
from reelmetrics.plans.clean_jobs import first_accounts
from reelmetrics.sources.tables import read_plain


def account_months(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``(user_id, month, first_month)``: the months in which each known account watched a known title before ``as_of``.

    Viewing rows are reduced to one per account, title and month before they
    meet the dimensions, so repeats and busy accounts cost nothing there.
    """
    watch = read_plain(spark, source_dir, "watch_history").where(F.col("watch_date") < ts_literal(as_of))
    seen = watch.select("user_id", "movie_id", F.trunc(F.to_date("watch_date"), "month").alias("month")).distinct()
    known = seen.join(read_plain(spark, source_dir, "movies").select("movie_id"), "movie_id", "left_semi").select("user_id", "month").distinct()
    known = known.join(read_plain(spark, source_dir, "users").select("user_id"), "user_id", "left_semi")
    return known.withColumn("first_month", F.min("month").over(Window.partitionBy("user_id")))


def monthly_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that watched in each month, new ones and those that came back."""
    is_new = F.count_if(F.col("month") == F.col("first_month"))
    return account_months(spark, source_dir).groupBy("month").agg(
        F.count("*").alias("active_accounts"), is_new.alias("new_accounts"), (F.count("*") - is_new).alias("returning_accounts")
    )


def cohort_retention(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """For the accounts that began in one month, the share that watched in each later month before ``as_of``.

    Months without viewing have a row too.
    """
    counts = account_months(spark, source_dir, as_of).groupBy(F.col("first_month").alias("cohort_month"), "month").agg(F.count("*").alias("active_accounts"))
    last = F.trunc(F.to_date(ts_literal(as_of - _dt.timedelta(microseconds=1))), "month")
    cohorts = counts.where("month = cohort_month").select(
        "cohort_month", F.col("active_accounts").alias("cohort_size"), F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    active = F.coalesce("active_accounts", F.lit(0)).cast("bigint")
    return cohorts.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_number"),
        "cohort_size",
        active.alias("active_accounts"),
        (active / F.col("cohort_size")).alias("retention"),
    )


def genre_taste_by_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each age group, gender and country shares its viewing among genres, against all viewers.

    Sessions are counted once per combination of genre and viewer traits; the
    three dimensions are then grouping sets of that small table.
    """
    s = layers.silver_from_source(spark, source_dir, (), columns={"users": layers.USER_KPI_COLUMNS, "movies": layers.MOVIE_KPI_COLUMNS})
    plain = lambda c: F.upper(F.trim(c))
    users = s["users"].select("user_id", (F.floor(F.col("age") / 10) * 10).cast("string").alias("age"), plain("gender").alias("gender"), plain("country").alias("country"))
    movies = s["movies"].select("movie_id", plain("genre").alias("genre")).where("genre IS NOT NULL")
    sessions = read_plain(spark, source_dir, "watch_history").select("session_id", "user_id", "movie_id").distinct()
    counted = sessions.groupBy("user_id", "movie_id").agg(F.count("*").alias("n")).join(movies, "movie_id").join(users, "user_id")
    combined = counted.groupBy("age", "gender", "country", "genre").agg(F.sum("n").alias("n"))
    dimensions = ("age", "gender", "country")
    told = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("group_value")) for d in dimensions)))
    by_genre = combined.select(told.alias("d"), "genre", "n").select("d.*", "genre", "n").where("group_value IS NOT NULL").groupBy("dimension", "group_value", "genre").agg(F.sum("n").alias("sessions"))
    over = lambda *keys: F.sum("sessions").over(Window.partitionBy(*keys))
    share = F.col("sessions") / over("dimension", "group_value")
    usual = over("dimension", "genre") / over("dimension")
    return by_genre.select("dimension", "group_value", "genre", "sessions", share.alias("genre_share"), (share / usual).alias("lift"))


def watch_sessions_per_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, minutes and completion rate per type of device, however it is spelled."""
    s = layers.silver_from_source(spark, source_dir, ("watch_history",), columns={"users": ("user_id",), "movies": layers.MOVIE_KPI_COLUMNS})
    sessions = s["watch_history"].select("session_id", normalized_text("device_type").alias("device"), "watch_duration", "completed").dropDuplicates(["session_id"])
    return sessions.groupBy("device").agg(
        F.count("*").alias("sessions"), F.coalesce(F.sum("watch_duration"), F.lit(0.0)).alias("minutes"), F.avg("completed").alias("completion_rate")
    )


def review_helpfulness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per title: reviews, their mean helpful votes, and the share written by verified viewers."""
    movies = layers.silver_from_source(spark, source_dir, (), columns={"users": ("user_id",), "movies": layers.MOVIE_KPI_COLUMNS})["movies"]
    reviews = read_plain(spark, source_dir, "reviews").select("review_id", "movie_id", "helpful_votes", "is_verified_viewer").dropDuplicates(["review_id"])
    judged = reviews.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.avg("helpful_votes").alias("votes"), F.avg(F.coalesce("is_verified_viewer", F.lit(False)).cast("double")).alias("verified")
    )
    return movies.select("movie_id", "title").join(judged, "movie_id", "left").select(
        "movie_id", "title", F.coalesce("n", F.lit(0)).cast("bigint").alias("review_count"),
        F.coalesce("votes", F.lit(0.0)).alias("avg_helpful_votes"), F.coalesce("verified", F.lit(0.0)).alias("verified_share"),
    )


def churn_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate of each group of accounts by plan, gender, country, device, age and viewing, against that of all.

    An account without a value for a factor is left out of that factor alone. Lift above 1 means more
    churn than usual. Accounts are counted once per combination of traits, then per factor.
    """
    accounts = first_accounts(spark, source_dir, ("subscription_plan", "gender", "country", "primary_device", "age", "is_active"))
    watched = read_plain(spark, source_dir, "watch_history").select("user_id", "session_id").distinct().groupBy("user_id").agg(F.count("session_id").alias("n"))
    n = F.coalesce("n", F.lit(0))
    texts = {"plan": "subscription_plan", "gender": "gender", "country": "country", "device": "primary_device"}
    traits = {factor: F.upper(trimmed(column)) for factor, column in texts.items()} | {
        "age": F.when(F.col("age").between(AGE_MIN, AGE_MAX), (F.floor(F.col("age") / 10) * 10).cast("string")),
        "sessions": F.when(n == 0, "0").when(n < 10, "1-9").when(n < 100, "10-99").otherwise("100+"),
    }
    combined = (
        accounts.join(watched, "user_id", "left")
        .groupBy(*(trait.alias(factor) for factor, trait in traits.items()))
        .agg(F.count("*").alias("n"), F.count_if(~F.col("is_active")).alias("left"))
    )
    told = F.explode(F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).alias("group_value")) for f in traits)))
    groups = combined.select(told.alias("t"), "n", "left").select("t.*", "n", "left").where("group_value != ''")
    rates = groups.groupBy("factor", "group_value").agg(F.sum("n").alias("accounts"), F.sum("left").alias("churned")).withColumn("churn_rate", F.col("churned") / F.col("accounts"))
    of_factor = Window.partitionBy("factor")
    usual = F.sum("churned").over(of_factor) / F.sum("accounts").over(of_factor)
    return rates.withColumn("lift", F.try_divide("churn_rate", usual))
