"""Cleaning and enrichment jobs over the raw tables: imputation, outlier
fences, stand-in join dates, runtime backfill, review conforming, email
deduplication, search-query normalisation, and the log of what deduplication drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.contracts import AGE_MAX, AGE_MIN, CONTRACTS
from reelmetrics.functions.expressions import in_range_or_null, nan_to_null, normalized_text, parse_timestamp, trimmed
from reelmetrics.operators import analytics, clean
from reelmetrics.sources import sinks
from reelmetrics.sources.tables import POSITION_COLUMNS, add_row_id, drop_position, file_order, read_table

TOP_QUERIES = 20


def first_accounts(spark: SparkSession, source_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Silver accounts straight from the raw table: first row per non-null user_id, chosen columns as recorded."""
    users = read_table(spark, source_dir, "users").select("user_id", *columns, "_file_path", "_row_index")
    return drop_position(clean.first_per_key(users, "user_id"))


def impute_median_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing or invalid account ages filled with the exact median of valid ages."""
    users = first_accounts(spark, source_dir, ("age",)).withColumn("age", in_range_or_null("age", AGE_MIN, AGE_MAX))
    return clean.impute_median(users, "age", "age_filled").select("user_id", "age_filled", F.col("age").isNull().alias("was_imputed"))


def iqr_filter_watch_duration(spark: SparkSession, source_dir: str, k: float = 1.5) -> DataFrame:
    """Viewing rows whose duration lies inside the 1.5 IQR fences; null durations are dropped."""
    watch = read_table(spark, source_dir, "watch_history").select(
        "session_id", "user_id", "movie_id", "watch_duration_minutes"
    )
    return watch.where(clean.within_iqr(watch, "watch_duration_minutes", k))


def first_watch_join_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join date of each account, standing in its earliest viewing when the start date is missing."""
    users = first_accounts(spark, source_dir, ("subscription_start_date",)).select(
        "user_id", parse_timestamp("subscription_start_date").alias("join_date")
    )
    watch = read_table(spark, source_dir, "watch_history").select("user_id", "watch_date")
    enriched = clean.first_activity_join_date(users, watch)
    return enriched.select(
        "user_id",
        F.coalesce("join_date", "first_watch").alias("join_date_filled"),
        F.when(F.col("join_date").isNotNull(), "record")
        .when(F.col("first_watch").isNotNull(), "first_watch")
        .otherwise("none")
        .alias("source"),
    )


def backfill_watch_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing watch durations filled with the title's catalogue runtime."""
    watch = read_table(spark, source_dir, "watch_history").select("session_id", "movie_id", "watch_duration_minutes")
    movies = read_table(spark, source_dir, "movies").select("movie_id", "duration_minutes", "_file_path", "_row_index")
    runtimes = clean.catalogue_runtime(movies, "duration_minutes")
    return clean.backfill_duration(watch, runtimes).select("session_id", "movie_id", "watch_duration", "filled")


def conform_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw reviews brought to their contract: parsed dates, numeric rating, default text."""
    reviews = drop_position(read_table(spark, source_dir, "reviews"))
    conformed = clean.conform(reviews, CONTRACTS["reviews"])
    return conformed.select("review_id", "user_id", "movie_id", "rating", "review_date", "review_text")


def dedup_users_by_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first account per normalised email address, with the number of accounts sharing it."""
    users = read_table(spark, source_dir, "users").select("user_id", "email", "_file_path", "_row_index")
    keyed = users.withColumn("email_key", F.lower(trimmed("email"))).where("email_key != ''")
    return keyed.groupBy("email_key").agg(
        F.min_by("user_id", file_order()).alias("user_id"),
        F.count(F.lit(1)).alias("accounts"),
    )


def top_search_queries(spark: SparkSession, source_dir: str, k: int = TOP_QUERIES) -> DataFrame:
    """Most frequent normalised search queries with their distinct searchers."""
    logs = read_table(spark, source_dir, "search_logs").select("search_query", "user_id")
    keyed = logs.withColumn("query_key", normalized_text("search_query")).where(
        F.col("query_key").isNotNull() & (F.col("query_key") != "")
    )
    counts = keyed.groupBy("query_key").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users")
    )
    return analytics.top_k(counts, k, [F.desc("searches"), F.asc("query_key")]).select(
        "rank", "query_key", "searches", "users"
    )


def clean_accounts(spark: SparkSession, source_dir: str, k: float = 1.5) -> DataFrame:
    """Accounts ready for analysis: gaps filled, one row per email address, spending outliers dropped.

    Ages outside the valid range count as missing and take the median of the others; a
    missing gender becomes ``Unknown``, a missing plan ``unknown``. The first row of
    an address stands for it; if its spending is missing or an outlier, the address goes.
    Median and fences come from all rows of the export, repeats included.
    """
    columns = ("user_id", "email", "age", "gender", "subscription_plan", "monthly_spend", *POSITION_COLUMNS)
    users = read_table(spark, source_dir, "users").select(*columns).withColumn("age", in_range_or_null("age", AGE_MIN, AGE_MAX))
    filled = clean.impute_median(users, "age").fillna({"gender": "Unknown", "subscription_plan": "unknown"})
    first = clean.first_per_key(filled.withColumn("email_key", F.lower(trimmed("email"))).where("email_key != ''"), "email_key")
    return first.where(clean.within_iqr(users, "monthly_spend", k)).select("email_key", "user_id", "age", "gender", "subscription_plan", "monthly_spend")


def dropped_duplicates(rows: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """Why each row that is not in ``kept`` was dropped: (row_id, key_value, kept_row_id, reason, changed_columns).

    ``kept`` holds the first row of every key. Both tables have ``row_id``. Null and NaN
    count as equal.
    """
    data = sorted(c for c in rows.columns if c != "row_id")
    value = lambda c: nan_to_null(c) if dict(rows.dtypes)[c] in ("double", "float") else F.col(f"`{c}`")
    content = lambda df: df.select("row_id", F.col(key).alias("key_value"), F.struct(*(value(c).alias(c) for c in data)).alias("row"))
    stands = content(kept).withColumnsRenamed({"row_id": "kept_row_id", "row": "kept_row"})
    met = content(rows).join(stands, "key_value", "left").where("kept_row_id IS NULL OR row_id != kept_row_id")
    differs = (F.when(~F.col("row").getField(c).eqNullSafe(F.col("kept_row").getField(c)), F.lit(c)) for c in data)
    changed = F.when(F.col("key_value").isNotNull(), F.concat_ws(",", *differs))
    reason = F.when(F.col("key_value").isNull(), "no_key").when(F.col("changed_columns") == "", "copy").otherwise("conflict")
    return met.withColumn("changed_columns", changed).select("row_id", "key_value", "kept_row_id", reason.alias("reason"), "changed_columns")


def duplicate_resolution_log(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Deduplicate accounts and titles, and log every dropped row with the row that stands for it.

    Writes ``resolved/users``, ``resolved/movies`` and ``resolved/log``; kept and logged rows
    together are all rows of the exports.
    """
    base = f"{sinks.lake_root(spark, root)}/resolved"
    logs = []
    for source in ("users", "movies"):
        key = CONTRACTS[source].key
        rows = drop_position(add_row_id(read_table(spark, source_dir, source), "row_id"))
        kept = sinks.write_and_keep(clean.first_per_key(rows, key, F.col("row_id")), f"{base}/{source}")
        logs.append(dropped_duplicates(rows, kept, key).select(F.lit(source).alias("source"), "*"))
    return sinks.write_and_keep(logs[0].union(logs[1]), f"{base}/log")
