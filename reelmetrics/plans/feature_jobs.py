"""Feature jobs over accounts: each reads silver accounts (first row per
user_id in file order, values as recorded) and returns one row per account.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.contracts import DEFAULT_AS_OF, USER_CATEGORICAL_FEATURES, USER_NUMERIC_FEATURES
from reelmetrics.functions.expressions import parse_timestamp
from reelmetrics.operators import features
from reelmetrics.plans.clean_jobs import first_accounts
from reelmetrics.sources import sinks

NUMERIC = list(USER_NUMERIC_FEATURES)
CATEGORICAL = list(USER_CATEGORICAL_FEATURES)


def _numeric_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    users = first_accounts(spark, source_dir, tuple(NUMERIC))
    return users.select("user_id", *[F.col(c).cast("double").alias(c) for c in NUMERIC])


def temporal_features(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Account tenure and join-calendar features as of ``as_of``."""
    users = first_accounts(spark, source_dir, ("subscription_start_date", "last_payment_date")).select(
        "user_id", parse_timestamp("subscription_start_date").alias("join_date"), "last_payment_date"
    )
    out = features.temporal_features(users, as_of)
    return out.select(
        "user_id", "subscription_length_days", "days_since_last_payment", "join_month", "join_day_of_week", "join_quarter"
    )


def one_hot_encode_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan and gender one-hot encoded, dropping the first value of each."""
    users = first_accounts(spark, source_dir, tuple(CATEGORICAL))
    return features.one_hot_encode(users, CATEGORICAL, unique_names=True)


def label_encode_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan and gender replaced by their rank among sorted distinct values (-1 for null)."""
    users = first_accounts(spark, source_dir, tuple(CATEGORICAL))
    return features.label_encode(users, CATEGORICAL).select("user_id", "subscription_plan_code", "gender_code")


def _scaled(spark: SparkSession, source_dir: str, method: str, root: str | None, as_of: _dt.datetime) -> DataFrame:
    users = _numeric_accounts(spark, source_dir)
    params = features.fit_scaler(users, NUMERIC, method)
    root = sinks.lake_root(spark, root)
    path = f"{root}/features/scaler_{method}/run_id={sinks.run_id(as_of)}"
    sinks.write_table(params.coalesce(1), path)
    saved = spark.read.parquet(path)
    return features.apply_scaler(users, saved, NUMERIC)


def scale_standard(spark: SparkSession, source_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Account numerics standardised with population statistics; parameters are saved and reused."""
    return _scaled(spark, source_dir, "standard", root, as_of)


def scale_minmax(spark: SparkSession, source_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Account numerics min-max scaled to [0, 1]; parameters are saved and reused."""
    return _scaled(spark, source_dir, "minmax", root, as_of)


def scale_robust(spark: SparkSession, source_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Account numerics scaled by median and interquartile range; parameters are saved and reused."""
    return _scaled(spark, source_dir, "robust", root, as_of)


def interaction_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise products of account numerics."""
    users = _numeric_accounts(spark, source_dir)
    out = features.interaction_features(users, NUMERIC)
    return out.select("user_id", *[c for c in out.columns if "_x_" in c])


def target_encode_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan replaced by the mean active-subscription label of its plan."""
    users = first_accounts(spark, source_dir, ("subscription_plan", "is_active"))
    users = users.withColumn("_target", F.col("is_active").cast("int"))
    return features.target_encode(users, "subscription_plan", "_target", "plan_encoded").select("user_id", "plan_encoded")


def engineer_features(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Temporal features, one-hot plan and gender, standard scaling and interactions, saved with the scaler."""
    users = first_accounts(
        spark, source_dir, ("subscription_start_date", "last_payment_date", *CATEGORICAL, *NUMERIC)
    ).withColumn("join_date", parse_timestamp("subscription_start_date")).drop("subscription_start_date")
    users = users.withColumns({c: F.col(c).cast("double") for c in NUMERIC})
    df = features.temporal_features(users, as_of)
    df = features.one_hot_encode(df, CATEGORICAL, unique_names=True)
    scaled_cols = NUMERIC + ["subscription_length_days", "days_since_last_payment", "join_month", "join_day_of_week", "join_quarter"]
    params = features.fit_scaler(df, scaled_cols, "standard")
    root = sinks.lake_root(spark, root)
    run = sinks.run_id(as_of)
    scaler_path = f"{root}/features/engineered/run_id={run}/scaler"
    sinks.write_table(params.coalesce(1), scaler_path)
    df = features.apply_scaler(df, spark.read.parquet(scaler_path), scaled_cols)
    df = features.interaction_features(df, scaled_cols)
    return sinks.write_and_keep(df, f"{root}/features/engineered/run_id={run}/features")
