"""Models over accounts and reviews, trained and applied by Spark on all rows.

Each job saves the fitted pipeline and its quality on held-out rows under
``models/<name>`` in the lake, and returns a score for every row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Imputer, NGram, RegexTokenizer, StringIndexer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.contracts import AGE_MAX, AGE_MIN, DEFAULT_AS_OF
from reelmetrics.functions.expressions import floored_days, in_range_or_null, nan_to_null, normalized_text, ts_literal
from reelmetrics.plans.clean_jobs import first_accounts
from reelmetrics.sources import sinks
from reelmetrics.sources.tables import read_plain

#: Accounts whose id is a multiple of this are held out.
CHURN_HOLD_OUT = 5
#: Buckets that words and pairs of words are hashed into.
TEXT_FEATURES = 1 << 16

_CHURN_NUMBERS = ("days_since_watch", "watches", "watches_30_days", "watches_90_days", "mean_minutes", "completed_share", "age", "household_size", "monthly_spend")


def _fit(rows: DataFrame, stages: list, root: str, name: str, quality) -> DataFrame:
    """Train on labelled rows that are not held out, save model and held-out quality, and return all rows with ``p``."""
    model: PipelineModel = Pipeline(stages=stages).fit(rows.where("NOT held_out AND label IS NOT NULL"))
    scored = sinks.materialize(model.transform(rows).select(rows.columns[0], vector_to_array("probability")[1].alias("p"), "held_out", "label"))
    model.write().overwrite().save(f"{root}/models/{name}/model")
    sinks.write_json(quality(scored.where("held_out AND label IS NOT NULL")).coalesce(1), f"{root}/models/{name}/quality")
    return scored


def _held_out_auc(scored: DataFrame) -> DataFrame:
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(scored)
    return scored.agg(F.count("*").alias("held_out_rows")).withColumn("auc", F.lit(float(auc)))


def _held_out_accuracy(scored: DataFrame) -> DataFrame:
    right = (F.col("p") >= 0.5) == (F.col("label") == 1)
    return scored.agg(F.count("*").alias("held_out_rows"), F.avg(right.cast("double")).alias("accuracy"))


def account_features(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What is known of each account on ``as_of``: viewing, engagement and demographics.

    Payment dates are left out. They follow from an account's end, so a model
    that reads them tells nothing in advance.
    """
    now = ts_literal(as_of)
    recent = lambda days: F.count_if(F.col("watch_date") >= ts_literal(as_of - _dt.timedelta(days=days)))
    viewing = (
        read_plain(spark, source_dir, "watch_history")
        .where(F.col("watch_date") < now)
        .groupBy("user_id")
        .agg(
            F.max("watch_date").alias("last_watch"), F.count("*").alias("watches"), recent(30).alias("watches_30_days"), recent(90).alias("watches_90_days"),
            F.avg(nan_to_null("watch_duration_minutes")).alias("mean_minutes"), F.avg((F.col("action") == "completed").cast("double")).alias("completed_share"),
        )
    )
    users = first_accounts(spark, source_dir, ("age", "household_size", "monthly_spend", "subscription_plan", "is_active", "created_at"))
    # An account that never watched has been idle since it began.
    idle = floored_days(F.coalesce("last_watch", "created_at"), now)
    # Counts and amounts spread over orders of magnitude.
    amount = lambda c: F.log1p(F.greatest(c, F.lit(0)).cast("double"))
    none = lambda c: F.coalesce(F.col(c), F.lit(0))
    return users.join(viewing, "user_id", "left").select(
        "user_id",
        amount(idle).alias("days_since_watch"),
        *(amount(none(c)).alias(c) for c in ("watches", "watches_30_days", "watches_90_days")),
        amount(F.col("mean_minutes")).alias("mean_minutes"),
        "completed_share",
        in_range_or_null("age", AGE_MIN, AGE_MAX).alias("age"),
        F.col("household_size").cast("double").alias("household_size"),
        amount(nan_to_null("monthly_spend")).alias("monthly_spend"),
        F.coalesce(normalized_text("subscription_plan"), F.lit("unknown")).alias("plan"),
        (~F.col("is_active")).cast("double").alias("label"),
    )


def churn_model(spark: SparkSession, source_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The probability that each account is no longer active, by a logistic regression on the others."""
    rows = account_features(spark, source_dir, as_of).withColumn("held_out", F.col("user_id") % CHURN_HOLD_OUT == 0)
    numbers = list(_CHURN_NUMBERS)
    stages = [
        Imputer(inputCols=numbers, outputCols=[f"{c}_known" for c in numbers], strategy="median"),
        StringIndexer(inputCol="plan", outputCol="plan_code", handleInvalid="keep"),
        OneHotEncoder(inputCol="plan_code", outputCol="plan_flags"),
        VectorAssembler(inputCols=[*(f"{c}_known" for c in numbers), "plan_flags"], outputCol="features"),
        LogisticRegression(regParam=0.001),
    ]
    scored = _fit(rows, stages, sinks.lake_root(spark, root), "churn", _held_out_auc)
    return scored.select("user_id", F.col("p").alias("churn_probability"), "held_out")


def _sentiment(rating: str) -> Column:
    """1 for good ratings, 0 for poor ones; null where a rating is missing or impossible."""
    return F.when(F.col(rating).between(3.5, 5), 1.0).when(F.col(rating).between(1, 3), 0.0)


def review_sentiment_model(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """How likely each review is positive, by its words and pairs of words alone; star ratings are the labels."""
    reviews = read_plain(spark, source_dir, "reviews").select("review_id", normalized_text("review_text").alias("text"), _sentiment("rating").alias("label"))
    rows = reviews.where("text != ''").dropDuplicates(["review_id"])
    rows = rows.withColumn("held_out", F.col("label").isNotNull() & F.substring("review_id", -1, 1).isin("0", "5"))
    stages: list[Transformer] = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+"),
        NGram(inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=TEXT_FEATURES, binary=True),
        HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=TEXT_FEATURES, binary=True),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(regParam=0.02, maxIter=50),
    ]
    scored = _fit(rows, stages, sinks.lake_root(spark, root), "review_sentiment", _held_out_accuracy)
    return scored.select("review_id", F.col("p").alias("p_positive"), "held_out")
