"""Scores of the models on held-out rows, and what the jobs save."""

import os

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from reelmetrics.plans import model_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_churn_is_ranked_well_on_held_out_accounts(spark, data_root, tmp_path, folder):
    path = os.path.join(data_root, folder)
    users = pd.read_parquet(os.path.join(path, "users.parquet")).dropna(subset="user_id").drop_duplicates("user_id").set_index("user_id")
    got = model_jobs.churn_model(spark, path, root=str(tmp_path)).toPandas().set_index("user_id")
    assert got.index.is_unique and set(got.index) == set(users.index)
    assert got.churn_probability.between(0, 1).all() and (got.held_out == (got.index % 5 == 0)).all()
    held = got[got.held_out].join(users.is_active)
    gone = ~held.is_active.astype(bool)
    auc = (held.churn_probability.rank()[gone].sum() - gone.sum() * (gone.sum() + 1) / 2) / (gone.sum() * (~gone).sum())
    assert auc >= 0.75
    assert spark.read.json(f"{tmp_path}/models/churn/quality").first().auc == pytest.approx(auc, abs=0.01)
    assert PipelineModel.load(f"{tmp_path}/models/churn/model").stages


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sentiment_is_right_on_held_out_reviews(spark, data_root, tmp_path, folder):
    path = os.path.join(data_root, folder)
    reviews = pd.read_parquet(os.path.join(path, "reviews.parquet")).drop_duplicates("review_id").set_index("review_id")
    reviews = reviews[reviews.review_text.fillna("").str.strip() != ""]
    got = model_jobs.review_sentiment_model(spark, path, root=str(tmp_path)).toPandas().set_index("review_id")
    assert got.index.is_unique and set(got.index) == set(reviews.index) and got.p_positive.between(0, 1).all()
    labelled = reviews[reviews.rating.between(3.5, 5) | reviews.rating.between(1, 3)]
    held = labelled[labelled.index.str[-1].isin(["0", "5"])].join(got)
    assert set(got[got.held_out].index) == set(held.index)
    accuracy = ((held.p_positive >= 0.5) == (held.rating >= 3.5)).mean()
    assert accuracy >= 0.75
    assert spark.read.json(f"{tmp_path}/models/review_sentiment/quality").first().accuracy == pytest.approx(accuracy)
