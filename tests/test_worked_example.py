"""A hand-checked example: five accounts, four titles, six watches, three reviews
and six recommendation impressions, with duplicates, a null key, an unknown title,
a too-young age and a missing runtime. The expected KPIs follow from the formulas."""

import datetime as dt

import pytest

from reelmetrics.plans import lake_jobs
from tests.conftest import assert_same_rows

AS_OF = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("example"))
    tables = {
        "users": (
            "user_id string, subscription_type string, join_date string, country string, age double, gender string, is_active boolean",
            [
                ("u1", "premium", "2024-01-01 00:00:00", "usa", 30.0, "F", True),
                ("u2", "basic", "2024-01-10 12:00:00", "Canada", 12.0, "M", True),
                ("u3", "standard", "2024-02-01 00:00:00", "usa", 100.0, None, False),
                ("u1", "basic", "2024-01-05 00:00:00", "canada", 44.0, "F", True),
                (None, "basic", "2024-01-01 00:00:00", "usa", 25.0, "M", True),
            ],
        ),
        "movies": (
            "movie_id string, title string, genre string, release_year bigint, duration double",
            [
                ("m1", "Alpha", "Drama", 2020, 100.0),
                ("m2", "Beta", "Comedy", 2021, 50.0),
                ("m3", "Gamma", "Drama", 2022, None),
                ("m1", "Alpha again", "Drama", 2020, 200.0),
            ],
        ),
        "watch_history": (
            "session_id string, user_id string, movie_id string, watch_date timestamp_ntz, watch_duration double",
            [
                ("s1", "u1", "m1", dt.datetime(2024, 1, 2, 10), 90.0),
                ("s2", "u1", "m2", dt.datetime(2024, 2, 20, 9), 20.0),
                ("s3", "u1", "m1", dt.datetime(2024, 2, 21, 9), None),
                ("s4", "u2", "m2", dt.datetime(2024, 1, 10), 50.0),
                ("s5", "u2", "m9", dt.datetime(2024, 1, 11), 10.0),
                ("s6", "u9", "m1", dt.datetime(2024, 1, 12), 10.0),
            ],
        ),
        "reviews": (
            "user_id string, movie_id string, rating double, review_date string",
            [("u1", "m1", 5.0, "2024-01-03"), ("u2", "m1", 3.0, "2024-01-11"), ("u1", "m2", 2.0, "2024-02-21")],
        ),
        "recommendation_logs": (
            "user_id string, movie_id string, recommendation_date timestamp_ntz, clicked int",
            [
                ("u1", "m1", dt.datetime(2024, 1, 1), 1),
                ("u2", "m1", dt.datetime(2024, 1, 1), 0),
                ("u3", "m1", dt.datetime(2024, 2, 1), 0),
                ("u3", "m1", dt.datetime(2024, 2, 2), 0),
                ("u1", "m2", dt.datetime(2024, 2, 1), 1),
                ("u3", "m2", dt.datetime(2024, 2, 1), 0),
            ],
        ),
        "search_logs": (
            "user_id string, search_query string, search_date timestamp_ntz",
            [("u1", "alpha", dt.datetime(2024, 1, 1))],
        ),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_engagement(spark, example_dir):
    got = rows(lake_jobs.user_engagement_kpis(spark, example_dir))
    assert_same_rows(got, [
        {"user_id": "u1", "total_watches": 3, "total_duration": 110.0, "avg_duration": 55.0, "completed_watches": 1,
         "subscription_type": "premium", "country": "USA", "age": 30.0, "engagement_score": 0.3 + 0.4 / 3 + 0.3},
        {"user_id": "u2", "total_watches": 1, "total_duration": 50.0, "avg_duration": 50.0, "completed_watches": 1,
         "age": None, "engagement_score": 0.1 + 0.4 + 0.3 * 50 / 55},
        {"user_id": "u3", "total_watches": 0, "total_duration": 0.0, "avg_duration": 0.0, "completed_watches": 0,
         "engagement_score": 0.0},
    ], ["user_id"])


def test_content(spark, example_dir):
    got = rows(lake_jobs.content_performance_kpis(spark, example_dir))
    assert_same_rows(got, [
        {"movie_id": "m1", "total_watches": 2, "avg_duration": 90.0, "completion_rate": 0.5, "total_reviews": 2,
         "avg_rating": 4.0, "title": "Alpha", "engagement_score": 0.8},
        {"movie_id": "m2", "total_watches": 2, "avg_duration": 35.0, "completion_rate": 0.5, "total_reviews": 1,
         "avg_rating": 2.0, "engagement_score": 0.65},
        {"movie_id": "m3", "total_watches": 0, "avg_duration": 0.0, "completion_rate": 0.0, "total_reviews": 0,
         "avg_rating": 0.0, "engagement_score": 0.0},
    ], ["movie_id"])


def test_recommendations(spark, example_dir):
    got = rows(lake_jobs.recommendation_kpis(spark, example_dir))
    assert_same_rows(got, [
        {"movie_id": "m1", "times_recommended": 4, "times_clicked": 1, "click_through_rate": 0.25, "recommendation_relevance": 0.25},
        {"movie_id": "m2", "times_recommended": 2, "times_clicked": 1, "click_through_rate": 0.5, "recommendation_relevance": 0.25},
        {"movie_id": "m3", "times_recommended": 0, "times_clicked": 0, "click_through_rate": 0.0, "recommendation_relevance": 0.0},
    ], ["movie_id"])


def test_retention(spark, example_dir):
    got = rows(lake_jobs.retention_kpis(spark, example_dir, AS_OF))
    recency = 1 - 8 / 51
    assert_same_rows(got, [
        {"user_id": "u1", "days_to_first_watch": 1.0, "days_between_watches": 49.0, "watch_frequency": 90 / 49,
         "is_active": True, "retention_score": 0.4 * recency + 0.3 + 0.3},
        {"user_id": "u2", "days_to_first_watch": -1.0, "days_between_watches": 0.0, "watch_frequency": 0.0,
         "is_active": False, "retention_score": 0.0},
        {"user_id": "u3", "days_to_first_watch": 0.0, "days_between_watches": 0.0, "watch_frequency": 0.0,
         "is_active": False, "retention_score": 0.0, "first_watch": None},
    ], ["user_id"])


def test_summaries(spark, example_dir):
    e = lake_jobs.engagement_summary(spark, example_dir).first()
    assert e.total_users == 3 and e.highly_engaged_users == 2
    r = lake_jobs.recommendation_summary(spark, example_dir).first()
    assert r.total_recommendations == 6 and r.high_ctr_content_count == 1
    k = lake_jobs.retention_summary(spark, example_dir, AS_OF).first()
    assert k.active_users == 1 and k.high_retention_users == 1


def test_gold_layer_statuses(spark, example_dir, tmp_path):
    status = {r.kpi_table: (r.status, r.row_count) for r in lake_jobs.gold_layer(spark, example_dir, str(tmp_path), AS_OF).collect()}
    assert status == {
        "user_engagement_kpis": ("ok", 3),
        "content_performance_kpis": ("ok", 3),
        "recommendation_kpis": ("ok", 3),
        "retention_kpis": ("ok", 3),
    }
    snapshot = spark.read.json(f"{tmp_path}/gold/gold_summary")
    assert snapshot.count() == 15


def test_run_lake_is_repeatable(spark, example_dir, tmp_path):
    first = sorted(tuple(r) for r in lake_jobs.run_lake(spark, example_dir, str(tmp_path), AS_OF).collect())
    again = sorted(tuple(r) for r in lake_jobs.run_lake(spark, example_dir, str(tmp_path), AS_OF).collect())
    assert first == again
    assert {r[0]: r[3] for r in first}["retention_kpis"] == 11
    silver_users = spark.read.parquet(f"{tmp_path}/silver/users_silver")
    assert silver_users.count() == 3
