"""Each reference SQL beside the jobs, run by DuckDB over the same Parquet tables,
must return the same rows as the Spark job."""

import os

import duckdb
import pytest

from reelmetrics.contracts import SOURCES
from reelmetrics.plans import audience_jobs, clean_jobs, dashboard_jobs, journey_jobs, lake_jobs, profile_jobs, quarantine_jobs, search_jobs, snapshot_jobs
from reelmetrics.plans.oracle import load_oracle_sql
from tests.conftest import assert_same_rows

JOBS = {
    "user_engagement_kpis": (lake_jobs.user_engagement_kpis, ["user_id"]),
    "content_performance_kpis": (lake_jobs.content_performance_kpis, ["movie_id"]),
    "recommendation_kpis": (lake_jobs.recommendation_kpis, ["movie_id"]),
    "retention_kpis": (lake_jobs.retention_kpis, ["user_id"]),
    "silver_users": (lake_jobs.silver_users, ["user_id"]),
    "silver_watch_history": (lake_jobs.silver_watch_history, ["session_id", "watch_duration", "completed"]),
    "watches_by_hour": (dashboard_jobs.watches_by_hour, ["hour"]),
    "top_genres": (dashboard_jobs.top_genres, ["rank"]),
    "duplicate_row_stats": (profile_jobs.duplicate_row_stats, ["total_rows"]),
    "orphan_counts": (profile_jobs.orphan_counts, ["source", "column_name"]),
    "engagement_summary": (lake_jobs.engagement_summary, ["total_users"]),
    "content_summary": (lake_jobs.content_summary, ["total_movies"]),
    "recommendation_summary": (lake_jobs.recommendation_summary, ["total_recommendations"]),
    "retention_summary": (lake_jobs.retention_summary, ["active_users"]),
    "retention_by_subscription": (dashboard_jobs.retention_by_subscription, ["subscription_type"]),
    "top_content": (dashboard_jobs.top_content, ["rank"]),
    "monthly_active_accounts": (audience_jobs.monthly_active_accounts, ["month"]),
    "cohort_retention": (audience_jobs.cohort_retention, ["cohort_month", "month_number"]),
    "genre_taste_by_demographics": (audience_jobs.genre_taste_by_demographics, ["dimension", "group_value", "genre"]),
    "watch_sessions_per_device": (audience_jobs.watch_sessions_per_device, ["device"]),
    "review_helpfulness": (audience_jobs.review_helpfulness, ["movie_id"]),
    "recommendation_attribution": (journey_jobs.recommendation_attribution, ["algorithm_version"]),
    "search_to_watch_funnel": (journey_jobs.search_to_watch_funnel, ["query_key"]),
    "search_suggestions": (search_jobs.search_suggestions, ["typed", "rank"]),
    "clean_accounts": (clean_jobs.clean_accounts, ["email_key"]),
    "churn_factors": (audience_jobs.churn_factors, ["factor", "group_value"]),
    "retention_training_set": (snapshot_jobs.retention_training_set, ["snapshot_date", "user_id"]),
    "fact_quarantine": (quarantine_jobs.fact_quarantine, ["source", "row_id", "column_name"]),
}


def duck(folder: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(load_oracle_sql()))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    fn, key = JOBS[name]
    path = os.path.join(data_root, folder)
    expected = duck(path, load_oracle_sql()[name])
    actual = [r.asDict() for r in fn(spark, path).collect()]
    assert_same_rows(actual, expected, key, tol=1e-9)


def test_every_sql_has_a_job():
    assert set(load_oracle_sql()) <= set(JOBS)
