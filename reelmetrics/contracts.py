"""Table contracts, column aliases, profiling rules, thresholds and KPI weights.

Everything the jobs need to know about the six source tables lives here, so
the operators themselves stay generic: they receive column names, bounds and
weights as arguments and never hard-code a table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

SOURCES = ("users", "movies", "watch_history", "reviews", "search_logs", "recommendation_logs")

# The fixed evaluation date of a run: every "now" in a job is this value.
DEFAULT_AS_OF = _dt.datetime(2026, 1, 1, 0, 0, 0)

# Text formats accepted for dates held as strings, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy")

# Quality thresholds: share of missing values, share of duplicate rows,
# z-score cut, minimum completeness, correlation cut, category count limit.
MISSING_THRESHOLD = 0.1
DUPLICATE_THRESHOLD = 0.05
OUTLIER_Z = 3.0
MIN_COMPLETENESS = 0.95
CORRELATION_THRESHOLD = 0.8
CATEGORY_LIMIT = 50

# A watch is complete when its duration reaches this share of the runtime.
COMPLETION_RATIO = 0.9

# Valid age range (both bounds valid).
AGE_MIN, AGE_MAX = 13, 100

# Declared account rules: allowed plans and the earliest join date.
ALLOWED_PLANS = ("basic", "standard", "premium")
EARLIEST_JOIN = _dt.datetime(2020, 1, 1, 0, 0, 0)

# Score weights of the four KPI tables.
ENGAGEMENT_WEIGHTS = {"watches": 0.3, "completion": 0.4, "duration": 0.3}
CONTENT_WEIGHTS = {"watches": 0.3, "completion": 0.4, "rating": 0.3}
RETENTION_WEIGHTS = {"recency": 0.4, "frequency": 0.3, "span": 0.3}
ACTIVE_WITHIN_DAYS = 30
HIGH_SCORE = 0.7
HIGH_CTR = 0.3

# Metadata columns added by bronze; they never take part in duplicate tests.
METADATA_COLUMNS = ("ingestion_timestamp", "data_source", "bronze_id")


@dataclass(frozen=True)
class TableContract:
    """What a source table must and may hold, and how it is profiled.

    ``aliases`` map a file column to its logical name and apply only when the
    logical column is absent. ``defaults`` give the value of an absent
    optional column. The profiling lists select the columns for the outlier,
    distribution and date-range checks.
    """

    name: str
    key: str | None
    required: tuple[str, ...]
    aliases: dict[str, str] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    numeric: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    profile_numeric: tuple[str, ...] = ()
    profile_categorical: tuple[str, ...] = ()
    profile_dates: tuple[str, ...] = ()
    references: tuple[tuple[str, str, str], ...] = ()


CONTRACTS: dict[str, TableContract] = {
    "users": TableContract(
        name="users",
        key="user_id",
        required=("user_id",),
        aliases={"subscription_plan": "subscription_type", "subscription_start_date": "join_date"},
        defaults={"subscription_type": "basic", "country": "unknown", "age": 0.0, "gender": "unspecified"},
        numeric=("age",),
        dates=("join_date",),
        profile_numeric=("age",),
        profile_categorical=("subscription_type", "country", "gender"),
        profile_dates=("join_date",),
    ),
    "movies": TableContract(
        name="movies",
        key="movie_id",
        required=("movie_id", "title", "release_year"),
        aliases={"genre_primary": "genre", "duration_minutes": "duration", "rating": "content_rating"},
        defaults={"genre": "uncategorized", "duration": 0.0, "content_rating": "unrated"},
        numeric=("release_year", "duration"),
        profile_numeric=("release_year", "duration"),
        profile_categorical=("genre",),
    ),
    "watch_history": TableContract(
        name="watch_history",
        key=None,
        required=("user_id", "movie_id", "watch_date"),
        aliases={"watch_duration_minutes": "watch_duration"},
        defaults={"watch_duration": 0.0},
        numeric=("watch_duration",),
        dates=("watch_date",),
        profile_numeric=("watch_duration",),
        profile_dates=("watch_date",),
        references=(("user_id", "users", "user_id"), ("movie_id", "movies", "movie_id")),
    ),
    "reviews": TableContract(
        name="reviews",
        key=None,
        required=("user_id", "movie_id", "rating", "review_date"),
        defaults={"review_text": ""},
        numeric=("rating",),
        dates=("review_date",),
        profile_numeric=("rating",),
        profile_dates=("review_date",),
        references=(("user_id", "users", "user_id"), ("movie_id", "movies", "movie_id")),
    ),
    "search_logs": TableContract(
        name="search_logs",
        key=None,
        required=("user_id", "search_query", "search_date"),
        defaults={"results_clicked": "unknown"},
        dates=("search_date",),
        profile_dates=("search_date",),
        references=(("user_id", "users", "user_id"),),
    ),
    "recommendation_logs": TableContract(
        name="recommendation_logs",
        key=None,
        required=("user_id", "movie_id", "recommendation_date"),
        aliases={"was_clicked": "clicked"},
        defaults={"clicked": 0},
        dates=("recommendation_date",),
        profile_categorical=("clicked",),
        profile_dates=("recommendation_date",),
        references=(("user_id", "users", "user_id"), ("movie_id", "movies", "movie_id")),
    ),
}

# Column types of the raw exports, for forms that do not carry types.
RAW_SCHEMAS = {
    "users": (
        "user_id bigint, email string, first_name string, last_name string, age double, gender string, "
        "country string, state_province string, city string, subscription_plan string, "
        "subscription_start_date string, is_active boolean, monthly_spend double, primary_device string, "
        "household_size int, created_at timestamp_ntz, last_payment_date timestamp_ntz"
    ),
    "movies": (
        "movie_id bigint, title string, content_type string, genre_primary string, genre_secondary string, "
        "release_year bigint, duration_minutes double, rating string, language string, "
        "country_of_origin string, critic_score double, production_budget double, box_office_revenue double, "
        "number_of_seasons int, number_of_episodes int, is_original boolean, added_to_platform timestamp_ntz, "
        "content_warning boolean"
    ),
    "watch_history": (
        "session_id string, user_id bigint, movie_id bigint, watch_date timestamp_ntz, device_type string, "
        "watch_duration_minutes double, progress_percentage double, action string, quality string, "
        "location_country string, is_download boolean, user_rating double"
    ),
    "reviews": (
        "review_id string, user_id bigint, movie_id bigint, rating double, review_date string, "
        "review_text string, helpful_votes int, is_verified_viewer boolean"
    ),
    "search_logs": (
        "search_id string, user_id bigint, search_query string, search_date timestamp_ntz, "
        "results_returned int, results_clicked int, clicked_movie_id bigint, device_type string, "
        "search_duration_seconds double"
    ),
    "recommendation_logs": (
        "recommendation_id string, user_id bigint, movie_id bigint, recommendation_date timestamp_ntz, "
        "recommendation_type string, recommendation_score double, was_clicked boolean, position_in_list int, "
        "device_type string, time_of_day string, algorithm_version string"
    ),
}

# Required fields as the raw files name them, for validation before aliasing.
RAW_REQUIRED = {
    "users": ("user_id",),
    "movies": ("movie_id", "title", "release_year"),
    "watch_history": ("user_id", "movie_id", "watch_date"),
    "reviews": ("user_id", "movie_id", "rating", "review_date"),
    "search_logs": ("user_id", "search_query", "search_date"),
    "recommendation_logs": ("user_id", "movie_id", "recommendation_date"),
}

# Profiled columns under their raw file names.
RAW_PROFILE_NUMERIC = {
    "users": ("age",),
    "movies": ("release_year", "duration_minutes"),
    "watch_history": ("watch_duration_minutes",),
    "reviews": ("rating",),
}
RAW_PROFILE_CATEGORICAL = {
    "users": ("subscription_plan", "country", "gender"),
    "movies": ("genre_primary",),
    "recommendation_logs": ("was_clicked",),
}
RAW_PROFILE_DATES = {
    "users": ("subscription_start_date",),
    "reviews": ("review_date",),
    "watch_history": ("watch_date",),
    "search_logs": ("search_date",),
    "recommendation_logs": ("recommendation_date",),
}

# Foreign keys of the fact tables: (source, column, parent table, parent key).
REFERENCES = (
    ("watch_history", "user_id", "users", "user_id"),
    ("watch_history", "movie_id", "movies", "movie_id"),
    ("reviews", "user_id", "users", "user_id"),
    ("reviews", "movie_id", "movies", "movie_id"),
    ("recommendation_logs", "user_id", "users", "user_id"),
    ("recommendation_logs", "movie_id", "movies", "movie_id"),
    ("search_logs", "user_id", "users", "user_id"),
)

# Numeric catalogue columns screened for strong correlations, in table order.
MOVIE_NUMERIC = (
    "release_year", "duration_minutes", "critic_score", "production_budget",
    "box_office_revenue", "number_of_seasons", "number_of_episodes",
)

# Account columns used by the feature jobs.
USER_NUMERIC_FEATURES = ("age", "monthly_spend", "household_size")
USER_CATEGORICAL_FEATURES = ("subscription_plan", "gender")

KPI_TABLES = ("user_engagement_kpis", "content_performance_kpis", "recommendation_kpis", "retention_kpis")
