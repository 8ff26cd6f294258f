"""Profiling jobs over a folder of raw source tables.

Each function reads the raw tables it needs and returns a flat DataFrame of
findings; the raw data is never filtered. Jobs that save output (snapshots,
reports) write under the lake root.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.contracts import (
    AGE_MAX,
    AGE_MIN,
    ALLOWED_PLANS,
    DEFAULT_AS_OF,
    EARLIEST_JOIN,
    MOVIE_NUMERIC,
    RAW_PROFILE_DATES,
    RAW_PROFILE_NUMERIC,
    RAW_REQUIRED,
    REFERENCES,
    SOURCES,
)
from reelmetrics.functions.expressions import parse_timestamp
from reelmetrics.operators import quality
from reelmetrics.sources import sinks
from reelmetrics.sources.tables import add_row_id, drop_position, read_plain, read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_values_profile(spark: SparkSession, source_dir: str, table: str = "watch_history") -> DataFrame:
    """Per-column nulls of a raw table, flagged above 10% missing."""
    return quality.missing_values(read_plain(spark, source_dir, table))


def duplicate_row_stats(spark: SparkSession, source_dir: str, table: str = "recommendation_logs") -> DataFrame:
    """Rows repeating an earlier row in every column, with a 5% flag."""
    return quality.duplicate_stats(read_plain(spark, source_dir, table))


def outlier_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """z-score outlier counts for each profiled numeric column of the raw tables."""
    parts = [
        quality.outlier_stats(read_plain(spark, source_dir, source), list(cols)).select(
            F.lit(source).alias("source"), "*"
        )
        for source, cols in RAW_PROFILE_NUMERIC.items()
    ]
    return _union(parts)


def outlier_rows(
    spark: SparkSession,
    source_dir: str,
    cols: tuple[str, ...] = ("watch_duration_minutes", "progress_percentage"),
) -> DataFrame:
    """Viewing rows flagged as z-score outliers, by column and 0-based file position."""
    watch = read_table(spark, source_dir, "watch_history").select("session_id", *cols, "_file_path", "_row_index")
    positioned = add_row_id(watch, "row_pos")
    return quality.outlier_rows(positioned, list(cols), ["row_pos", "session_id"])


def value_distributions(
    spark: SparkSession, source_dir: str, cols: tuple[str, ...] = ("subscription_plan", "country", "gender")
) -> DataFrame:
    """Frequency, share, distinct count and rank of each categorical account value."""
    return quality.value_distributions(read_plain(spark, source_dir, "users"), list(cols))


def date_range_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid date span, invalid count and distinct timestamps of each date column."""
    parts = [
        quality.date_ranges(read_plain(spark, source_dir, source), list(cols)).select(F.lit(source).alias("source"), "*")
        for source, cols in RAW_PROFILE_DATES.items()
    ]
    return _union(parts)


def required_field_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Absent required columns and nulls in present ones, for all six sources."""
    parts = [
        quality.required_field_nulls(read_plain(spark, source_dir, source), fields).select(
            F.lit(source).alias("source"), "*"
        )
        for source, fields in RAW_REQUIRED.items()
    ]
    return _union(parts)


def rule_violations(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Account values breaking the declared plan, age and join-date rules."""
    users = read_plain(spark, source_dir, "users").select(
        "subscription_plan", "age", parse_timestamp("subscription_start_date").alias("join_date")
    )
    return quality.rule_violations(users, as_of, ALLOWED_PLANS, (AGE_MIN, AGE_MAX), EARLIEST_JOIN)


def orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose user or movie reference has no parent row, per reference."""
    parts = []
    for source, column, parent, key in REFERENCES:
        fact = read_plain(spark, source_dir, source)
        dim = read_plain(spark, source_dir, parent)
        parts.append(
            quality.orphan_counts(fact, column, dim, key).select(
                F.lit(source).alias("source"),
                F.lit(column).alias("column_name"),
                F.lit(parent).alias("parent_table"),
                "orphan_rows",
                "null_keys",
            )
        )
    return _union(parts)


def completeness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the six raw tables whose non-null share is below 95%."""
    parts = [
        quality.completeness(read_plain(spark, source_dir, source)).select(F.lit(source).alias("table_name"), "*")
        for source in SOURCES
    ]
    return _union(parts)


def high_correlations(spark: SparkSession, source_dir: str, cols: tuple[str, ...] = MOVIE_NUMERIC) -> DataFrame:
    """Pairs of numeric catalogue columns with |Pearson r| above 0.8."""
    movies = read_plain(spark, source_dir, "movies")
    return quality.high_correlations(movies, [c for c in cols if c in movies.columns])


def cardinality_check(
    spark: SparkSession, source_dir: str, tables: tuple[str, ...] = ("users", "movies", "watch_history", "search_logs")
) -> DataFrame:
    """Text columns with more than 50 distinct values."""
    parts = []
    for table in tables:
        df = read_plain(spark, source_dir, table)
        parts.append(
            quality.distinct_counts(df, quality.string_columns(df)).select(F.lit(table).alias("table_name"), "*")
        )
    return _union(parts)


def layer_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns, missing-cell and duplicate-row percentages of the six raw tables."""
    return _union([quality.layer_quality_summary(read_plain(spark, source_dir, s), s) for s in SOURCES])


def validate_raw_snapshot(
    spark: SparkSession,
    source_dir: str,
    table: str = "reviews",
    root: str | None = None,
    as_of: _dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Required-field findings of a raw table, saved with an unfiltered snapshot under a run id."""
    root = sinks.lake_root(spark, root)
    df = read_plain(spark, source_dir, table)
    findings = quality.required_field_nulls(df, RAW_REQUIRED[table])
    paths = sinks.write_validated(df, findings, root, table, sinks.run_id(as_of))
    return spark.read.schema("field string, present boolean, null_count bigint, total_rows bigint").json(
        paths["findings"]
    )


REPORT_SCHEMA_COLUMNS = ("source", "stage", "run_id", "timestamp", "total_records", "total_columns")


def quality_report(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Profile each raw table into a nested report, save it as JSON beside a list of the outlier rows, and return the saved reports."""
    root = sinks.lake_root(spark, root)
    run = sinks.run_id(as_of)
    for source in SOURCES:
        df = read_table(spark, source_dir, source)
        report = quality.quality_report(drop_position(df), source, as_of, "raw", run)
        quality.save_quality_report(report, root, source, "raw", run)
        quality.save_outliers(df, root, source, "raw", run)
    return quality.load_reports(spark, root).where((F.col("stage") == "raw") & (F.col("run_id") == run))


def latest_report_metrics(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Missing, outlier, distinct-value and invalid-date series from the latest report per source.

    Profiles the raw tables first, so the latest reports describe them.
    """
    root = sinks.lake_root(spark, root)
    quality_report(spark, source_dir, root, as_of)
    return quality.report_metrics(quality.latest_reports(spark, root))


def conform_source(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    """A raw table brought to its contract (aliases, lenient types, defaults)."""
    from reelmetrics.contracts import CONTRACTS
    from reelmetrics.operators import clean

    return clean.conform(drop_position(read_table(spark, source_dir, source)), CONTRACTS[source])
