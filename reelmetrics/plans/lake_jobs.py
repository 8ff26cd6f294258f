"""Lake jobs over a folder of source tables: layers, KPI tables and summaries.

Every function takes the session and the folder holding the six source
tables (``users.parquet``, ``movies.parquet`` ...) and returns a DataFrame.
Jobs that write take a lake root; without one they write inside the shared
checkpoint folder of the session.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.contracts import DEFAULT_AS_OF, RAW_SCHEMAS, SOURCES
from reelmetrics.operators import kpis, quality
from reelmetrics.plans import layers
from reelmetrics.sources import sinks
from reelmetrics.sources.tables import drop_position, land_csv


_KPI_COLUMNS = {"users": layers.USER_KPI_COLUMNS, "movies": layers.MOVIE_KPI_COLUMNS}


def _silver(spark, source_dir, names, as_of=DEFAULT_AS_OF, columns=_KPI_COLUMNS):
    return layers.silver_from_source(spark, source_dir, names, as_of, columns)


def _shared_silver(spark, source_dir, names, as_of=DEFAULT_AS_OF, columns=_KPI_COLUMNS):
    """Silver inputs for several KPI tables; the deduplicated dimensions are checkpointed once.

    The viewing rows stay lazy: rescanning them is cheaper than writing a
    copy of the largest table.
    """
    silver = _silver(spark, source_dir, names, as_of, columns)
    return {k: sinks.materialize(v) if k in ("users", "movies") else v for k, v in silver.items()}


def _saved(df: DataFrame, root: str | None, layer: str, table: str) -> DataFrame:
    """Write a table of a layer and return its rows; they stay readable when the job runs again."""
    return sinks.write_and_keep(df, sinks.layer_path(sinks.lake_root(df.sparkSession, root), layer, table))


def _landed(df: DataFrame, root: str | None, table: str) -> DataFrame:
    """Write a bronze table and return its rows, read from the sources again: bronze is as large as they are, and cheap to derive."""
    df = drop_position(df)
    sinks.write_table(df, sinks.layer_path(sinks.lake_root(df.sparkSession, root), "bronze", table))
    return df


# Bronze and silver tables -------------------------------------------------

BRONZE_USER_COLUMNS = (
    "bronze_id", "user_id", "subscription_type", "join_date", "country", "age", "gender", "data_source",
)
BRONZE_WATCH_COLUMNS = (
    "bronze_id", "session_id", "user_id", "movie_id", "watch_date", "watch_duration", "completed",
    "data_source", "ingestion_timestamp",
)


def bronze_users(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Write and return bronze accounts: every row, logical names, parsed join date, upper-cased country, valid ages."""
    raw = layers.load_raw(spark, source_dir, ("users",))
    watch = layers.viewing_for_join_dates(spark, source_dir, raw["users"])
    return _landed(layers.bronze_table(raw["users"], "users", as_of, raw_watch=watch), root, "users_bronze").select(*BRONZE_USER_COLUMNS)


def bronze_watch_history(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Write and return bronze viewing rows: every row, a completion flag against the first catalogue runtime, row ids."""
    raw = layers.load_raw(spark, source_dir, ("watch_history", "movies"))
    df = layers.bronze_table(raw["watch_history"], "watch_history", as_of, raw["movies"])
    return _landed(df, root, "watch_history_bronze").select(*BRONZE_WATCH_COLUMNS)


def silver_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated account dimension."""
    s = _silver(spark, source_dir, ("users",))
    return s["users"].select("user_id", "subscription_type", "join_date", "country", "age", "gender", "is_active")


def silver_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated catalogue dimension."""
    s = _silver(spark, source_dir, ("movies",))
    return s["movies"].select("movie_id", "title", "genre", "release_year", "duration", "content_rating")


def silver_watch_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewing rows with known user and movie, and a completion flag."""
    s = _silver(spark, source_dir, ("watch_history",))
    return s["watch_history"].select("session_id", "user_id", "movie_id", "watch_date", "watch_duration", "completed")


# KPI tables ----------------------------------------------------------------


def _user_engagement_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir, ("watch_history",))
    return kpis.user_engagement_kpis(s["users"], s["watch_history"])


def _content_performance_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir, ("watch_history", "reviews"))
    return kpis.content_performance_kpis(s["movies"], s["watch_history"], s["reviews"])


def _recommendation_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir, ("recommendation_logs",))
    return kpis.recommendation_kpis(s["movies"], s["recommendation_logs"])


def _retention_kpis(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    s = _silver(spark, source_dir, ("watch_history",), as_of)
    return kpis.retention_kpis(s["users"], s["watch_history"], as_of)


def user_engagement_kpis(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per-user engagement KPIs, saved as a gold table."""
    return _saved(_user_engagement_kpis(spark, source_dir), root, "gold", "user_engagement_kpis")


def content_performance_kpis(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per-title content performance KPIs, saved as a gold table."""
    return _saved(_content_performance_kpis(spark, source_dir), root, "gold", "content_performance_kpis")


def recommendation_kpis(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per-title recommendation KPIs, saved as a gold table."""
    return _saved(_recommendation_kpis(spark, source_dir), root, "gold", "recommendation_kpis")


def retention_kpis(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Per-user retention KPIs as of ``as_of``, saved as a gold table."""
    return _saved(_retention_kpis(spark, source_dir, as_of), root, "gold", "retention_kpis")


def engagement_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.engagement_summary(_user_engagement_kpis(spark, source_dir))


def content_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.content_summary(_content_performance_kpis(spark, source_dir))


def recommendation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.recommendation_summary(_recommendation_kpis(spark, source_dir))


def retention_summary(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return kpis.retention_summary(_retention_kpis(spark, source_dir, as_of))


def headline_metrics(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Dashboard headline figures across engagement, content and retention."""
    s = _shared_silver(spark, source_dir, ("watch_history", "reviews"), as_of)
    k1 = kpis.user_engagement_kpis(s["users"], s["watch_history"])
    k2 = kpis.content_performance_kpis(s["movies"], s["watch_history"], s["reviews"])
    k4 = kpis.retention_kpis(s["users"], s["watch_history"], as_of)
    return kpis.headline_metrics(k1, k2, k4)


def kpi_audit(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Audit of the retention table before its scores are clamped."""
    s = _silver(spark, source_dir, ("watch_history",), as_of)
    return kpis.kpi_audit(kpis.retention_raw(s["users"], s["watch_history"], as_of))


# Layer jobs that write -----------------------------------------------------


def _profiler(spark: SparkSession, root: str, as_of: _dt.datetime):
    run = sinks.run_id(as_of)

    def profile(df: DataFrame, source: str, stage: str) -> None:
        quality.save_quality_report(quality.quality_report(drop_position(df), source, as_of, stage, run), root, source, stage, run)
        quality.save_outliers(df, root, source, stage, run)

    return profile


def _count_rows(paths: dict[str, str], spark: SparkSession, name_col: str) -> DataFrame:
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias(name_col), "row_count"
        )
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_layer(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Land the six raw tables as bronze, profiling each; returns (source, row_count)."""
    root = sinks.lake_root(spark, root)
    raw = layers.load_raw(spark, source_dir)
    layers.build_bronze(spark, raw, root, as_of, profile=_profiler(spark, root, as_of))
    paths = {name: sinks.layer_path(root, "bronze", f"{name}_bronze") for name in raw}
    return _count_rows(paths, spark, "source")


def bronze_accounts(spark: SparkSession, source_dir: str, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Land the six raw tables as bronze and return the accounts among them, with what stands in for absent columns."""
    bronze_layer(spark, source_dir, root, as_of)
    saved = spark.read.parquet(sinks.layer_path(root, "bronze", "users_bronze"))
    return saved.select(*(c for c in BRONZE_USER_COLUMNS if c != "data_source"))


def silver_layer(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Clean bronze into six silver tables; returns (table_name, row_count)."""
    root = sinks.lake_root(spark, root)
    silver = layers.silver_from_source(spark, source_dir, SOURCES, as_of)
    paths = sinks.write_layer({f"{k}_silver": v for k, v in silver.items()}, root, "silver")
    counted = _count_rows(paths, spark, "table_name")
    return counted.withColumn("table_name", F.regexp_replace("table_name", "_silver$", ""))


def gold_layer(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build and write the four KPI tables and the gold summary; returns each table's status."""
    root = sinks.lake_root(spark, root)
    silver = _shared_silver(spark, source_dir, SOURCES, as_of)
    status, _ = layers.build_gold(spark, silver, root, as_of)
    return status.select("kpi_table", "status", "row_count")


def run_lake(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Raw -> bronze -> profile bronze -> silver -> gold and summary, all with one as_of.

    Each layer is written and read back before the next starts. A bronze or
    silver error stops the run; gold failures are reported per table.
    Rerunning overwrites every layer with the same rows.
    """
    return _run(spark, layers.load_raw(spark, source_dir), sinks.lake_root(spark, root), as_of)


def _run(spark: SparkSession, raw: dict[str, DataFrame], root: str, as_of: _dt.datetime) -> DataFrame:
    """``run_lake`` for raw tables in file order, whatever form they came in."""
    profile = _profiler(spark, root, as_of)
    bronze = layers.build_bronze(spark, raw, root, as_of, profile=profile)
    for name, df in bronze.items():
        profile(df, name, "bronze")
    silver = layers.build_silver(spark, bronze, root)
    status, written = layers.build_gold(spark, silver, root, as_of)
    widths = {name: len(df.columns) for name, df in written.items()}
    column_count = F.lit(0)
    for name, n in widths.items():
        column_count = F.when(F.col("kpi_table") == name, F.lit(n)).otherwise(column_count)
    return status.select(
        "kpi_table",
        "status",
        "row_count",
        F.when(F.col("status") == "ok", column_count).otherwise(F.lit(0)).cast("int").alias("column_count"),
    )


def gold_summary_snapshot(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The four KPI summaries as one (summary, metric, value, as_of) table, saved as JSON."""
    root = sinks.lake_root(spark, root)
    layers.build_gold(spark, _shared_silver(spark, source_dir, SOURCES, as_of), root, as_of)
    return read_gold_summary(spark, root, as_of)


def read_gold_summary(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The summary that a run saved: (summary, metric, value, as_of)."""
    return spark.read.schema("summary string, metric string, value double, as_of timestamp_ntz").json(f"{root}/gold/gold_summary/run_id={sinks.run_id(as_of)}")


def run_lake_from_csv(spark: SparkSession, exports: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The whole lake from headed CSV exports, one folder or file per table in ``exports``.

    Returns (layer, metric, value): the rows of every bronze table, and every field of
    the gold summary. All tables are read and checked before anything is built.
    """
    root = sinks.lake_root(spark, root)
    raw = {name: land_csv(spark, f"{exports.rstrip('/')}/{name}.csv", f"{root}/landed/{name}", RAW_SCHEMAS[name]) for name in SOURCES}
    _run(spark, raw, root, as_of)
    bronze = _count_rows({name: sinks.layer_path(root, "bronze", f"{name}_bronze") for name in SOURCES}, spark, "metric")
    gold = read_gold_summary(spark, root, as_of)
    return bronze.select(F.lit("bronze").alias("layer"), "metric", F.col("row_count").cast("double").alias("value")).unionByName(
        gold.select(F.lit("gold").alias("layer"), F.concat_ws(".", "summary", "metric").alias("metric"), "value")
    )
