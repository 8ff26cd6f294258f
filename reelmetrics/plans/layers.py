"""Bronze, silver and gold: the layer jobs of the engagement lake.

``bronze_tables``, ``silver_tables`` and ``gold_tables`` are lazy builders
(DataFrames in, DataFrames out). ``build_bronze``, ``build_silver`` and
``build_gold`` write a layer and read it back, which fixes row ids, cuts the
lineage and lets a restarted run pick up from the last written layer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.contracts import CONTRACTS, DEFAULT_AS_OF, KPI_TABLES, SOURCES
from reelmetrics.operators import clean, kpis
from reelmetrics.sources import sinks
from reelmetrics.sources.tables import POSITION_COLUMNS, add_row_id, drop_position, read_table


def load_raw(
    spark: SparkSession,
    source_dir: str,
    names: tuple[str, ...] = SOURCES,
    columns: dict[str, tuple[str, ...]] | None = None,
) -> dict[str, DataFrame]:
    """The raw source tables, each with its file-order position columns.

    ``columns`` optionally narrows a table to the named file columns (plus
    positions), so scans read only what a job uses even where a row is
    carried whole through a deduplicating aggregate.
    """
    out = {}
    for name in names:
        df = read_table(spark, source_dir, name)
        keep = (columns or {}).get(name)
        if keep:
            df = df.select(*[c for c in df.columns if c in keep or c in POSITION_COLUMNS])
        out[name] = df
    return out


def bronze_table(
    raw: DataFrame,
    source: str,
    as_of: _dt.datetime,
    raw_movies: DataFrame | None = None,
    row_ids: bool = True,
    enrich: bool = True,
    raw_watch: DataFrame | None = None,
) -> DataFrame:
    """One bronze table: aliases, typing, enrichment, metadata and a dense ``bronze_id``.

    Every input row is kept. Accounts get an upper-cased country and ages
    outside 13..100 nulled, and where the export has no join date, that of their
    first viewing in ``raw_watch``; viewing rows get ``completed`` against the
    runtime of each movie's first catalogue row (``raw_movies``).
    ``row_ids`` and ``enrich`` can be turned off when the table only feeds
    silver lazily (file order then comes from the scan positions, and silver
    derives completion itself).
    """
    contract = CONTRACTS[source]
    df = clean.add_ingest_metadata(raw, source, as_of)
    if row_ids:
        df = add_row_id(df, "bronze_id")
    df = clean.conform(df, contract, with_defaults=False)
    if source == "users":
        df = clean.normalize_country(df)
        df = clean.null_out_of_range(df, "age")
        if "join_date" not in df.columns:
            df = clean.stand_in_join_date(df, raw_watch)
    if enrich and source == "watch_history" and "completed" not in df.columns:
        movies = None if raw_movies is None else clean.conform(raw_movies, CONTRACTS["movies"], with_defaults=False)
        if movies is not None and "duration" in movies.columns and "watch_duration" in df.columns:
            df = clean.derive_completed(df, clean.catalogue_runtime(movies, "duration"))
        else:
            df = df.withColumn("completed", F.lit(0))
    df = clean.add_optional_defaults(df, contract.defaults)
    return df


def bronze_tables(
    raw: dict[str, DataFrame],
    as_of: _dt.datetime = DEFAULT_AS_OF,
    row_ids: bool = True,
    enrich: bool = True,
    raw_watch: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """All bronze tables, lazily. Absent required columns raise here, named for all tables at once."""
    missing = [f"{name}.{c}" for name, df in raw.items() for c in CONTRACTS[name].required if c not in clean.apply_aliases(df, CONTRACTS[name].aliases).columns]
    if missing:
        raise clean.MissingColumnsError("source tables", missing)
    if raw_watch is None and enrich:
        raw_watch = raw.get("watch_history")
    return {
        name: bronze_table(df, name, as_of, raw.get("movies"), row_ids=row_ids, enrich=enrich, raw_watch=raw_watch)
        for name, df in raw.items()
    }


def viewing_for_join_dates(spark: SparkSession, source_dir: str, raw_users: DataFrame) -> DataFrame | None:
    """The viewing table if accounts come without a join date, else nothing."""
    dated = "join_date" in clean.apply_aliases(raw_users, CONTRACTS["users"].aliases).columns
    return None if dated else read_table(spark, source_dir, "watch_history")


def silver_users(bronze_users: DataFrame) -> DataFrame:
    """Accounts with a key, first row per user_id in file order."""
    df = clean.coerce_numerics(bronze_users, ("age",))
    df = clean.normalize_country(df)
    return clean.first_per_key(df, "user_id")


def silver_movies(bronze_movies: DataFrame) -> DataFrame:
    """Catalogue rows with a key, first row per movie_id in file order."""
    df = clean.require_columns(bronze_movies, "movies", CONTRACTS["movies"].required)
    df = clean.coerce_numerics(df, ("release_year", "duration"))
    if "duration" not in df.columns:
        df = df.withColumn("duration", F.lit(None).cast("double"))
    return clean.first_per_key(df, "movie_id")


def silver_watch_history(bronze_watch: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Viewing rows whose user and movie are known, with ``completed`` against the silver runtime.

    Not deduplicated; rows with a null date stay. The movie lookup is an
    inner join on a one-row-per-key table (so it filters and never
    multiplies); the account test is a semi join.
    """
    runtimes = movies.select("movie_id", F.col("duration").alias("_runtime"))
    watch = bronze_watch.drop("completed") if "completed" in bronze_watch.columns else bronze_watch
    if "watch_duration" not in watch.columns:
        watch = watch.withColumn("watch_duration", F.lit(None).cast("double"))
    joined = watch.join(runtimes, "movie_id", "inner").join(users.select("user_id"), "user_id", "left_semi")
    return joined.withColumn("completed", clean.completed_flag("watch_duration", "_runtime")).drop("_runtime")


def silver_tables(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Silver: deduplicated dimensions, referentially clean viewing, other facts passed through."""
    users = silver_users(bronze["users"])
    movies = silver_movies(bronze["movies"])
    out = {"users": users, "movies": movies}
    if "watch_history" in bronze:
        out["watch_history"] = silver_watch_history(bronze["watch_history"], users, movies)
    for name in ("reviews", "search_logs", "recommendation_logs"):
        if name in bronze:
            out[name] = bronze[name]
    return {k: drop_position(v) for k, v in out.items()}


# File columns a job needs from the dimensions when it only reads KPI inputs.
# Both the file names and the logical names are listed, so tables that already
# use logical names keep them.
USER_KPI_COLUMNS = (
    "user_id", "subscription_plan", "subscription_start_date", "country", "age", "gender", "is_active",
    "subscription_type", "join_date",
)
MOVIE_KPI_COLUMNS = (
    "movie_id", "title", "genre_primary", "release_year", "duration_minutes", "rating",
    "genre", "duration", "content_rating",
)


def silver_from_source(
    spark: SparkSession,
    source_dir: str,
    names: tuple[str, ...] = SOURCES,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    columns: dict[str, tuple[str, ...]] | None = None,
) -> dict[str, DataFrame]:
    """Silver tables computed lazily from the raw tables (nothing is written).

    No dense row ids are built on this path: first-in-file-order comes
    straight from the scan positions.
    """
    needed = tuple(dict.fromkeys(("users", "movies") + tuple(names)))
    raw = load_raw(spark, source_dir, needed, columns)
    dates_wanted = "join_date" in (columns or {}).get("users", ("join_date",))
    raw_watch = viewing_for_join_dates(spark, source_dir, raw["users"]) if dates_wanted else None
    return silver_tables(bronze_tables(raw, as_of, row_ids=False, enrich=False, raw_watch=raw_watch))


def gold_tables(silver: dict[str, DataFrame], as_of: _dt.datetime = DEFAULT_AS_OF) -> dict[str, object]:
    """The four KPI tables as lazy builders; each is a zero-argument callable."""
    users, movies = silver.get("users"), silver.get("movies")
    watch, reviews, recs = silver.get("watch_history"), silver.get("reviews"), silver.get("recommendation_logs")
    return {
        "user_engagement_kpis": lambda: kpis.user_engagement_kpis(users, watch),
        "content_performance_kpis": lambda: kpis.content_performance_kpis(movies, watch, reviews),
        "recommendation_kpis": lambda: kpis.recommendation_kpis(movies, recs),
        "retention_kpis": lambda: kpis.retention_kpis(users, watch, as_of),
    }


def build_bronze(spark: SparkSession, raw: dict[str, DataFrame], root: str, as_of: _dt.datetime, profile=None) -> dict[str, DataFrame]:
    """Profile each raw table, write bronze, and return the bronze tables read back.

    All contracts are checked before anything is written, so a source with
    absent required columns fails the run with nothing half-written.
    """
    bronze = bronze_tables(raw, as_of)
    if profile is not None:
        for name, df in raw.items():
            profile(df, name, "raw")
    out = {}
    for name, df in bronze.items():
        path = sinks.layer_path(root, "bronze", f"{name}_bronze")
        sinks.write_table(drop_position(df), path)
        out[name] = spark.read.parquet(path)
    return out


def build_silver(spark: SparkSession, bronze: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write the six silver tables and return them read back."""
    silver = silver_tables(_with_positions_from_ids(bronze))
    out = {}
    for name, df in silver.items():
        path = sinks.layer_path(root, "silver", f"{name}_silver")
        sinks.write_table(df, path)
        out[name] = spark.read.parquet(path)
    return out


def _with_positions_from_ids(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Written bronze has no scan positions; its ``bronze_id`` is file order."""
    out = {}
    for name, df in bronze.items():
        if "bronze_id" in df.columns and not set(POSITION_COLUMNS) <= set(df.columns):
            df = df.withColumns({POSITION_COLUMNS[0]: F.lit(""), POSITION_COLUMNS[1]: F.col("bronze_id")})
        out[name] = df
    return out


#: Dimension and fact that each KPI table is about.
KPI_INPUTS = {
    "user_engagement_kpis": ("users", "watch_history"),
    "content_performance_kpis": ("movies", "watch_history"),
    "recommendation_kpis": ("movies", "recommendation_logs"),
    "retention_kpis": ("users", "watch_history"),
}


def build_gold(
    spark: SparkSession, silver: dict[str, DataFrame], root: str, as_of: _dt.datetime
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write each KPI table independently and the one-row summaries.

    Returns a status table (kpi_table, status, row_count) and the KPI tables
    that were written. A failing KPI is reported as 'failed' and does not
    stop the others; an empty dimension or fact gives an 'empty' table.
    """
    builders = gold_tables(silver, as_of)
    written: dict[str, DataFrame] = {}
    failures: dict[str, str] = {}
    for name in KPI_TABLES:
        path = sinks.layer_path(root, "gold", name)
        try:
            table = builders[name]()
            if any(silver[source].isEmpty() for source in KPI_INPUTS[name]):
                table = table.limit(0)
            sinks.write_table(table, path)
            written[name] = spark.read.parquet(path)
        except Exception as exc:
            failures[name] = f"{type(exc).__name__}: {exc}"
    statuses = []
    for name in KPI_TABLES:
        if name in written:
            n = written[name].agg(F.count(F.lit(1)).alias("n"))
            statuses.append(
                n.select(
                    F.lit(name).alias("kpi_table"),
                    F.when(F.col("n") > 0, "ok").otherwise("empty").alias("status"),
                    F.col("n").cast("bigint").alias("row_count"),
                )
            )
        else:
            statuses.append(
                spark.range(1).select(
                    F.lit(name).alias("kpi_table"), F.lit("failed").alias("status"), F.lit(0).cast("bigint").alias("row_count")
                )
            )
    status = statuses[0]
    for s in statuses[1:]:
        status = status.unionByName(s)
    sinks.write_json(gold_summary_rows(spark, written, as_of).coalesce(1), f"{root}/gold/gold_summary/run_id={sinks.run_id(as_of)}")
    status = status.withColumn("error", F.lit(None).cast("string"))
    for name, msg in failures.items():
        status = status.withColumn("error", F.when(F.col("kpi_table") == name, F.lit(msg)).otherwise(F.col("error")))
    return status, written


_SUMMARIES = (
    ("engagement", "user_engagement_kpis", kpis.engagement_summary),
    ("content", "content_performance_kpis", kpis.content_summary),
    ("recommendation", "recommendation_kpis", kpis.recommendation_summary),
    ("retention", "retention_kpis", kpis.retention_summary),
)


def gold_summary_rows(spark: SparkSession, kpi_tables: dict[str, DataFrame], as_of: _dt.datetime) -> DataFrame:
    """One (summary, metric, value, as_of) row per summary field; empty KPI tables are left out."""
    from reelmetrics.functions.expressions import ts_literal

    out = spark.createDataFrame([], "summary string, metric string, value double")
    for summary, table, fn in _SUMMARIES:
        if table not in kpi_tables:
            continue
        k = kpi_tables[table]
        one = fn(k)
        rows_in = k.agg(F.count(F.lit(1))).scalar()
        fields = list(one.columns)
        long = one.where(rows_in > 0).select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in fields])
            ).alias("m")
        ).select(F.lit(summary).alias("summary"), "m.metric", "m.value")
        out = out.unionByName(long)
    return out.withColumn("as_of", ts_literal(as_of))
