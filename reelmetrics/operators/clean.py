"""Cleaning operators: aliasing, typing, defaults, deduplication and the
referential filters that turn raw tables into bronze and silver.

Every operator is a DataFrame -> DataFrame function. Deduplication keeps the
first row in file order per key with a grouped ``min_by``: Spark combines it
map-side, so a key that holds a large share of all rows is reduced inside
each task before the shuffle instead of being sent whole to one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelmetrics.contracts import AGE_MAX, AGE_MIN, COMPLETION_RATIO, TableContract
from reelmetrics.functions.expressions import (
    as_timestamp_ntz,
    col_of,
    in_range_or_null,
    nan_to_null,
    to_double,
    ts_literal,
)
from reelmetrics.operators.analytics import exact_quantiles
from reelmetrics.sources.tables import FILE_COL, ROW_COL, file_order


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns; the message names all of them."""

    def __init__(self, source: str, missing: list[str]):
        self.source = source
        self.missing = missing
        super().__init__(f"{source}: missing required columns: {', '.join(missing)}")


def apply_aliases(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Rename file columns to logical names when the logical column is absent."""
    renames = {src: dst for src, dst in aliases.items() if src in df.columns and dst not in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def require_columns(df: DataFrame, source: str, required: tuple[str, ...]) -> DataFrame:
    """Fail, naming every absent column, unless all required columns exist.

    Only presence is checked; nulls in required columns are allowed.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(source, missing)
    return df


def coerce_dates(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Parse date columns to timestamp_ntz; unparseable values become null. Absent columns are skipped."""
    types = dict(df.dtypes)
    present = {c: as_timestamp_ntz(c, types[c]).alias(c) for c in cols if c in df.columns}
    return df.withColumns(present) if present else df


def coerce_numerics(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Parse numeric columns; unparseable values and NaN become null. Integral types keep their type."""
    types = dict(df.dtypes)
    out = {}
    for c in cols:
        if c not in df.columns:
            continue
        if types[c] in ("double", "float"):
            out[c] = nan_to_null(c).cast("double")
        elif types[c] in ("bigint", "int", "smallint", "tinyint"):
            out[c] = F.col(c)
        else:
            out[c] = to_double(c)
    return df.withColumns(out) if out else df


def add_optional_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add each absent optional column as its default; existing nulls are never filled."""
    absent = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(absent) if absent else df


def add_ingest_metadata(df: DataFrame, source: str, as_of: _dt.datetime) -> DataFrame:
    """Tag rows with the run's ingestion time and their source name."""
    return df.withColumns({"ingestion_timestamp": ts_literal(as_of), "data_source": F.lit(source)})


def conform(df: DataFrame, contract: TableContract, with_defaults: bool = True) -> DataFrame:
    """Bring a raw table to its contract.

    Aliases first, then the required-column test, then date and number
    parsing (so one bad value affects only its own row), then defaults for
    absent optional columns. Unlisted columns pass through.
    """
    df = apply_aliases(df, contract.aliases)
    require_columns(df, contract.name, contract.required)
    df = coerce_dates(df, contract.dates)
    df = coerce_numerics(df, contract.numeric)
    if "clicked" in df.columns and dict(df.dtypes)["clicked"] == "boolean":
        df = df.withColumn("clicked", F.col("clicked").cast("int"))
    if with_defaults:
        df = add_optional_defaults(df, contract.defaults)
    return df


def normalize_country(df: DataFrame, col: str = "country") -> DataFrame:
    """Upper-case the country text; no trimming and no code lookup."""
    return df.withColumn(col, F.upper(col)) if col in df.columns else df


def null_out_of_range(df: DataFrame, col: str = "age", lo: float = AGE_MIN, hi: float = AGE_MAX) -> DataFrame:
    """Null values outside [lo, hi]; the row is kept."""
    return df.withColumn(col, in_range_or_null(col, lo, hi)) if col in df.columns else df


def first_per_key(df: DataFrame, key: str, order=None) -> DataFrame:
    """Rows with a non-null key, keeping the first row per key in file order.

    ``order`` defaults to file order and must be unique per row. Implemented
    as ``groupBy(key).agg(min_by(row, order))``, which Spark pre-aggregates
    inside each task, so a hot key costs one row per task in the shuffle.
    """
    order = file_order() if order is None else order
    cols = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    first = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min_by(row, order).alias("_first"))
    return first.select(key, *[F.col("_first").getField(c).alias(c) for c in cols])


def catalogue_runtime(movies: DataFrame, duration_col: str = "duration_minutes") -> DataFrame:
    """One row per non-null movie_id: the runtime of its first catalogue row."""
    return first_per_key(movies.select("movie_id", duration_col, FILE_COL, ROW_COL), "movie_id").select(
        "movie_id", F.col(duration_col).alias("_runtime")
    )


def completed_flag(watch_duration: str | Column, runtime: str | Column, ratio: float = COMPLETION_RATIO) -> Column:
    """1 when the watch reaches ``ratio`` of the runtime, else 0; nulls give 0."""
    wd, rt = col_of(watch_duration), col_of(runtime)
    return F.when(wd.isNotNull() & rt.isNotNull() & (wd >= rt * F.lit(ratio)), 1).otherwise(0).cast("int")


def derive_completed(
    watch: DataFrame,
    runtimes: DataFrame,
    watch_duration: str = "watch_duration",
    ratio: float = COMPLETION_RATIO,
) -> DataFrame:
    """Add ``completed`` against each movie's runtime.

    ``runtimes`` holds one row per movie_id (column ``_runtime``), so the left
    join never multiplies watch rows; null or unknown movie ids give 0.
    """
    return (
        watch.join(runtimes, "movie_id", "left")
        .withColumn("completed", completed_flag(watch_duration, "_runtime", ratio))
        .drop("_runtime")
    )


def filter_valid_refs(watch: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep facts whose user and movie exist in the given dimensions; null keys never match."""
    return watch.join(users.select("user_id"), "user_id", "left_semi").join(
        movies.select("movie_id"), "movie_id", "left_semi"
    )


def first_activity_join_date(users: DataFrame, watch: DataFrame) -> DataFrame:
    """Add ``first_watch``: each user's earliest non-null watch_date over all watches."""
    first = (
        watch.where(F.col("user_id").isNotNull() & F.col("watch_date").isNotNull())
        .groupBy("user_id")
        .agg(F.min("watch_date").alias("first_watch"))
    )
    return users.join(first, "user_id", "left")


def stand_in_join_date(users: DataFrame, watch: DataFrame | None) -> DataFrame:
    """Add ``join_date``: each account's first viewing, or null where there is none or no viewing table."""
    if watch is None:
        return users.withColumn("join_date", F.lit(None).cast("timestamp_ntz"))
    return first_activity_join_date(users, coerce_dates(watch, ("watch_date",))).withColumnRenamed("first_watch", "join_date")


def backfill_duration(watch: DataFrame, runtimes: DataFrame, col: str = "watch_duration_minutes") -> DataFrame:
    """Fill a null or NaN watch duration with its movie's runtime; ``filled`` marks rows that took one."""
    joined = watch.join(runtimes, "movie_id", "left")
    return joined.withColumns(
        {
            "watch_duration": F.coalesce(nan_to_null(col), F.col("_runtime")),
            "filled": nan_to_null(col).isNull() & F.col("_runtime").isNotNull(),
        }
    ).drop("_runtime")


def impute_median(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Fill nulls and NaN with the interpolated median of the other values (exact, distributed)."""
    median = exact_quantiles(df, [], col, {"m": 0.5}).first()["m"]
    return df.withColumn(out or col, F.coalesce(nan_to_null(F.col(col).cast("double")), F.lit(median).cast("double")))


def within_iqr(df: DataFrame, col: str, k: float = 1.5) -> Column:
    """Whether a value lies inside [p25 - k IQR, p75 + k IQR], the quartiles of all of ``df``; null for null, false for NaN.

    The fences are fixed here, so the test may be applied after other rows have gone.
    """
    q = exact_quantiles(df, [], col, {"p25": 0.25, "p75": 0.75}).first()
    p25, p75 = F.lit(q["p25"]).cast("double"), F.lit(q["p75"]).cast("double")
    iqr = p75 - p25
    return F.col(col).between(p25 - F.lit(k) * iqr, p75 + F.lit(k) * iqr)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
