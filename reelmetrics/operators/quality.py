"""Data-quality profiling: missing values, duplicates, outliers, value
distributions, date ranges, declared rules and the nested quality report.

Each check is one wide aggregate (or one shuffle) over the table and returns
a flat DataFrame; ``quality_report`` folds them into one nested row per
source for saving as JSON. Percentages run from 0 to 100 over all rows,
nulls included, and thresholds are strict.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from reelmetrics.contracts import (
    CATEGORY_LIMIT,
    CONTRACTS,
    CORRELATION_THRESHOLD,
    DUPLICATE_THRESHOLD,
    METADATA_COLUMNS,
    MIN_COMPLETENESS,
    MISSING_THRESHOLD,
    OUTLIER_Z,
    RAW_PROFILE_CATEGORICAL,
    RAW_PROFILE_DATES,
    RAW_PROFILE_NUMERIC,
)
from reelmetrics.functions.expressions import as_timestamp_ntz, ts_literal
from reelmetrics.sources.tables import POSITION_COLUMNS, add_row_id


def _is_missing(df: DataFrame, name: str):
    field = df.schema[name]
    c = F.col(f"`{name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in POSITION_COLUMNS]


def missing_values(df: DataFrame, threshold: float = MISSING_THRESHOLD) -> DataFrame:
    """Per column: null count (NaN counts), percentage of all rows, and a strict threshold flag."""
    cols = _data_columns(df)
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_is_missing(df, c)).alias(f"m_{i}") for i, c in enumerate(cols)],
    )
    stacked = wide.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing_count")) for i, c in enumerate(cols)])
        ).alias("m"),
    )
    pct = F.try_divide(F.lit(100.0) * F.col("m.missing_count"), F.col("_rows"))
    return stacked.select(
        F.col("m.column_name").alias("column_name"),
        F.col("m.missing_count").cast("bigint").alias("missing_count"),
        F.coalesce(pct, F.lit(0.0)).alias("missing_pct"),
        (F.coalesce(pct, F.lit(0.0)) > F.lit(100.0 * threshold)).alias("above_threshold"),
    )


def completeness(df: DataFrame, minimum: float = MIN_COMPLETENESS) -> DataFrame:
    """Per column: share of non-null values (NaN is null) and whether it is below the minimum."""
    mv = missing_values(df)
    rows = F.lit(df.agg(F.count(F.lit(1)).alias("n")).first()["n"])
    share = F.coalesce(F.try_divide((rows - F.col("missing_count")).cast("double"), rows), F.lit(0.0))
    return mv.select("column_name", share.alias("completeness"), (share < minimum).alias("below_minimum"))


def _row_digest(cols: list[str]) -> list:
    """Two 64-bit hashes, 128 bits together, that stand for all values of a row.

    Hashing skips nulls, so which columns are null is hashed too.
    """
    values = [F.col(f"`{c}`") for c in cols]
    nulls = F.concat(F.lit(""), *[F.when(v.isNull(), "1").otherwise("0") for v in values])
    return [F.xxhash64(F.lit(seed), nulls, *values).alias(f"_digest_{seed}") for seed in (1, 2)]


def duplicate_stats(df: DataFrame, threshold: float = DUPLICATE_THRESHOLD, exclude=METADATA_COLUMNS) -> DataFrame:
    """Rows repeating an earlier row in every column (nulls equal to nulls), with percentage and flag.

    Rows are grouped by a 128-bit digest of all columns in one shuffle with
    map-side combining: a row repeated many times costs one row per task, and a
    wide row moves no more than a narrow one. Metadata columns are
    left out of the comparison.
    """
    cols = [c for c in _data_columns(df) if c not in exclude]
    groups = df.select(*_row_digest(cols)).groupBy("_digest_1", "_digest_2").agg(F.count(F.lit(1)).alias("_k"))
    stats = groups.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("bigint").alias("total_duplicates"),
    )
    pct = F.coalesce(F.try_divide(F.lit(100.0) * F.col("total_duplicates"), F.col("total_rows")), F.lit(0.0))
    return stats.select(
        "total_rows", "total_duplicates", pct.alias("duplicate_pct"), (pct > F.lit(100.0 * threshold)).alias("above_threshold")
    )


class _Moments:
    """Mean and sample stddev per column from one aggregate, as literals."""

    def __init__(self, row):
        self.row = row

    def getField(self, name: str):
        value = None if self.row is None else self.row[name]
        return F.lit(None if value is None else float(value)).cast("double")


def _moments(df: DataFrame, cols: list[str]) -> _Moments:
    row = df.agg(
        *[F.avg(nan_free(c)).alias(f"mean_{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(nan_free(c)).alias(f"sd_{i}") for i, c in enumerate(cols)],
    ).first()
    return _Moments(row)


def nan_free(c: str):
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def _outlier_predicate(c: str, mean, sd, z: float):
    x = nan_free(c)
    dev = F.try_divide(F.abs(x - mean), sd)
    return F.coalesce((sd > 0) & (dev > F.lit(z)), F.lit(False))


def outlier_stats(df: DataFrame, cols: list[str], z: float = OUTLIER_Z) -> DataFrame:
    """Per column: values with |x - mean| / sample stddev > z, and their percentage of all rows.

    The moments are one scalar subquery; the counts are a second pass. A
    constant or single-value column has no outliers.
    """
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, outlier_count bigint, outlier_pct double")
    m = _moments(df, cols)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            F.count_if(_outlier_predicate(c, m.getField(f"mean_{i}"), m.getField(f"sd_{i}"), z)).alias(f"o_{i}")
            for i, c in enumerate(cols)
        ],
    )
    stacked = counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"o_{i}").alias("n")) for i, c in enumerate(cols)])).alias("o"),
    )
    return stacked.select(
        F.col("o.column_name").alias("column_name"),
        F.col("o.n").cast("bigint").alias("outlier_count"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("o.n"), F.col("_rows")), F.lit(0.0)).alias("outlier_pct"),
    )


def outlier_rows(df: DataFrame, cols: list[str], id_cols: list[str], z: float = OUTLIER_Z) -> DataFrame:
    """The rows flagged by ``outlier_stats``: one (column_name, ids..., value) row per flagged value."""
    cols = [c for c in cols if c in df.columns]
    m = _moments(df, cols)
    far = lambda i, c: _outlier_predicate(c, m.getField(f"mean_{i}"), m.getField(f"sd_{i}"), z)
    flags = (F.when(far(i, c), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))) for i, c in enumerate(cols))
    flagged = df.select(*id_cols, F.explode(F.array(*flags)).alias("o")).where("o IS NOT NULL")
    return flagged.select("o.column_name", *id_cols, "o.value")


def value_distributions(df: DataFrame, cols: list[str], top: int = 5) -> DataFrame:
    """Per categorical column and non-null value: count, percentage of all rows, distinct count, rank.

    Values are compared exactly as text. One shuffle groups (column, value);
    the per-column rank window then runs over distinct values only.
    """
    cols = [c for c in cols if c in df.columns]
    rows = df.agg(F.count(F.lit(1))).scalar()
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("value_count")
    )
    by_col = Window.partitionBy("column_name")
    ranked = counts.withColumns(
        {
            "distinct_values": F.count(F.lit(1)).over(by_col),
            "rank": F.row_number().over(by_col.orderBy(F.desc("value_count"), F.asc("value"))),
        }
    )
    return ranked.select(
        "column_name",
        "value",
        F.col("value_count").cast("bigint"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("value_count"), rows), F.lit(0.0)).alias("value_pct"),
        F.col("distinct_values").cast("bigint"),
        F.col("rank").cast("int"),
        (F.col("rank") <= top).alias("is_top5"),
    )


def distinct_counts(df: DataFrame, cols: list[str], limit: int = CATEGORY_LIMIT) -> DataFrame:
    """Exact distinct non-null count per column, flagged above ``limit``.

    Columns are stacked into (column, value) pairs and deduplicated in one
    shuffle, so the count never holds a column's values in one task.
    """
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_values bigint, flagged boolean")
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    distinct = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
    counted = distinct.groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        (F.coalesce("distinct_values", F.lit(0)) > limit).alias("flagged"),
    )


def date_ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per date column: earliest/latest valid date as yyyy-MM-dd, invalid count, distinct timestamps.

    Text columns are parsed leniently first. A column with no valid value
    gets the error 'no valid dates' and null dates.
    """
    types = dict(df.dtypes)
    cols = [c for c in cols if c in df.columns]
    parsed = df.select(*[as_timestamp_ntz(c, types[c]).alias(f"d_{i}") for i, c in enumerate(cols)])
    aggs = []
    for i, c in enumerate(cols):
        d = F.col(f"d_{i}")
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.min(d).alias("lo"),
                F.max(d).alias("hi"),
                F.count_if(d.isNull()).alias("invalid_dates"),
                F.count_distinct(d).alias("unique_dates"),
            ).alias(f"r_{i}")
        )
    wide = parsed.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[F.col(f"r_{i}") for i in range(len(cols))])).alias("r"))
    ok = F.col("r.hi").isNotNull()
    return stacked.select(
        F.col("r.column_name").alias("column_name"),
        F.when(ok, F.date_format("r.lo", "yyyy-MM-dd")).alias("min_date"),
        F.when(ok, F.date_format("r.hi", "yyyy-MM-dd")).alias("max_date"),
        F.col("r.invalid_dates").cast("bigint").alias("invalid_dates"),
        F.col("r.unique_dates").cast("bigint").alias("unique_dates"),
        F.when(~ok, F.lit("no valid dates")).alias("error"),
    )


def required_field_nulls(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Per required field: whether it exists, its null count (0 if absent) and all rows. Reports only."""
    present = [f for f in fields if f in df.columns]
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f}`").isNull()).alias(f"n_{i}") for i, f in enumerate(present)],
    )
    entries = []
    for f in fields:
        if f in present:
            n = F.col(f"n_{present.index(f)}")
            entries.append(F.struct(F.lit(f).alias("field"), F.lit(True).alias("present"), n.cast("bigint").alias("null_count")))
        else:
            entries.append(F.struct(F.lit(f).alias("field"), F.lit(False).alias("present"), F.lit(0).cast("bigint").alias("null_count")))
    return wide.select("_rows", F.explode(F.array(*entries)).alias("e")).select(
        "e.field", "e.present", "e.null_count", F.col("_rows").cast("bigint").alias("total_rows")
    )


def high_correlations(df: DataFrame, cols: list[str], threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    """Pearson r for every column pair over rows where both are non-null; flagged when |r| > threshold.

    One aggregate of co-moments per pair. r is null when fewer than two
    complete rows exist or either column is constant on them.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for j, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        both = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
        xb, yb = F.when(both, x), F.when(both, y)
        aggs.append(
            F.struct(
                F.lit(a).alias("column_a"),
                F.lit(b).alias("column_b"),
                F.count_if(both).alias("n"),
                F.covar_samp(xb, yb).alias("cov"),
                F.stddev_samp(xb).alias("sx"),
                F.stddev_samp(yb).alias("sy"),
            ).alias(f"p_{j}")
        )
    wide = df.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[F.col(f"p_{j}") for j in range(len(pairs))])).alias("p"))
    r = F.when(
        (F.col("p.n") >= 2) & (F.col("p.sx") > 0) & (F.col("p.sy") > 0),
        F.col("p.cov") / (F.col("p.sx") * F.col("p.sy")),
    )
    return stacked.select(
        F.col("p.column_a").alias("column_a"),
        F.col("p.column_b").alias("column_b"),
        F.col("p.n").cast("bigint").alias("n"),
        r.alias("r"),
        F.coalesce(F.abs(r) > threshold, F.lit(False)).alias("flagged"),
    )


def rule_violations(
    df: DataFrame,
    as_of: _dt.datetime,
    plans: tuple[str, ...],
    age_range: tuple[float, float],
    earliest_join: _dt.datetime,
    plan_col: str = "subscription_plan",
    age_col: str = "age",
    join_col: str = "join_date",
) -> DataFrame:
    """Counts of non-null values breaking each declared rule, and how many were tested."""
    plan, age, join = F.col(plan_col), F.col(age_col), F.col(join_col)
    lo, hi = age_range
    agg = df.agg(
        F.count_if(plan.isNotNull() & ~plan.isin(*plans)).alias("v_plan"),
        F.count(plan).alias("c_plan"),
        F.count_if(age.isNotNull() & ~age.between(lo, hi)).alias("v_age"),
        F.count(age).alias("c_age"),
        F.count_if(join.isNotNull() & ~join.between(ts_literal(earliest_join), ts_literal(as_of))).alias("v_join"),
        F.count(join).alias("c_join"),
    )
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("subscription_type").alias("rule_name"), F.col("v_plan").alias("violations"), F.col("c_plan").alias("checked")),
                F.struct(F.lit("age").alias("rule_name"), F.col("v_age").alias("violations"), F.col("c_age").alias("checked")),
                F.struct(F.lit("join_date").alias("rule_name"), F.col("v_join").alias("violations"), F.col("c_join").alias("checked")),
            )
        ).alias("r")
    ).select(
        F.col("r.rule_name").alias("rule_name"),
        F.col("r.violations").cast("bigint").alias("violations"),
        F.col("r.checked").cast("bigint").alias("checked"),
    )


def orphan_counts(fact: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Fact rows whose non-null key has no parent row, and rows with a null key.

    The parent side is reduced to its distinct keys first; the anti join
    then moves each fact row once.
    """
    keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias(column)).distinct()
    orphans = fact.select(column).where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    n_orphan = orphans.agg(F.count(F.lit(1))).scalar()
    return fact.agg(F.count_if(F.col(column).isNull()).alias("null_keys")).select(
        n_orphan.cast("bigint").alias("orphan_rows"), F.col("null_keys").cast("bigint")
    )


def layer_quality_summary(df: DataFrame, name: str, exclude=METADATA_COLUMNS) -> DataFrame:
    """Rows, columns, missing-cell percentage and duplicate-row percentage of one table."""
    cols = [c for c in _data_columns(df) if c not in exclude]
    cells = sum((F.when(_is_missing(df, c), 1).otherwise(0) for c in cols), F.lit(0))
    groups = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.count(F.lit(1)).alias("_k"), F.sum(cells).alias("_missing")
    )
    agg = groups.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).alias("dups"),
        F.coalesce(F.sum("_missing"), F.lit(0)).alias("missing"),
    )
    return agg.select(
        F.lit(name).alias("table_name"),
        F.col("rows").cast("bigint").alias("row_count"),
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("missing"), F.col("rows") * F.lit(len(cols))), F.lit(0.0)).alias("missing_pct"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("dups"), F.col("rows")), F.lit(0.0)).alias("duplicate_pct"),
    )


# The nested report ------------------------------------------------------


def profiled_columns(df: DataFrame, source: str, stage: str) -> tuple[list[str], list[str], list[str]]:
    """Numeric, categorical and date columns to profile: by file names on raw tables, by logical names later."""
    contract = CONTRACTS[source]
    if stage == "raw":
        found = (profile.get(source, ()) for profile in (RAW_PROFILE_NUMERIC, RAW_PROFILE_CATEGORICAL, RAW_PROFILE_DATES))
    else:
        found = (contract.profile_numeric, contract.profile_categorical, contract.profile_dates)
    numeric, categorical, dates = ([c for c in columns if c in df.columns] for columns in found)
    return numeric, categorical, dates


def quality_report(df: DataFrame, source: str, as_of: _dt.datetime, stage: str, run: str) -> DataFrame:
    """One nested row: counts, missing values, duplicates, outliers, distributions and date ranges.

    Distributions are complete; which rows are outliers is saved beside the
    report by ``save_outliers``.
    """
    numeric, categorical, dates = profiled_columns(df, source, stage)

    def one(frame: DataFrame, value) -> DataFrame:
        return frame.agg(value.alias("v"))

    mv = missing_values(df)
    missing = one(
        mv,
        F.struct(
            F.map_from_entries(F.collect_list(F.struct("column_name", "missing_count"))).alias("missing_counts"),
            F.map_from_entries(F.collect_list(F.struct("column_name", "missing_pct"))).alias("missing_percentages"),
            F.filter(
                F.collect_list(F.struct(F.col("column_name").alias("column"), F.col("missing_pct").alias("missing_percentage"), "above_threshold")),
                lambda e: e["above_threshold"],
            ).alias("columns_above_threshold"),
        ),
    )
    dup = duplicate_stats(df).select(F.struct("total_duplicates", "duplicate_pct", "above_threshold").alias("v"))
    parts = {"missing_values": missing, "duplicates": dup}
    if numeric:
        os_ = outlier_stats(df, numeric)
        parts["outliers"] = one(
            os_,
            F.map_from_entries(
                F.collect_list(F.struct("column_name", F.struct("outlier_count", "outlier_pct").alias("s")))
            ),
        )
    if categorical:
        vd = value_distributions(df, categorical)
        per_col = vd.groupBy("column_name").agg(
            F.first("distinct_values").alias("unique_values"),
            F.map_from_entries(F.collect_list(F.when(F.col("is_top5"), F.struct("value", "value_count")))).alias("top_values"),
            F.map_from_entries(F.collect_list(F.struct("value", "value_pct"))).alias("distribution"),
        )
        parts["value_distributions"] = one(
            per_col, F.map_from_entries(F.collect_list(F.struct("column_name", F.struct("unique_values", "top_values", "distribution"))))
        )
    if dates:
        dr = date_ranges(df, dates)
        parts["date_ranges"] = one(
            dr,
            F.map_from_entries(
                F.collect_list(F.struct("column_name", F.struct("min_date", "max_date", "invalid_dates", "unique_dates", "error")))
            ),
        )
    head = df.agg(F.count(F.lit(1)).cast("bigint").alias("total_records")).select(
        F.lit(source).alias("source"),
        F.lit(stage).alias("stage"),
        F.lit(run).alias("run_id"),
        ts_literal(as_of).alias("timestamp"),
        "total_records",
        F.lit(len(_data_columns(df))).alias("total_columns"),
    )
    out = head
    for name, part in parts.items():
        out = out.withColumn(name, part.select("v").scalar())
    return out


def save_quality_report(report: DataFrame, root: str, source: str, stage: str, run: str) -> str:
    """Write a report as JSON under source=/stage=/run_id= folders; reruns replace their own folder."""
    path = f"{root}/quality_reports/source={source}/stage={stage}/run_id={run}"
    report.drop("source", "stage", "run_id").coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def save_outliers(df: DataFrame, root: str, source: str, stage: str, run: str) -> None:
    """Write which rows a report counts as outliers, as (column_name, row_id, value) in folders like those of the reports.

    ``row_id`` is the 0-based place of the row in file order. However many outliers
    there are, they never meet in one row of the report.
    """
    numeric = profiled_columns(df, source, stage)[0]
    if numeric:
        rows = df.withColumn("row_id", F.col("bronze_id")) if "bronze_id" in df.columns else add_row_id(df, "row_id")
        path = f"{root}/quality_outliers/source={source}/stage={stage}/run_id={run}"
        outlier_rows(rows.select("row_id", *numeric), numeric, ["row_id"]).write.mode("overwrite").parquet(path)


REPORT_SCHEMA = (
    "timestamp timestamp_ntz, total_records bigint, total_columns int, "
    "missing_values struct<missing_counts: map<string, bigint>, missing_percentages: map<string, double>, "
    "columns_above_threshold: array<struct<column: string, missing_percentage: double, above_threshold: boolean>>>, "
    "duplicates struct<total_duplicates: bigint, duplicate_pct: double, above_threshold: boolean>, "
    "outliers map<string, struct<outlier_count: bigint, outlier_pct: double>>, "
    "value_distributions map<string, struct<unique_values: bigint, top_values: map<string, bigint>, "
    "distribution: map<string, double>>>, "
    "date_ranges map<string, struct<min_date: string, max_date: string, invalid_dates: bigint, "
    "unique_dates: bigint, error: string>>, "
    "source string, stage string, run_id string"
)


def load_reports(spark: SparkSession, root: str) -> DataFrame:
    """All saved reports, with their source, stage and run id as columns.

    Read with the fixed report schema: value maps keep keys that differ only
    in case (' USA' and ' usa'), which schema inference would reject.
    """
    return (
        spark.read.schema(REPORT_SCHEMA)
        .option("basePath", f"{root}/quality_reports")
        .json(f"{root}/quality_reports/source=*/stage=*/run_id=*")
    )


def latest_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report saved last for each source; among reports saved at once, the greatest run id and stage."""
    reports = load_reports(spark, root).withColumn("saved_at", F.col("_metadata.file_modification_time"))
    w = Window.partitionBy("source").orderBy(F.desc("saved_at"), F.desc("run_id"), F.desc("stage"))
    return reports.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "saved_at")


def report_metrics(reports: DataFrame) -> DataFrame:
    """Flatten reports into (source, metric, column_name, value) series.

    Metrics: missing_pct, outlier_pct, distinct_values, invalid_dates.
    """
    parts = []
    if "missing_values" in reports.columns:
        parts.append(
            reports.select("source", F.explode(F.col("missing_values.missing_percentages")).alias("column_name", "value"))
            .select("source", F.lit("missing_pct").alias("metric"), "column_name", F.col("value").cast("double"))
        )
    for col, metric, field in (
        ("outliers", "outlier_pct", "outlier_pct"),
        ("value_distributions", "distinct_values", "unique_values"),
        ("date_ranges", "invalid_dates", "invalid_dates"),
    ):
        if col in reports.columns:
            parts.append(
                reports.select("source", F.explode(col).alias("column_name", "s")).select(
                    "source", F.lit(metric).alias("metric"), "column_name", F.col(f"s.{field}").cast("double").alias("value")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in POSITION_COLUMNS]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in POSITION_COLUMNS]
