"""Model-ready features: calendar and tenure features, categorical encodings,
scalers with saved parameters, pairwise interactions and target encoding.

Fitting and applying are separate: ``fit_scaler`` returns a parameter table
(column, method, center, scale) that ``apply_scaler`` reuses, so a saved
scaler reproduces the same features on new rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.expressions import floored_days, nan_to_null, ts_literal
from reelmetrics.operators import analytics


def temporal_features(df: DataFrame, as_of: _dt.datetime, join_col: str = "join_date", pay_col: str = "last_payment_date") -> DataFrame:
    """Tenure in days, days since last payment, and join month, weekday (Monday 0) and quarter."""
    join, pay = F.col(join_col), F.col(pay_col)
    return df.withColumns(
        {
            "subscription_length_days": floored_days(join, pay).cast("bigint"),
            "days_since_last_payment": floored_days(pay, ts_literal(as_of)).cast("bigint"),
            "join_month": F.month(join).cast("int"),
            "join_day_of_week": F.weekday(join).cast("int"),
            "join_quarter": F.quarter(join).cast("int"),
        }
    )


def vocabulary(df: DataFrame, col: str) -> list[str]:
    """Distinct non-null values in code-point order; they decide the output schema, so they reach the driver."""
    return sorted(r[0] for r in df.where(F.col(col).isNotNull()).select(F.col(col).cast("string")).distinct().collect())


def one_hot_encode(df: DataFrame, cols: list[str], drop_first: bool = True, unique_names: bool = False) -> DataFrame:
    """Replace each column with ``<col>_<value>`` 0/1 columns in sorted order, dropping the first value.

    Values differing only in case give names that differ only in case, which
    Spark accepts in a result but not in a saved table; ``unique_names``
    then suffixes the later ones with ``__2``, ``__3`` ... in sorted order.
    """
    encoded = []
    for c in cols:
        values = vocabulary(df, c)
        kept = values[1:] if drop_first else values
        encoded += [(f"{c}_{v}", F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0))) for v in kept]
    if unique_names:
        seen: dict[str, int] = {c.lower(): 1 for c in df.columns if c not in cols}
        named = []
        for name, expr in encoded:
            k = seen.get(name.lower(), 0) + 1
            seen[name.lower()] = k
            named.append((name if k == 1 else f"{name}__{k}", expr))
        encoded = named
    keep = [F.col(f"`{c}`") for c in df.columns if c not in cols]
    return df.select(*keep, *[expr.alias(name) for name, expr in encoded])


def label_codes(df: DataFrame, col: str) -> DataFrame:
    """(value, code): each distinct non-null value's 0-based position in sorted order.

    Ranked with the distributed sort, so a high-cardinality column is never
    ranked in one task.
    """
    distinct = df.where(F.col(col).isNotNull()).select(F.col(col).alias("_v")).distinct()
    ranked = analytics.ranked_within(distinct, [], ["_v"], "_code")
    return ranked.select(F.col("_v").alias(col), F.col("_code").cast("int").alias(f"{col}_code"))


def label_encode(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each column with ``<col>_code``; null gives -1."""
    out = df
    for c in cols:
        codes = label_codes(df, c)
        out = out.join(codes, c, "left").withColumn(f"{c}_code", F.coalesce(F.col(f"{c}_code"), F.lit(-1)).cast("int")).drop(c)
    return out


SCALERS = ("standard", "minmax", "robust")


def fit_scaler(df: DataFrame, cols: list[str], method: str = "standard") -> DataFrame:
    """Parameter table (column, method, center, scale) fitted over non-null values.

    standard: mean and population stddev; minmax: min and max - min; robust:
    median and interquartile range (exact, interpolated). A zero spread
    becomes 1, so a constant column scales to 0.
    """
    if method not in SCALERS:
        raise ValueError(f"unknown scaling method: {method}")
    parts = []
    for c in cols:
        x = nan_to_null(F.col(c).cast("double"))
        vals = df.select(x.alias("_x"))
        if method == "standard":
            p = vals.agg(F.avg("_x").alias("center"), F.stddev_pop("_x").alias("spread"))
        elif method == "minmax":
            p = vals.agg(F.min("_x").alias("center"), (F.max("_x") - F.min("_x")).alias("spread"))
        else:
            q = analytics.exact_quantiles(vals, [], "_x", {"q1": 0.25, "m": 0.5, "q3": 0.75})
            p = q.select(F.col("m").alias("center"), (F.col("q3") - F.col("q1")).alias("spread"))
        parts.append(
            p.select(
                F.lit(c).alias("column"),
                F.lit(method).alias("method"),
                F.col("center").cast("double"),
                F.when(F.col("spread") == 0, F.lit(1.0)).otherwise(F.col("spread")).cast("double").alias("scale"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_scaler(df: DataFrame, params: DataFrame, cols: list[str]) -> DataFrame:
    """(x - center) / scale per column from a fitted parameter table; null stays null."""
    fitted = {r["column"]: (r["center"], r["scale"]) for r in params.select("column", "center", "scale").collect()}
    out = {}
    for c in cols:
        center, scale = fitted[c]
        x = nan_to_null(F.col(c).cast("double"))
        out[c] = (x - F.lit(center).cast("double")) / F.lit(scale).cast("double")
    return df.withColumns(out)


def interaction_features(df: DataFrame, cols: list[str]) -> DataFrame:
    """``<a>_x_<b>`` = a x b for every pair with a before b (no squares), in double."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    return df.withColumns({f"{a}_x_{b}": F.col(a).cast("double") * F.col(b).cast("double") for a, b in pairs})


def target_encode(df: DataFrame, col: str, target: str, out: str | None = None) -> DataFrame:
    """Replace a category by the mean target of its group (a null category is its own group)."""
    name = out or f"{col}_encoded"
    means = df.groupBy(col).agg(F.avg(F.col(target).cast("double")).alias(name))
    joined = df.join(means, df[col].eqNullSafe(means[col]), "left").drop(means[col])
    return joined
