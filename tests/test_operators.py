"""Operators checked against brute-force pandas/numpy versions on small built rows,
including nulls, repeats and ties."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelmetrics.functions.expressions import floored_days, normalized_text, parse_timestamp
from reelmetrics.operators import analytics, clean, quality
from reelmetrics.sources.tables import add_row_id, read_table


def test_parse_timestamp_formats(spark):
    cases = [
        ("2024-01-05", dt.datetime(2024, 1, 5)),
        ("2024-01-05 23:59:59", dt.datetime(2024, 1, 5, 23, 59, 59)),
        ("03/04/2024", dt.datetime(2024, 3, 4)),
        ("2023-02-30", None),
        ("2024-13-01", None),
        (" 2024-01-05", None),
        ("not-a-date", None),
        ("", None),
        ("N/A", None),
        ("03/04/2024 10:00:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r.t for r in df.select(parse_timestamp("s").alias("t")).collect()]
    assert got == [e for _, e in cases]


def test_floored_days(spark):
    df = spark.sql(
        "SELECT timestamp_ntz'2024-01-02 00:00:00' a, timestamp_ntz'2024-01-01 12:00:00' b, "
        "timestamp_ntz'2024-02-20 23:00:00' c"
    )
    r = df.select(floored_days("a", "b").alias("neg"), floored_days("a", "c").alias("pos")).first()
    assert r.neg == -1 and r.pos == 49


def test_normalized_text(spark):
    # Made-up search strings with odd spacing and case.
    df = spark.createDataFrame([("  The\tMatrix  ",), ("the   matrix",), ("ÉCOLE  Noël",), ("",), (None,)], "q string")
    got = [r.k for r in df.select(normalized_text("q").alias("k")).collect()]
    assert got == ["the matrix", "the matrix", "école noël", "", None]


def test_row_id_is_dense_file_order(spark, odd_dir):
    df = read_table(spark, odd_dir, "users")
    ids = [r.bronze_id for r in add_row_id(df).orderBy("_row_index").select("bronze_id").collect()]
    assert ids == list(range(len(ids)))


def test_first_per_key_matches_pandas(spark, odd_dir):
    df = read_table(spark, odd_dir, "users").select("user_id", "email", "age", "_file_path", "_row_index")
    got = {r.user_id: (r.email, r.age) for r in clean.first_per_key(df, "user_id").collect()}
    pdf = pd.read_parquet(f"{odd_dir}/users.parquet")[["user_id", "email", "age"]]
    pdf = pdf[pdf.user_id.notna()].drop_duplicates("user_id", keep="first")
    want = {int(r.user_id): (r.email, None if pd.isna(r.age) else r.age) for r in pdf.itertuples()}
    assert got == want


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 57), (None, 9), ("hot", 4000)):
        for _ in range(n):
            rows.append((g, float(rng.choice([rng.randint(0, 50), rng.random() * 100]))))
    rows += [("c", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    got = {r.g: r for r in analytics.exact_quantiles(df, ["g"], "x", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x"]).dropna(subset=["x"])
    for g, part in pdf.groupby(pdf.g.fillna("<null>")):
        key = None if g == "<null>" else g
        vals = part.x.to_numpy()
        r = got[key]
        assert r.n == len(vals)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert r[name] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12)


def test_histogram_matches_numpy(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 10.0, 10.0, None, 7.25]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r["count"] for r in analytics.equal_width_histogram(df, "x", 4).orderBy("bin").collect()]
    want, _ = np.histogram([v for v in vals if v is not None], bins=4)
    assert got == list(want)
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = analytics.equal_width_histogram(const, "x", 3).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 0, 0]


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([("g", v) for v in vals] + [(None, 4.0)], "k string, x double")
    r = {x.k: x for x in analytics.box_stats(df, "k", "x").collect()}
    assert (r["g"].q1, r["g"].median, r["g"].q3) == (1.75, 2.5, 4.75)
    assert r["g"].whisker_high == 3.0 and r["g"].outliers == 1 and r["g"].n == 4
    assert r[None].n == 1


def test_duplicates_and_missing(spark):
    rows = [(1, "a", 1.0), (1, "a", 1.0), (1, "a", 1.0), (2, None, None), (2, None, None), (3, "b", float("nan"))]
    df = spark.createDataFrame(rows, "k int, s string, x double")
    d = quality.duplicate_stats(df).first()
    assert (d.total_rows, d.total_duplicates) == (6, 3) and d.above_threshold
    m = {r.column_name: r for r in quality.missing_values(df).collect()}
    assert m["x"].missing_count == 3 and m["s"].missing_count == 2 and m["x"].above_threshold


def test_outliers_ten_zeros_and_one_hundred(spark):
    df = spark.createDataFrame([(0.0,)] * 10 + [(100.0,), (None,)], "x double")
    r = quality.outlier_stats(df, ["x"]).first()
    assert r.outlier_count == 1 and r.outlier_pct == pytest.approx(100 / 12)
    const = spark.createDataFrame([(3.0,)] * 5, "x double")
    assert quality.outlier_stats(const, ["x"]).first().outlier_count == 0


def test_age_bounds(spark):
    df = spark.createDataFrame([(12.0,), (13.0,), (100.0,), (101.0,), (None,)], "age double")
    got = [r.age for r in clean.null_out_of_range(df, "age").collect()]
    assert got == [None, 13.0, 100.0, None, None]


def test_missing_required_columns_are_named(spark):
    from reelmetrics.contracts import CONTRACTS

    df = spark.createDataFrame([("u1",)], "user_id string")
    with pytest.raises(clean.MissingColumnsError) as err:
        clean.conform(df, CONTRACTS["reviews"])
    assert "movie_id" in str(err.value) and "rating" in str(err.value) and "review_date" in str(err.value)


def test_completed_flag(spark):
    df = spark.createDataFrame([(0.0, 0.0), (5.0, 0.0), (-1.0, 0.0), (89.9, 100.0), (90.0, 100.0), (None, 10.0), (1.0, None)], "w double, r double")
    got = [r.c for r in df.select(clean.completed_flag("w", "r").alias("c")).collect()]
    assert got == [1, 1, 0, 0, 1, 0, 0]
