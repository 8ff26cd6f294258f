"""Text readers, histogram edges, missing durations, the choice of reports and empty KPI inputs, on small made-up files and rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from reelmetrics.contracts import DEFAULT_AS_OF, KPI_TABLES
from reelmetrics.operators import analytics, clean, quality
from reelmetrics.plans import layers, profile_jobs
from reelmetrics.sources.tables import FILE_COL, ROW_COL, add_row_id, land_csv, read_csv_table, read_json_table


def test_null_tokens_leave_a_numeric_column_numeric(spark, tmp_path):
    (tmp_path / "t.csv").write_text('id,x,seen,said,ok\n1,NA,2024-01-02 03:04:05,"a ""b"", c",true\n2,1.5,,N/A,false\n')
    df = read_csv_table(spark, str(tmp_path))
    assert [t for _, t in df.dtypes] == ["bigint", "double", "timestamp_ntz", "string", "boolean"]
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, None, dt.datetime(2024, 1, 2, 3, 4, 5), 'a "b", c', True), (2, 1.5, None, None, False)]
    assert dict(read_csv_table(spark, str(tmp_path), "id string, x int").dtypes)["id"] == "string"


def test_json_lines_arrays_and_column_documents_keep_every_row(spark, tmp_path):
    for name, text in {
        "lines": '{"a": 1}\n{"a": 2}\n[{"a": 3}, {"a": 4}]\n',
        "array": '[\n {"a": 1},\n {"a": 2}\n]',
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "1.json").write_text(text)
    assert sorted(r.a for r in read_json_table(spark, str(tmp_path / "lines")).collect()) == [1, 2, 3, 4]
    assert sorted(r.a for r in read_json_table(spark, str(tmp_path / "array"), multi_line=True).collect()) == [1, 2]
    (tmp_path / "columns").mkdir()
    for n in (0, 2):
        (tmp_path / "columns" / f"{n}.json").write_text(json.dumps({"a": {"0": n, "1": n + 1}, "b": {"0": "x"}}))
    rows = read_json_table(spark, str(tmp_path / "columns"), "columns").collect()
    assert [(r.a, r.b) for r in rows] == [("0", "x"), ("1", None), ("2", "x"), ("3", None)]


def test_values_on_a_bin_edge_fall_into_the_bin_that_starts_there(spark):
    ages = spark.range(13, 60).select(F.col("id").cast("double").alias("age"))
    for row in analytics.equal_width_histogram(ages, "age", 30).collect():
        last = row["bin"] == 29
        assert row["count"] == sum(row.bin_start <= a < row.bin_end or (last and a == 59) for a in range(13, 60))


def test_the_report_saved_last_is_the_latest(spark, tmp_path, small_dir):
    first = profile_jobs.latest_report_metrics(spark, small_dir, root=str(tmp_path)).collect()
    older = str(tmp_path / "quality_reports/source=users/stage=bronze/run_id=0")
    report = quality.load_reports(spark, str(tmp_path)).where("source = 'users'")
    report.drop("source", "stage", "run_id").write.json(older)
    assert {r.stage for r in quality.latest_reports(spark, str(tmp_path)).where("source = 'users'").collect()} == {"bronze"}
    again = profile_jobs.latest_report_metrics(spark, small_dir, root=str(tmp_path)).collect()
    assert sorted(map(str, again)) == sorted(map(str, first))


def test_kpis_without_facts_are_empty(spark, tmp_path, small_dir):
    silver = layers.silver_from_source(spark, small_dir, ("watch_history", "reviews", "recommendation_logs"))
    silver = {name: df if name in ("users", "movies") else df.limit(0) for name, df in silver.items()}
    status, _ = layers.build_gold(spark, silver, str(tmp_path), DEFAULT_AS_OF)
    assert {(r.kpi_table, r.status, r.row_count) for r in status.collect()} == {(name, "empty", 0) for name in KPI_TABLES}


def test_a_duration_that_is_no_number_takes_the_runtime(spark):
    watch = spark.createDataFrame([(1, float("nan")), (1, None), (1, 5.0), (2, None)], "movie_id long, watch_duration_minutes double")
    runtimes = spark.createDataFrame([(1, 90.0)], "movie_id long, _runtime double")
    rows = clean.backfill_duration(watch, runtimes).collect()
    assert sorted((r.movie_id, r.watch_duration or 0, r.filled) for r in rows) == [(1, 5.0, False), (1, 90.0, True), (1, 90.0, True), (2, 0, False)]


def test_numbering_rows_leaves_them_in_the_tasks_that_read_them(spark):
    # Two made-up files, the first of 600 rows.
    rows = spark.range(0, 1000, 1, 4).select(
        "id", F.when(F.col("id") < 600, "a").otherwise("b").alias(FILE_COL), F.when(F.col("id") < 600, F.col("id")).otherwise(F.col("id") - 600).alias(ROW_COL), F.spark_partition_id().alias("read_in")
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        numbered = add_row_id(rows, "place").select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r.id, r.place) for r in numbered) == [(i, i) for i in range(1000)]
    assert all(r.task == r.read_in for r in numbered)


def test_landed_exports_are_numbered_without_moving_their_rows(spark, tmp_path):
    (tmp_path / "t.csv").mkdir()
    for n in (0, 1):
        (tmp_path / "t.csv" / f"{n}.csv").write_text("id\n" + "".join(f"{i}\n" for i in range(3 * n, 3 * n + 3)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        landed = land_csv(spark, str(tmp_path / "t.csv"), str(tmp_path / "landed"), "id bigint")
        plan, rows = landed._jdf.queryExecution().executedPlan().toString(), landed.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r.id, r[ROW_COL]) for r in rows) == [(i, i % 3) for i in range(6)]
    assert "SortMergeJoin" not in plan


def test_repeated_rows_are_counted_without_moving_their_values(spark):
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), (None, None, float("nan")), (None, None, float("nan")), ("", "a", None), ("a", "", None)]
    found = quality.duplicate_stats(spark.createDataFrame(rows, "first string, second string, x double"))
    assert found.first()[:2] == (7, 2)
    moved = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("first#" in line or "second#" in line for line in moved)
