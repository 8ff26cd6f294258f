"""Jobs that save a table return what they saved; encodings and dates keep odd values right."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmetrics.contracts import KPI_TABLES
from reelmetrics.functions.expressions import parse_timestamp
from reelmetrics.operators import features
from reelmetrics.operators.clean import MissingColumnsError
from reelmetrics.plans import clean_jobs, dashboard_jobs, feature_jobs, lake_jobs, layers, profile_jobs, quarantine_jobs
from reelmetrics.sources import sinks
from reelmetrics.sources.tables import add_row_id, land_csv


@pytest.mark.parametrize(
    "job, table",
    [
        (lake_jobs.bronze_users, "bronze/users_bronze"),
        (lake_jobs.bronze_watch_history, "bronze/watch_history_bronze"),
        (lake_jobs.user_engagement_kpis, "gold/user_engagement_kpis"),
        (lake_jobs.content_performance_kpis, "gold/content_performance_kpis"),
        (lake_jobs.recommendation_kpis, "gold/recommendation_kpis"),
        (lake_jobs.retention_kpis, "gold/retention_kpis"),
    ],
)
def test_returned_rows_are_saved(spark, small_dir, tmp_path, job, table):
    returned = job(spark, small_dir, root=str(tmp_path))
    saved = spark.read.parquet(os.path.join(tmp_path, table)).select(returned.columns)
    assert returned.count() > 0
    assert returned.exceptAll(saved).count() == saved.exceptAll(returned).count() == 0


def test_one_hot_result_can_be_saved(spark, small_dir, tmp_path):
    feature_jobs.one_hot_encode_users(spark, small_dir).write.parquet(str(tmp_path / "encoded"))


def test_vocabulary_holds_every_value(spark):
    rows = spark.range(1200).select(F.col("id").cast("string").alias("v"))
    assert features.vocabulary(rows, "v") == sorted(map(str, range(1200)))


def test_date_followed_by_a_line_break_is_refused(spark):
    rows = spark.createDataFrame([("2024-01-02",), ("2024-01-02\n",)], "d string").select(parse_timestamp("d").alias("t")).collect()
    assert rows[0].t is not None and rows[1].t is None


def test_every_fact_row_lands_in_one_quarantine_folder(spark, odd_dir, tmp_path):
    faults = quarantine_jobs.fact_quarantine(spark, odd_dir, root=str(tmp_path))
    for source in quarantine_jobs.FACTS:
        raw = spark.read.parquet(f"{odd_dir}/{source}.parquet")
        saved = spark.read.parquet(f"{tmp_path}/quarantine/run_id=20260101T000000/{source}")
        assert saved.select(raw.columns).exceptAll(raw).isEmpty() and saved.count() == raw.count()
        assert {r.kind: r.least for r in saved.groupBy("kind").agg(F.min(F.size("faults")).alias("least")).collect()} == {"clean": 0, "faulty": 1}
        listed = faults.where(F.col("source") == source).select("row_id").distinct().count()
        assert listed == saved.where("kind = 'faulty'").select(raw.columns[0]).distinct().count() > 0


def test_a_missing_table_costs_only_its_own_charts(spark, tmp_path):
    users = spark.createDataFrame([(1, "basic", "US", 30.0, None), (2, None, "US", 50.0, None)], "user_id long, subscription_type string, country string, age double, join_date timestamp_ntz")
    users.write.parquet(f"{tmp_path}/silver/users_silver")
    (tmp_path / "silver/movies_silver").mkdir()
    (tmp_path / "silver/movies_silver/part-0.parquet").write_text("made-up damage")
    done = dashboard_jobs.refresh_dashboard(spark, str(tmp_path))
    assert {r.chart for r in done.charts.collect()} == {"age_histogram", "subscription_share", "top_countries"}
    assert done.skipped.pop("silver/movies_silver") != "missing"
    assert done.skipped == {f"gold/{t}": "missing" for t in KPI_TABLES} | {"silver/watch_history_silver": "missing"}


def test_csv_rows_keep_their_order_and_line_breaks(spark, tmp_path):
    for part in range(3):
        lines = [f'{part * 100 + i},"line {i}\nsays ""{part}"", twice",{"NA" if i % 2 else i / 2}' for i in range(50)]
        (tmp_path / f"part-{part}.csv").write_text("\n".join(["id,said,x", *lines]))
    landed = add_row_id(land_csv(spark, f"{tmp_path}/*.csv", str(tmp_path / "landed"), "id bigint, said string, x double"))
    rows = landed.orderBy("bronze_id").collect()
    assert [r.bronze_id for r in rows] == list(range(150)) and [r.id for r in rows] == [p * 100 + i for p in range(3) for i in range(50)]
    assert rows[51].said == 'line 1\nsays "1", twice' and [r.x for r in rows[:3]] == [0.0, None, 1.0]


def test_a_result_outlives_the_next_run(spark, odd_dir, tmp_path):
    for job in (lake_jobs.bronze_users, lake_jobs.recommendation_kpis):
        first = job(spark, odd_dir, root=str(tmp_path))
        before = first.count()
        job(spark, odd_dir, root=str(tmp_path))
        assert before > 0 and len(first.collect()) == before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dropped_duplicates_match_a_search_row_by_row(spark, data_root, tmp_path, folder):
    path = os.path.join(data_root, folder)
    logged = clean_jobs.duplicate_resolution_log(spark, path, root=str(tmp_path))
    got = {(r.source, r.row_id): (r.key_value, r.kept_row_id, r.reason, r.changed_columns) for r in logged.collect()}
    want = {}
    for source, key in (("users", "user_id"), ("movies", "movie_id")):
        rows = pq.read_table(f"{path}/{source}.parquet").to_pylist()
        rows = [{c: None if v != v else v for c, v in row.items()} for row in rows]
        first = {}
        for i, row in enumerate(rows):
            if row[key] is None:
                want[source, i] = (None, None, "no_key", None)
            elif row[key] in first:
                kept = first[row[key]]
                changed = ",".join(sorted(c for c in row if row[c] != rows[kept][c]))
                want[source, i] = (row[key], kept, "conflict" if changed else "copy", changed)
            else:
                first[row[key]] = i
        saved = spark.read.parquet(f"{tmp_path}/resolved/{source}")
        assert {r.row_id for r in saved.select("row_id").collect()} == set(first.values())
    assert len(want) > 0 and got == want


def test_outlier_rows_stand_beside_their_report(spark, odd_dir, tmp_path):
    reports = {r.source: r for r in profile_jobs.quality_report(spark, odd_dir, root=str(tmp_path)).collect()}
    listed = spark.read.parquet(f"{tmp_path}/quality_outliers").groupBy("source", "column_name").count().collect()
    told = {(s, c): figures.outlier_count for s, r in reports.items() for c, figures in (r.outliers or {}).items() if figures.outlier_count}
    assert told and told == {(r.source, r.column_name): r["count"] for r in listed}
    assert "genre_primary" in reports["movies"].value_distributions and "was_clicked" in reports["recommendation_logs"].value_distributions


def test_accounts_without_join_date_take_their_first_viewing(spark):
    # Made-up accounts and sessions; dates come as text, one of them unreadable.
    position = lambda rows, schema: spark.createDataFrame([(*r, "f", i) for i, r in enumerate(rows)], f"{schema}, _file_path string, _row_index long")
    users = position([(1,), (2,), (None,), (1,), (3,)], "user_id long")
    watch = position([(1, 7, "2024-05-02"), (1, 8, "2024-03-01"), (2, 7, "soon"), (None, 7, "2024-01-01")], "user_id long, movie_id long, watch_date string")
    bronze = layers.bronze_tables({"users": users, "watch_history": watch})
    rows = bronze["users"].orderBy("bronze_id").collect()
    assert [(r.user_id, r.join_date and r.join_date.isoformat()[:10]) for r in rows] == [(1, "2024-03-01"), (2, None), (None, None), (1, "2024-03-01"), (3, None)]
    assert {(r.subscription_type, r.country, r.age, r.gender) for r in rows} == {("basic", "unknown", 0.0, "unspecified")}


def test_absent_required_columns_of_all_tables_are_named_at_once(spark):
    empty = {"users": spark.createDataFrame([], "email string"), "movies": spark.createDataFrame([], "movie_id long, title string")}
    with pytest.raises(MissingColumnsError, match="users.user_id, movies.release_year"):
        layers.bronze_tables(empty)


def test_calendar_features_are_scaled_and_multiplied(spark, small_dir, tmp_path):
    made = feature_jobs.engineer_features(spark, small_dir, root=str(tmp_path))
    figures = made.agg(F.avg("join_month").alias("mean"), F.stddev_pop("join_month").alias("spread")).first()
    assert figures.mean == pytest.approx(0, abs=1e-9) and figures.spread == pytest.approx(1)
    assert {"join_month_x_join_quarter", "age_x_join_day_of_week"} <= set(made.columns)


def test_larger_tables_are_dealt_to_more_tasks(spark):
    names = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = [spark.conf.get(n) for n in names]
    with sinks.bounded_tasks(spark, 1):
        assert spark.conf.get(names[0]) == before[0]
    with pytest.raises(ZeroDivisionError), sinks.bounded_tasks(spark, 40 * sinks.TASK_ROWS):
        assert spark.conf.get(names[0]) == "40"
        1 / 0
    assert [spark.conf.get(n) for n in names] == before
