"""Where jobs write, and the writers themselves.

Layers, reports and snapshots go under a lake root. When a caller names no
root, it is a folder inside the shared checkpoint directory that the cluster
configures as ``spark.checkpoint.dir``; jobs never fall back to a local
temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LAKE_FOLDER = "reelmetrics-lake"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints and lake output"
        )
    return value.rstrip("/")


def lake_root(spark: SparkSession, root: str | None = None) -> str:
    """The lake root: the given one, else a folder in the shared checkpoint directory."""
    return (root or f"{shared_dir(spark)}/{LAKE_FOLDER}").rstrip("/")


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root}/{layer}/{table}"


def run_id(as_of: _dt.datetime) -> str:
    """A run id that depends only on the run's as_of, so reruns land in place."""
    return as_of.strftime("%Y%m%dT%H%M%S")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite one table as Parquet."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def write_layer(tables: dict[str, DataFrame], root: str, layer: str) -> dict[str, str]:
    """Overwrite every table of a layer; returns table name -> path."""
    paths = {}
    for name, df in tables.items():
        path = layer_path(root, layer, name)
        write_table(df, path)
        paths[name] = path
    return paths


def _located(spark: SparkSession, path: str):
    """A path and its file system, whichever Spark reaches it by."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def exists(spark: SparkSession, path: str) -> bool:
    located, system = _located(spark, path)
    return system.exists(located)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself in this run."""
    located, system = _located(spark, path)
    system.delete(located, True)


def table_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables saved in a folder; none if it does not exist."""
    located, system = _located(spark, folder)
    return sorted(s.getPath().getName() for s in system.listStatus(located) if s.isDirectory()) if system.exists(located) else []


def load_layer(spark: SparkSession, root: str, layer: str, names: tuple[str, ...]) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """The named tables of a saved layer, and for each one that is missing or unreadable the reason."""
    saved, tables, problems = table_names(spark, f"{root}/{layer}"), {}, {}
    for name in names:
        if name not in saved:
            problems[name] = "missing"
            continue
        try:
            tables[name] = spark.read.parquet(layer_path(root, layer, name))
        except (AnalysisException, Py4JJavaError) as problem:
            problems[name] = str(problem).splitlines()[0]
    return tables, problems


def write_json(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite a JSON dataset; null fields are written, not dropped."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_validated(df: DataFrame, findings: DataFrame, root: str, source: str, run: str) -> dict[str, str]:
    """Save an unfiltered snapshot of a raw table and its findings beside it."""
    base = f"{root}/validated/{source}/run_id={run}"
    write_table(df, f"{base}/data")
    write_json(findings.coalesce(1), f"{base}/findings")
    return {"data": f"{base}/data", "findings": f"{base}/findings"}


def write_features(features: DataFrame, params: DataFrame, root: str, name: str, run: str) -> dict[str, str]:
    """Save a feature table and its fitted scaler parameters."""
    base = f"{root}/features/{name}/run_id={run}"
    write_table(features, f"{base}/features")
    write_table(params.coalesce(1), f"{base}/scaler")
    return {"features": f"{base}/features", "scaler": f"{base}/scaler"}


#: Fact rows that a task takes from a shuffle, about, and what they weigh there.
TASK_ROWS, TASK_SIZE = 500_000, "24m"


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Queries that run inside deal ``rows`` fact rows to as many tasks as it takes to keep each one small.

    With a fixed number of tasks, the memory of each would grow with the table.
    """
    partitions, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {name: spark.conf.get(name) for name in (partitions, size)}
    spark.conf.set(partitions, max(int(before[partitions]), math.ceil(rows / TASK_ROWS)))
    spark.conf.set(size, TASK_SIZE)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once into the shared checkpoint folder and cut its lineage.

    Used where a result feeds several scalar subqueries (table-wide maxima,
    histogram bounds), which would otherwise each recompute it. The
    checkpoint is reliable storage, so a lost executor does not force a
    recomputation from the sources.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd")
    return df.checkpoint(eager=True)


def write_and_keep(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Overwrite one table and return its rows, which stay readable when a later run overwrites it again."""
    kept = materialize(df)
    write_table(kept, path, partition_by)
    return kept
